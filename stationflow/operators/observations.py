"""Reports over parsed replies in the service's nested shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import parse_iso_ntz, row_digest


def primary_condition(observations: DataFrame) -> DataFrame:
    """The first listed condition of each reply and how many were listed."""
    w = F.col("weather")
    first = F.get(w, 0)
    return observations.select(
        "id",
        F.col("_extracted_at").alias("extracted_at"),
        F.when(w.isNotNull(), F.size(w)).cast("int").alias("n_conditions"),
        first["main"].alias("weather_main"),
        first["description"].alias("weather_desc"),
    )


def repeated_replies(observations: DataFrame) -> DataFrame:
    """Replies held more than once per (id, fetch time), and whether the copies agree.

    Agreement is min(digest) == max(digest) over the copies, the digest
    covering every column but run_id: an algebraic test on a fixed-size value,
    so neither the copies nor whole rows travel through the shuffle.
    """
    others = [c for c in observations.columns if c not in ("run_id", "id", "_extracted_at")]
    digest = row_digest(*others)
    return (
        observations.select("id", F.col("_extracted_at").alias("extracted_at"), "run_id", digest.alias("_row"))
        .groupBy("id", "extracted_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min("_row") == F.max("_row")).alias("identical"),
            F.count_distinct("run_id").alias("runs"),
        )
        .filter(F.col("copies") > 1)
    )


def station_dimension(observations: DataFrame) -> DataFrame:
    """One row per station id with its most recently reported attributes.

    The latest row is ``max(struct(time, ...))``: unparsable (null) times
    order lowest, and the aggregate is partial, so a hot station is reduced
    map-side.
    """
    latest = F.max(
        F.struct(
            parse_iso_ntz(F.col("_extracted_at")).alias("last_seen"),
            F.col("name"),
            F.col("sys.country").alias("country"),
            F.col("coord.lat").alias("lat"),
            F.col("coord.lon").alias("lon"),
            F.col("timezone").alias("utc_offset_s"),
        )
    ).alias("_r")
    return (
        observations.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(latest)
        .select("id", "_r.name", "_r.country", "_r.lat", "_r.lon", "_r.utc_offset_s", "_r.last_seen")
    )
