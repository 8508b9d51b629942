"""Time-ordered checks per station or city: coverage, gaps, stale polls, late rows.

Ordering a whole station's history in one window would put a hot station in
one task. These operators instead cut each entity's timeline into day
buckets: work inside a bucket is a window over one entity-day, and what links
consecutive buckets is computed on a per-bucket summary (one row per
entity-day), whose size is bounded by the calendar, not by the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import parse_iso_ntz, row_digest, run_hour

_HOUR_US = 3_600_000_000


def _hours_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(float(_HOUR_US))


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per (city, country, day): readings, distinct clock hours with a reading, hours/24.

    The distinct hour count plans as a two-level aggregation, partial on both
    sides of each shuffle.
    """
    return (
        readings.filter(F.col("ingested_date").isNotNull())
        .groupBy("city", "country", "ingested_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(F.hour("extracted_at")).cast("int").alias("hours"),
        )
        .withColumn("coverage", F.col("hours") / F.lit(24.0))
    )


def poll_gaps(
    readings: DataFrame,
    min_hours: float = 24.0,
    entity: Sequence[str] = ("city", "country"),
    time_col: str = "extracted_at",
) -> DataFrame:
    """Consecutive readings of an entity (by default a (city, country) pair)
    more than ``min_hours`` apart.

    Two readings in one calendar day are less than 24 hours apart, so only
    the step between the last reading of a day and the first of the next day
    with readings can be a gap: one aggregate per city-day, then a window over
    those day rows.
    """
    if min_hours < 24.0:
        raise ValueError("day buckets only find gaps of 24 hours or more")
    entity = list(entity)
    days = (
        readings.filter(F.col(time_col).isNotNull())
        .groupBy(*entity, F.to_date(time_col).alias("day"))
        .agg(F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"))
    )
    w = Window.partitionBy(*entity).orderBy("day")
    steps = days.select(
        *entity,
        F.lag("last_at").over(w).alias("gap_start"),
        F.col("first_at").alias("gap_end"),
    ).withColumn("gap_hours", _hours_between(F.col("gap_start"), F.col("gap_end")))
    return steps.filter(F.col("gap_hours") > F.lit(float(min_hours)))


def with_previous(
    df: DataFrame,
    entity: Sequence[str],
    time_col: str,
    carry: Sequence[str],
) -> DataFrame:
    """Add ``previous_<col>`` for ``time_col`` and each ``carry`` column: the
    values of the entity's row just before, in time order.

    Skew-safe form of ``lag(...) over (partition by entity order by time)``:
    the last row of each entity-day is carried into the entity's next day with
    rows, so every window spans one entity-day plus one carried row. Rows with
    equal times are ordered arbitrarily.
    """
    entity = list(entity)
    cols = [time_col, *carry]
    tagged = df.withColumn("_day", F.to_date(time_col)).withColumn("_carried", F.lit(False))
    last = tagged.groupBy(*entity, "_day").agg(F.max(F.struct(*cols)).alias("_last"))
    nxt = Window.partitionBy(*entity).orderBy("_day")
    carried = (
        last.withColumn("_next_day", F.lead("_day").over(nxt))
        .filter(F.col("_next_day").isNotNull())
        .select(*entity, F.col("_next_day").alias("_day"), *[F.col(f"_last.{c}").alias(c) for c in cols])
        .withColumn("_carried", F.lit(True))
    )
    both = tagged.unionByName(carried, allowMissingColumns=True)
    w = Window.partitionBy(*entity, "_day").orderBy(F.col(time_col), F.col("_carried").desc())
    out = both.withColumns({f"previous_{c}": F.lag(c).over(w) for c in cols})
    return out.filter(~F.col("_carried")).drop("_day", "_carried")


def stale_observations(observations: DataFrame) -> DataFrame:
    """Polls whose observation time ``dt`` equals the station's previous poll's.

    Exact repeated rows count once; rows with no station id or no parsable
    fetch time are left out.
    """
    # Exact repeats are found by a digest of the whole row, so the shuffle
    # carries (id, time, dt, digest) rather than whole nested replies.
    polls = (
        observations.select(
            "id",
            parse_iso_ntz(F.col("_extracted_at")).alias("extracted_at"),
            "dt",
            row_digest(*observations.columns).alias("_row"),
        )
        .filter(F.col("id").isNotNull() & F.col("extracted_at").isNotNull())
        .dropDuplicates(["id", "extracted_at", "dt", "_row"])
        .drop("_row")
    )
    linked = with_previous(polls, ["id"], "extracted_at", ["dt"])
    return linked.filter(F.col("dt") == F.col("previous_dt")).select(
        "id", "extracted_at", "dt", "previous_extracted_at"
    )


def late_arrivals(staged: DataFrame, grace_hours: float = 1.0) -> DataFrame:
    """Per run: staged rows whose extraction time is more than ``grace_hours``
    before the run's hour, and the largest such lateness in hours."""
    lateness = _hours_between(parse_iso_ntz(F.col("extracted_at")), run_hour(F.col("run_id")))
    return (
        staged.select("run_id", lateness.alias("late_by"))
        .filter(F.col("late_by") > F.lit(float(grace_hours)))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("late_by").alias("max_lateness_hours"))
    )


def hourly_series(readings: DataFrame) -> DataFrame:
    """An unbroken hourly temperature series per (city, country), from the hour of its
    first reading to that of its last.

    ``temp_c`` is the mean of an hour's readings. An hour without any is ``filled``
    from the straight line between its neighbours with readings. Rows without a
    time or a temperature are left out. Readings are reduced to hours first, so the
    window over a hot city spans hours, not readings.
    """
    at, hour = F.col("extracted_at"), F.expr("INTERVAL '1' HOUR")
    start = at.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(at))
    usable = readings.filter(at.isNotNull() & F.col("temp_c").isNotNull() & ~F.isnan("temp_c"))
    hours = usable.groupBy("city", "country", start.alias("from")).agg(F.count(F.lit(1)).alias("n"), F.avg("temp_c").alias("temp"))
    series = Window.partitionBy("city", "country").orderBy("from")
    until = F.coalesce(F.lead("from").over(series) - hour, F.col("from"))
    steps = hours.withColumns({"steps": F.sequence("from", until, hour), "next": F.coalesce(F.lead("temp").over(series), "temp")})
    step = F.col("step")
    return steps.select("*", F.size("steps").alias("gap"), F.posexplode("steps").alias("step", "hour")).select(
        "city",
        "country",
        "hour",
        (F.col("temp") + (F.col("next") - F.col("temp")) * step / F.col("gap")).alias("temp_c"),
        F.when(step == 0, F.col("n")).otherwise(0).alias("readings"),
        (step > 0).alias("filled"),
    )
