"""Rankings, mixes and distributions over clean readings and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pair_order():
    """City then country, ascending by code point, null country last."""
    return [F.col("city").asc_nulls_last(), F.col("country").asc_nulls_last()]


def hottest_cities_top_k(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` (city, country) groups with the highest maximum temperature.

    ``row_number() <= k`` lets Spark insert a partial per-partition group
    limit before the shuffle, so at most ``k`` rows per day and map task move.
    """
    w = Window.partitionBy("ingested_date").orderBy(F.col("max_temp_c").desc(), *_pair_order())
    return (
        summary.filter(F.col("ingested_date").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("ingested_date", F.col("rank").cast("int"), "city", "country", "max_temp_c")
    )


def rainy_days_ranking(summary: DataFrame, k: int = 20) -> DataFrame:
    """(city, country) pairs ranked by days with at least one rainy reading."""
    per_pair = summary.groupBy("city", "country").agg(
        F.count_if(F.coalesce(F.col("rainy_readings") > 0, F.lit(False))).alias("rainy_days"),
        F.count(F.lit(1)).alias("days"),
    )
    order = [F.col("rainy_days").desc(), *_pair_order()]
    top = per_pair.orderBy(*order).limit(k)
    # The window sees only the k rows kept by the top-k above.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "city",
        "country",
        "rainy_days",
        "days",
    )


def condition_mix(readings: DataFrame) -> DataFrame:
    """Readings per day and primary condition, with the condition's share of the day."""
    counts = readings.groupBy("ingested_date", "weather_main").agg(F.count(F.lit(1)).alias("readings"))
    day = Window.partitionBy("ingested_date")
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(day))


def wind_category_mix(readings: DataFrame) -> DataFrame:
    """Readings per city, country and wind class."""
    return readings.groupBy("city", "country", "wind_category").agg(F.count(F.lit(1)).alias("readings"))


def heat_index_extremes(readings: DataFrame) -> DataFrame:
    """Per day, every reading whose discomfort index equals the day's largest
    (NaN ignored). One small aggregate per day, then an equi-join back."""
    hi = F.col("heat_index")
    dated = readings.filter(F.col("ingested_date").isNotNull())
    peaks = dated.groupBy("ingested_date").agg(F.max(F.when(~F.isnan(hi), hi)).alias("heat_index"))
    return dated.join(peaks, ["ingested_date", "heat_index"], "left_semi").select(
        "ingested_date", "city", "country", "extracted_at", "temp_c", "humidity", "heat_index"
    )


def temperature_anomalies(readings: DataFrame, sigmas: float = 3.0, min_readings: int = 10) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their
    (city, country) mean; groups under ``min_readings`` or with zero spread are skipped.

    The statistics are one partial aggregation; the join back on the group
    key is small on one side, so adaptive execution broadcasts it once its
    measured size allows, and splits a skewed key otherwise.
    """
    t = F.col("temp_c")
    usable = readings.filter(t.isNotNull() & ~F.isnan(t))
    stats = (
        usable.groupBy("city", "country")
        .agg(F.count(t).alias("_n"), F.avg(t).alias("mean_temp"), F.stddev_pop(t).alias("std_temp"))
        .filter((F.col("_n") >= min_readings) & (F.col("std_temp") > 0))
        .withColumnRenamed("city", "_city")
        .withColumnRenamed("country", "_country")
    )
    cond = (usable["city"] == stats["_city"]) & usable["country"].eqNullSafe(stats["_country"])
    joined = usable.join(stats, cond, "inner")
    return (
        joined.withColumn("z", (t - F.col("mean_temp")) / F.col("std_temp"))
        .filter(F.abs(t - F.col("mean_temp")) > F.lit(sigmas) * F.col("std_temp"))
        .select("city", "country", "extracted_at", "temp_c", "mean_temp", "std_temp", "z")
    )


def approx_station_count(readings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day, an estimate of distinct (city, country) pairs from an HLL sketch.

    Each map task merges its rows into one sketch per day (2**lg_k registers),
    so the shuffle carries sketches, not pairs. Small counts are held as exact
    coupon lists inside the sketch.
    """
    pair = F.to_json(F.struct("city", "country"))
    return readings.groupBy("ingested_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).alias("stations")
    )


def temperature_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile temperature per (city, country).

    ``percentile_approx`` keeps a bounded quantile summary per group and map
    task (rank error at most n/accuracy), so a hot group is never gathered.
    """
    t = F.col("temp_c")
    return (
        readings.filter(t.isNotNull() & ~F.isnan(t))
        .groupBy("city", "country")
        .agg(
            F.count(t).alias("n"),
            F.percentile_approx(t, 0.5, accuracy).alias("p50"),
            F.percentile_approx(t, 0.95, accuracy).alias("p95"),
        )
    )
