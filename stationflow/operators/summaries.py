"""Grouped summaries of readings.

All are a single hash aggregation with partial (map-side) and final steps;
a hot city only sends one partial row per map task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import exact_mean_2dp

SUMMARY_KEY = ("city", "country", "ingested_date")


def summary_measures() -> list[Column]:
    """The seven measures of the daily summary, as aggregate expressions."""
    temp = F.col("temp_c")
    return [
        exact_mean_2dp(temp).alias("avg_temp_c"),
        F.round(F.max(temp), 2).alias("max_temp_c"),
        F.round(F.min(temp), 2).alias("min_temp_c"),
        exact_mean_2dp(F.col("humidity")).alias("avg_humidity"),
        exact_mean_2dp(F.col("wind_speed"), nan_aware=True).alias("avg_wind_speed"),
        F.sum(F.col("is_raining").cast("long")).alias("rainy_readings"),
        F.count(F.lit(1)).alias("total_readings"),
    ]


def summarize(readings: DataFrame, keys: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """Mean/highest/lowest temperature, mean humidity and wind, rainy and total
    readings per group. Null keys are group values of their own."""
    return readings.groupBy(*keys).agg(*summary_measures())


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per (city, country, ingested_date)."""
    return summarize(readings, SUMMARY_KEY)


def monthly_summary(readings: DataFrame) -> DataFrame:
    """Per (city, country, month), month being the first day of the reading's month."""
    with_month = readings.withColumn("month", F.trunc(F.col("ingested_date"), "month"))
    return summarize(with_month, ("city", "country", "month"))


def country_daily_summary(readings: DataFrame) -> DataFrame:
    """Per (country, ingested_date): readings, distinct cities, mean temperature, rainy readings.

    The distinct city count is planned by Spark as a two-level aggregation
    (first on country, day and city, then on country and day), so it stays
    partial on both sides of each shuffle.
    """
    return readings.groupBy("country", "ingested_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.col("city")).alias("cities"),
        exact_mean_2dp(F.col("temp_c")).alias("avg_temp_c"),
        F.sum(F.col("is_raining").cast("long")).alias("rainy_readings"),
    )
