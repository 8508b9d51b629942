"""From a staged flat batch to clean readings.

Derived columns see rounded inputs, and incomplete rows are gone before a
survivor is chosen: parse the time, drop incomplete rows, round,
de-duplicate, then derive. (Dropping before rounding removes the same rows,
since rounding keeps null and NaN as they are, and lets the scan apply the
null tests.)

De-duplication picks a whole row per key with ``min(struct(run_id, ...))``:
an algebraic aggregate, so Spark combines map-side before the shuffle and a
hot key never lands whole in one task, and the survivor (the earliest run's
row, ties broken by the row's values) does not depend on partitioning or
arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import (
    heat_index,
    is_raining,
    parse_iso_ntz,
    reading_date,
    round2,
    wind_category,
)
from stationflow.schemas import READING_COLUMNS

READING_KEY = ("city", "extracted_at")
ROUNDED_MEASURES = ("temp_c", "feels_like", "wind_speed")


def parse_times(df: DataFrame, column: str = "extracted_at") -> DataFrame:
    """Replace ISO text in ``column`` with TIMESTAMP_NTZ (null when unparsable)."""
    return df.withColumn(column, parse_iso_ntz(F.col(column)))


def round_measures(df: DataFrame, columns: Sequence[str] = ROUNDED_MEASURES) -> DataFrame:
    """Round temperature, felt temperature and wind speed to 2 places."""
    return df.withColumns({c: round2(F.col(c)) for c in columns})


def complete_rows(city: str = "city", temp: str = "temp_c", humidity: str = "humidity") -> Column:
    """Predicate for rows with a city, a usable temperature and a humidity.

    Written as plain null tests so the scan can push them into Parquet.
    """
    t = F.col(temp)
    return F.col(city).isNotNull() & t.isNotNull() & ~F.isnan(t) & F.col(humidity).isNotNull()


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.filter(complete_rows())


def keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order_first: Sequence[str] = ("run_id",),
) -> DataFrame:
    """One whole row per key: the smallest by ``order_first`` then the other columns.

    Null key values group together (a null time is one key value). Row order
    and partitioning do not change which row survives.
    """
    keys = list(keys)
    first = [c for c in order_first if c in df.columns]
    rest = [c for c in df.columns if c not in keys and c not in first]
    pick = F.min(F.struct(*first, *rest)).alias("_row")
    return df.groupBy(*keys).agg(pick).select(*keys, "_row.*").select(*df.columns)


def add_derived(df: DataFrame, null_wind_label: str | None = None) -> DataFrame:
    """Add heat_index, is_raining, wind_category and ingested_date."""
    return df.withColumns(
        {
            "heat_index": heat_index(F.col("temp_c"), F.col("humidity")),
            "is_raining": is_raining(F.col("weather_main")),
            "wind_category": wind_category(F.col("wind_speed"), null_label=null_wind_label),
            "ingested_date": reading_date(F.col("extracted_at")),
        }
    )


def clean_with_run(staged: DataFrame) -> DataFrame:
    """Clean a staged batch, keeping the surviving row's run_id as a column.

    Rounding never turns a value into null or NaN or back, so incomplete
    rows are dropped before rounding: the same rows go, the null tests reach
    the Parquet scan, and only kept rows are rounded.
    """
    prepared = round_measures(drop_incomplete(parse_times(staged)))
    return add_derived(keep_one_per_key(prepared))


def clean_each_run(staged: DataFrame, part: str = "run_id") -> DataFrame:
    """The clean readings of every run by itself, with its run_id: a key that
    several runs hold stays in each of them.

    ``part`` names another column to clean by, such as a batch of several runs;
    within one of its values the earliest run's row of a key stays.
    """
    prepared = round_measures(drop_incomplete(parse_times(staged)))
    order = [c for c in ("run_id",) if c != part]
    return add_derived(keep_one_per_key(prepared, (part, *READING_KEY), order_first=order))


def clean_readings(staged: DataFrame) -> DataFrame:
    """Staged flat batch -> typed, rounded, complete, de-duplicated readings."""
    return clean_with_run(staged).select(*READING_COLUMNS)
