"""Jobs over a staged flat batch: cleaning steps, the cleaned readings and the
daily summary. Each job takes the folder holding the tables and returns a
lazy DataFrame; nothing is collected.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import heat_index as heat_index_expr
from stationflow.functions import is_raining, parse_iso_ntz, reading_date as date_of, round2
from stationflow.functions import wind_category as wind_category_expr
from stationflow.operators import cleaning, summaries
from stationflow.plans import sqlparts as q
from stationflow.sources.tables import read_table


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_readings")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of the staged batch (shared by the jobs below)."""
    return cleaning.clean_readings(staged(spark, data_dir))


# -- single steps ------------------------------------------------------------

def parse_extracted_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged row's extraction text and its parsed wall-clock time."""
    return staged(spark, data_dir).select(
        "run_id",
        "city",
        F.col("extracted_at").alias("extracted_at_text"),
        parse_iso_ntz(F.col("extracted_at")).alias("extracted_at"),
    )


PARSE_EXTRACTED_AT_SQL = f"""
SELECT run_id, city, extracted_at AS extracted_at_text, {q.parse_time('extracted_at')} AS extracted_at
FROM staged_readings
"""


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, felt temperature and wind speed rounded to 2 places."""
    return cleaning.round_measures(staged(spark, data_dir)).select(
        "run_id", "city", "extracted_at", "temp_c", "feels_like", "wind_speed"
    )


ROUND_MEASURES_SQL = f"""
SELECT run_id, city, extracted_at, {q.round2('temp_c')} AS temp_c,
       {q.round2('feels_like')} AS feels_like, {q.round2('wind_speed')} AS wind_speed
FROM staged_readings
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with a city, a usable temperature and a humidity, unchanged."""
    return cleaning.drop_incomplete(staged(spark, data_dir))


DROP_INCOMPLETE_SQL = """
SELECT * FROM staged_readings
WHERE city IS NOT NULL AND temp_c IS NOT NULL AND NOT isnan(temp_c) AND humidity IS NOT NULL
"""


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete staged row per (city, parsed time); the earliest run's row wins."""
    rows = cleaning.parse_times(cleaning.drop_incomplete(staged(spark, data_dir)))
    return cleaning.keep_one_per_key(rows)


DEDUP_READINGS_SQL = f"""
WITH p AS (
    SELECT run_id, city, country, temp_c, feels_like, humidity, pressure, wind_speed, wind_deg,
           weather_main, weather_desc, visibility, {q.parse_time('extracted_at')} AS extracted_at
    FROM staged_readings
    WHERE city IS NOT NULL AND temp_c IS NOT NULL AND NOT isnan(temp_c) AND humidity IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY city, extracted_at ORDER BY {q.SURVIVOR_ORDER}) AS rn FROM p
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""


def heat_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discomfort index of every staged row from its rounded temperature and humidity."""
    t = round2(F.col("temp_c"))
    return staged(spark, data_dir).select(
        "run_id", "city", "extracted_at", t.alias("temp_c"), "humidity",
        heat_index_expr(t, F.col("humidity")).alias("heat_index"),
    )


HEAT_INDEX_SQL = f"""
SELECT run_id, city, extracted_at, temp_c, humidity, {q.HEAT_INDEX} AS heat_index
FROM (SELECT run_id, city, extracted_at, {q.round2('temp_c')} AS temp_c, humidity FROM staged_readings)
"""


def rain_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain flag of every staged row from its primary condition."""
    return staged(spark, data_dir).select(
        "run_id", "city", "extracted_at", "weather_main",
        is_raining(F.col("weather_main")).alias("is_raining"),
    )


RAIN_FLAG_SQL = f"""
SELECT run_id, city, extracted_at, weather_main, {q.IS_RAINING} AS is_raining FROM staged_readings
"""


def wind_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind class of every staged row from its rounded speed."""
    w = round2(F.col("wind_speed"))
    return staged(spark, data_dir).select(
        "run_id", "city", "extracted_at", w.alias("wind_speed"),
        wind_category_expr(w).alias("wind_category"),
    )


WIND_CATEGORY_SQL = f"""
SELECT run_id, city, extracted_at, wind_speed, {q.WIND_CATEGORY} AS wind_category
FROM (SELECT run_id, city, extracted_at, {q.round2('wind_speed')} AS wind_speed FROM staged_readings)
"""


def reading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar day of every staged row's extraction time."""
    ts = parse_iso_ntz(F.col("extracted_at"))
    return staged(spark, data_dir).select(
        "run_id", "city", ts.alias("extracted_at"), date_of(ts).alias("ingested_date")
    )


READING_DATE_SQL = f"""
SELECT run_id, city, extracted_at, CAST(extracted_at AS DATE) AS ingested_date
FROM (SELECT run_id, city, {q.parse_time('extracted_at')} AS extracted_at FROM staged_readings)
"""


# -- composite ---------------------------------------------------------------

def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, rounded, complete, de-duplicated readings with derived measures."""
    return clean(spark, data_dir)


CLEAN_READINGS_SQL = f"""
WITH {q.CLEAN_CTE}
SELECT {q.READING_COLUMNS_SQL} FROM clean
"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, country and day: mean/max/min temperature, mean humidity and
    wind, rainy and total readings."""
    return summaries.daily_summary(clean(spark, data_dir))


DAILY_SUMMARY_SQL = f"""
WITH {q.CLEAN_CTE}
SELECT city, country, ingested_date, {q.summary_measures()}
FROM clean GROUP BY city, country, ingested_date
"""


def preview_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean readings by city, then time (nulls first).

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so
    no full sort runs.
    """
    return clean(spark, data_dir).orderBy(
        F.col("city").asc_nulls_first(), F.col("extracted_at").asc_nulls_first()
    ).limit(n)


PREVIEW_READINGS_SQL = f"""
WITH {q.CLEAN_CTE}
SELECT {q.READING_COLUMNS_SQL} FROM clean ORDER BY city NULLS FIRST, extracted_at NULLS FIRST LIMIT 5
"""


def readings_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading with the run of the staged row that survived."""
    return cleaning.clean_with_run(staged(spark, data_dir)).select("city", "extracted_at", "run_id")


READINGS_LINEAGE_SQL = f"""
WITH {q.CLEAN_CTE}
SELECT city, extracted_at, run_id FROM clean
"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary's measures per city, country and calendar month."""
    return summaries.monthly_summary(clean(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""
WITH {q.CLEAN_CTE}
SELECT city, country, CAST(date_trunc('month', ingested_date) AS DATE) AS month, {q.summary_measures()}
FROM clean GROUP BY ALL
"""


def country_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day: readings, distinct cities, mean temperature, rainy readings."""
    return summaries.country_daily_summary(clean(spark, data_dir))


COUNTRY_DAILY_SUMMARY_SQL = f"""
WITH {q.CLEAN_CTE}
SELECT country, ingested_date, count(*) AS readings, count(DISTINCT city) AS cities,
       {q.exact_mean('temp_c')} AS avg_temp_c,
       CAST(sum(CAST(is_raining AS INT)) AS BIGINT) AS rainy_readings
FROM clean GROUP BY country, ingested_date
"""
