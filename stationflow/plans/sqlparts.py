"""Shared pieces of the reference SQL (DuckDB dialect) that states what the
jobs in this package return. Each job module keeps its full statement as a
top-level constant next to the job; tests run it on DuckDB over the same
Parquet tables and compare."""

from __future__ import annotations


def parse_time(col: str) -> str:
    """ISO text -> TIMESTAMP, null when malformed or impossible."""
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pattern = "^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z?$"
    return (
        f"(CASE WHEN regexp_matches({trimmed}, '{pattern}') "
        f"THEN try_cast(regexp_replace({trimmed}, 'Z$', '') AS TIMESTAMP) END)"
    )


def round2(expr: str) -> str:
    """Half away from zero on the shortest decimal text, as Spark's round."""
    return (
        f"(CASE WHEN isnan({expr}) THEN ({expr}) ELSE "
        f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END)"
    )


def hundredths(expr: str) -> str:
    return f"(CASE WHEN NOT isnan(CAST({expr} AS DOUBLE)) THEN CAST(round(CAST({expr} AS DOUBLE) * 100) AS BIGINT) END)"


def exact_mean(expr: str, nan_aware: bool = False) -> str:
    h = hundredths(expr)
    mean = (
        f"(CASE WHEN count({h}) > 0 THEN CAST(sign(sum({h})) * ((2 * abs(sum({h})) + count({h})) "
        f"// (2 * count({h}))) AS DOUBLE) / 100 END)"
    )
    if nan_aware:
        mean = f"(CASE WHEN bool_or(isnan(CAST({expr} AS DOUBLE))) THEN CAST('nan' AS DOUBLE) ELSE {mean} END)"
    return mean


HEAT_INDEX = round2(
    "temp_c - CAST(0.55 AS DOUBLE) * (1 - CAST(humidity AS DOUBLE) / 100) * (temp_c - CAST(14.5 AS DOUBLE))"
)
IS_RAINING = "(weather_main IN ('Rain', 'Drizzle', 'Thunderstorm'))"
WIND_CATEGORY = (
    "(CASE WHEN wind_speed < 5 THEN 'calm' WHEN wind_speed < 15 THEN 'moderate' ELSE 'strong' END)"
)

STAGED_OTHER = (
    "country, temp_c, feels_like, humidity, pressure, wind_speed, wind_deg, "
    "weather_main, weather_desc, visibility"
)
SURVIVOR_ORDER = "run_id, " + ", ".join(f"{c.strip()} NULLS FIRST" for c in STAGED_OTHER.split(","))

# Staged rows parsed, rounded and complete (before de-duplication).
COMPLETE_CTE = f"""
parsed AS (
    SELECT run_id, city, country,
           {round2('temp_c')} AS temp_c, {round2('feels_like')} AS feels_like,
           humidity, pressure, {round2('wind_speed')} AS wind_speed, wind_deg,
           weather_main, weather_desc, visibility,
           {parse_time('extracted_at')} AS extracted_at
    FROM staged_readings
),
complete AS (
    SELECT * FROM parsed
    WHERE city IS NOT NULL AND temp_c IS NOT NULL AND NOT isnan(temp_c) AND humidity IS NOT NULL
)"""

# Clean readings with the surviving row's run_id: one row per (city, time),
# the earliest run's row first, ties broken by the values (nulls first).
CLEAN_CTE = f"""{COMPLETE_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, extracted_at ORDER BY {SURVIVOR_ORDER}) AS rn
    FROM complete
),
clean AS (
    SELECT run_id, city, country, temp_c, feels_like, humidity, pressure, wind_speed, wind_deg,
           weather_main, weather_desc, visibility, extracted_at,
           {HEAT_INDEX} AS heat_index, {IS_RAINING} AS is_raining,
           {WIND_CATEGORY} AS wind_category, CAST(extracted_at AS DATE) AS ingested_date
    FROM ranked WHERE rn = 1
)"""

READING_COLUMNS_SQL = (
    "city, country, temp_c, feels_like, humidity, pressure, wind_speed, wind_deg, weather_main, "
    "weather_desc, visibility, extracted_at, heat_index, is_raining, wind_category, ingested_date"
)


def summary_measures(prefix: str = "") -> str:
    p = prefix
    return f"""{exact_mean(p + 'temp_c')} AS avg_temp_c,
       round(max({p}temp_c), 2) AS max_temp_c,
       round(min({p}temp_c), 2) AS min_temp_c,
       {exact_mean(p + 'humidity')} AS avg_humidity,
       {exact_mean(p + 'wind_speed', nan_aware=True)} AS avg_wind_speed,
       CAST(sum(CAST({p}is_raining AS INT)) AS BIGINT) AS rainy_readings,
       count(*) AS total_readings"""
