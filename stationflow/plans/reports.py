"""Report jobs over the staged batch and its clean readings: coverage, gaps,
late rows, rankings, mixes, anomalies, quantiles and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import cleaning, profile, quality, reports, summaries, timeline
from stationflow.plans import sqlparts as q
from stationflow.plans.readings import clean, staged
from stationflow.schemas import FLAT, SUMMARY_MEASURES
from stationflow.sinks import pages
from stationflow.sinks.workspace import fresh_folder
from stationflow.sources.tables import read_table


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_summary(clean(spark, data_dir))


DAILY_CTE = f"""{q.CLEAN_CTE},
summary AS (
    SELECT city, country, ingested_date, {q.summary_measures()}
    FROM clean GROUP BY city, country, ingested_date
)"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How completely each city was polled per day: hours with a reading out of 24."""
    return timeline.station_coverage(clean(spark, data_dir))


STATION_COVERAGE_SQL = f"""
WITH {q.CLEAN_CTE}
SELECT city, country, ingested_date, count(*) AS readings,
       CAST(count(DISTINCT hour(extracted_at)) AS INT) AS hours,
       count(DISTINCT hour(extracted_at)) / 24.0 AS coverage
FROM clean WHERE ingested_date IS NOT NULL GROUP BY city, country, ingested_date
"""


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods over a day in which a city delivered no reading."""
    return timeline.poll_gaps(clean(spark, data_dir))


POLL_GAPS_SQL = f"""
WITH {q.CLEAN_CTE},
seq AS (
    SELECT city, country, lag(extracted_at) OVER (PARTITION BY city, country ORDER BY extracted_at) AS gap_start,
           extracted_at AS gap_end
    FROM clean WHERE extracted_at IS NOT NULL
)
SELECT city, country, gap_start, gap_end, epoch_us(gap_end - gap_start) / 3600000000.0 AS gap_hours
FROM seq WHERE gap_end - gap_start > INTERVAL 24 HOURS
"""


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings as one temperature per city, country and clock hour, gaps filled."""
    return timeline.hourly_series(read_table(spark, data_dir, "stored_readings"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, staged rows extracted more than an hour before the run's hour."""
    return timeline.late_arrivals(staged(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH t AS (
    SELECT run_id, {q.parse_time('extracted_at')} AS ts,
           try_strptime(substr(run_id, 1, 11), '%Y%m%dT%H') AS run_hour
    FROM staged_readings
), l AS (SELECT run_id, epoch_us(run_hour - ts) / 3600000000.0 AS late_by FROM t)
SELECT run_id, count(*) AS late_rows, max(late_by) AS max_lateness_hours
FROM l WHERE late_by > 1 GROUP BY run_id
"""


def hottest_cities_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the ten city-country pairs with the highest maximum temperature."""
    return reports.hottest_cities_top_k(_summary(spark, data_dir), 10)


HOTTEST_CITIES_TOP_K_SQL = f"""
WITH {DAILY_CTE},
r AS (
    SELECT ingested_date, CAST(row_number() OVER (PARTITION BY ingested_date
               ORDER BY max_temp_c DESC, city ASC NULLS LAST, country ASC NULLS LAST) AS INT) AS rank,
           city, country, max_temp_c
    FROM summary WHERE ingested_date IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
"""


def rainy_days_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-country pairs ranked by days with at least one rainy reading (top 20)."""
    return reports.rainy_days_ranking(_summary(spark, data_dir), 20)


RAINY_DAYS_RANKING_SQL = f"""
WITH {DAILY_CTE},
p AS (
    SELECT city, country, count(*) FILTER (WHERE rainy_readings > 0) AS rainy_days, count(*) AS days
    FROM summary GROUP BY city, country
)
SELECT CAST(row_number() OVER (ORDER BY rainy_days DESC, city ASC NULLS LAST, country ASC NULLS LAST) AS INT) AS rank,
       city, country, rainy_days, days
FROM p ORDER BY rank LIMIT 20
"""


def condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per day by primary condition with each condition's share of the day."""
    return reports.condition_mix(clean(spark, data_dir))


CONDITION_MIX_SQL = f"""
WITH {q.CLEAN_CTE},
c AS (SELECT ingested_date, weather_main, count(*) AS readings FROM clean GROUP BY ALL)
SELECT ingested_date, weather_main, readings,
       readings / sum(readings) OVER (PARTITION BY ingested_date) AS share
FROM c
"""


def wind_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per city and country in each wind class."""
    return reports.wind_category_mix(clean(spark, data_dir))


WIND_CATEGORY_MIX_SQL = f"""
WITH {q.CLEAN_CTE}
SELECT city, country, wind_category, count(*) AS readings FROM clean GROUP BY ALL
"""


def heat_index_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the readings with the highest discomfort index."""
    return reports.heat_index_extremes(clean(spark, data_dir))


HEAT_INDEX_EXTREMES_SQL = f"""
WITH {q.CLEAN_CTE},
m AS (
    SELECT ingested_date, max(heat_index) FILTER (WHERE NOT isnan(heat_index)) AS peak
    FROM clean WHERE ingested_date IS NOT NULL GROUP BY ingested_date
)
SELECT c.ingested_date, city, country, extracted_at, temp_c, humidity, heat_index
FROM clean c JOIN m ON c.ingested_date = m.ingested_date AND c.heat_index = m.peak
"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their city's mean."""
    return reports.temperature_anomalies(clean(spark, data_dir))


TEMPERATURE_ANOMALIES_SQL = f"""
WITH {q.CLEAN_CTE},
u AS (SELECT * FROM clean WHERE temp_c IS NOT NULL AND NOT isnan(temp_c)),
s AS (
    SELECT city, country, count(temp_c) AS n, avg(temp_c) AS mean_temp, stddev_pop(temp_c) AS std_temp
    FROM u GROUP BY city, country
)
SELECT u.city, u.country, u.extracted_at, u.temp_c, s.mean_temp, s.std_temp,
       (u.temp_c - s.mean_temp) / s.std_temp AS z
FROM u JOIN s ON u.city = s.city AND u.country IS NOT DISTINCT FROM s.country
WHERE s.n >= 10 AND s.std_temp > 0 AND abs(u.temp_c - s.mean_temp) > 3 * s.std_temp
"""


def approx_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct city-country pairs reporting per day (HLL sketch)."""
    return reports.approx_station_count(clean(spark, data_dir))


def temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile temperature per city and country."""
    return reports.temperature_quantiles(clean(spark, data_dir))


def summary_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names with daily summary rows for more than one country on one day."""
    return quality.summary_key_conflicts(_summary(spark, data_dir))


SUMMARY_KEY_CONFLICTS_SQL = f"""
WITH {DAILY_CTE}
SELECT city, ingested_date, count(*) AS n_countries,
       list(country ORDER BY country ASC NULLS LAST) AS countries
FROM summary GROUP BY city, ingested_date HAVING count(*) > 1
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three pre-load checks on the cleaned batch."""
    return quality.quality_report(clean(spark, data_dir))


QUALITY_REPORT_SQL = f"""
WITH {q.CLEAN_CTE},
t AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE temp_c IS NULL) AS null_temp,
           count(*) FILTER (WHERE humidity IS NULL OR humidity < 0 OR humidity > 100) AS bad
    FROM clean
)
SELECT 'not_empty' AS "check", CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures, n = 0 IS FALSE AS passed, n AS rows FROM t
UNION ALL SELECT 'temp_not_null', null_temp, null_temp = 0, n FROM t
UNION ALL SELECT 'humidity_range', bad, bad = 0, n FROM t
"""


def run_quality_reports(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """A profile of every staged column for each run, also written as one page per run with
    the pre-load checks, to ``reports`` or a new folder under the shared checkpoint folder."""
    folder = fresh_folder(spark, "quality-reports")
    batch = staged(spark, data_dir)
    profile.profile_columns(batch).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    checks = quality.checks_by_run(cleaning.clean_each_run(batch), profiles)
    pages.write_pages(pages.quality_pages(profiles, checks), reports or f"{folder}/reports")
    return profiles


RUN_QUALITY_REPORTS_SQL = " UNION ALL ".join(
    f"""
SELECT run_id, '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS nulls,
       {f'count(*) FILTER (WHERE isnan({name}))' if kind == "double" else '0'} AS nans,
       count(DISTINCT {f'CASE WHEN NOT isnan({name}) THEN {name} + 0.0 END' if kind == "double" else name}) AS distinct_values,
       CAST({'NULL' if kind == "string" else f'min({name}) FILTER (WHERE NOT isnan(CAST({name} AS DOUBLE)))'} AS DOUBLE) AS min_value,
       CAST({'NULL' if kind == "string" else f'max({name}) FILTER (WHERE NOT isnan(CAST({name} AS DOUBLE)))'} AS DOUBLE) AS max_value
FROM staged_readings GROUP BY run_id"""
    for name, kind in ((f.name, f.dataType.typeName()) for f in FLAT.fields)
)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading keys that repeat within the batch or already exist in the readings table."""
    batch = cleaning.parse_times(cleaning.drop_incomplete(staged(spark, data_dir)))
    stored = read_table(spark, data_dir, "stored_readings")
    return quality.key_violations(batch, stored)


KEY_VIOLATIONS_SQL = f"""
WITH b AS (
    SELECT run_id, city, country, temp_c, feels_like, humidity, pressure, wind_speed, wind_deg,
           weather_main, weather_desc, visibility, {q.parse_time('extracted_at')} AS extracted_at
    FROM staged_readings
    WHERE city IS NOT NULL AND temp_c IS NOT NULL AND NOT isnan(temp_c) AND humidity IS NOT NULL
), k AS (
    SELECT city, extracted_at, count(*) AS batch_rows,
           count(DISTINCT (country, temp_c, feels_like, humidity, pressure, wind_speed, wind_deg,
                           weather_main, weather_desc, visibility)) AS versions
    FROM b GROUP BY city, extracted_at
), s AS (
    SELECT city, extracted_at, count(*) AS stored_rows FROM stored_readings GROUP BY ALL
)
SELECT k.city, k.extracted_at, batch_rows, coalesce(stored_rows, 0) AS stored_rows, versions
FROM k LEFT JOIN s ON k.city = s.city AND k.extracted_at IS NOT DISTINCT FROM s.extracted_at
WHERE batch_rows > 1 OR coalesce(stored_rows, 0) > 0
"""


def conform_stored_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned values that do not fit the stored column types."""
    return quality.conform_problems(clean(spark, data_dir))


CONFORM_STORED_TYPES_SQL = f"""
WITH {q.CLEAN_CTE},
v AS (
    SELECT city, extracted_at, 'temp_c' AS column_name,
           CASE WHEN isnan(temp_c) THEN 'not_a_number' WHEN abs(temp_c) >= 10000 THEN 'overflow' END AS problem FROM clean
    UNION ALL SELECT city, extracted_at, 'feels_like',
           CASE WHEN isnan(feels_like) THEN 'not_a_number' WHEN abs(feels_like) >= 10000 THEN 'overflow' END FROM clean
    UNION ALL SELECT city, extracted_at, 'wind_speed',
           CASE WHEN isnan(wind_speed) THEN 'not_a_number' WHEN abs(wind_speed) >= 10000 THEN 'overflow' END FROM clean
    UNION ALL SELECT city, extracted_at, 'heat_index',
           CASE WHEN isnan(heat_index) THEN 'not_a_number' WHEN abs(heat_index) >= 10000 THEN 'overflow' END FROM clean
    UNION ALL SELECT city, extracted_at, 'city', CASE WHEN length(city) > 100 THEN 'too_long' END FROM clean
    UNION ALL SELECT city, extracted_at, 'weather_desc', CASE WHEN length(weather_desc) > 100 THEN 'too_long' END FROM clean
    UNION ALL SELECT city, extracted_at, 'weather_main', CASE WHEN length(weather_main) > 50 THEN 'too_long' END FROM clean
    UNION ALL SELECT city, extracted_at, 'country', CASE WHEN length(country) > 10 THEN 'too_long' END FROM clean
    UNION ALL SELECT city, extracted_at, 'wind_category', CASE WHEN length(wind_category) > 20 THEN 'too_long' END FROM clean
)
SELECT * FROM v WHERE problem IS NOT NULL
"""


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every disagreement between the stored summary and a fresh summary of the stored readings."""
    fresh = summaries.daily_summary(read_table(spark, data_dir, "stored_readings"))
    return quality.reconcile_summaries(fresh, read_table(spark, data_dir, "stored_summary"), SUMMARY_MEASURES)


RECONCILE_SUMMARY_SQL = f"""
WITH fresh AS (
    SELECT city, country, ingested_date, {q.summary_measures()}
    FROM stored_readings GROUP BY city, country, ingested_date
), j AS (
    SELECT f.city AS f_city, f.country AS f_country, f.ingested_date AS f_date, s.city AS s_city,
           s.country AS s_country, s.ingested_date AS s_date, s.id, f.total_readings IS NOT NULL AS has_fresh,
           (f.avg_temp_c IS DISTINCT FROM s.avg_temp_c OR f.max_temp_c IS DISTINCT FROM s.max_temp_c
            OR f.min_temp_c IS DISTINCT FROM s.min_temp_c OR f.avg_humidity IS DISTINCT FROM s.avg_humidity
            OR f.avg_wind_speed IS DISTINCT FROM s.avg_wind_speed
            OR f.rainy_readings IS DISTINCT FROM s.rainy_readings
            OR f.total_readings IS DISTINCT FROM s.total_readings) AS differs
    FROM fresh f FULL OUTER JOIN stored_summary s
      ON f.city IS NOT DISTINCT FROM s.city AND f.country IS NOT DISTINCT FROM s.country
     AND f.ingested_date IS NOT DISTINCT FROM s.ingested_date
)
SELECT CASE WHEN has_fresh THEN f_city ELSE s_city END AS city,
       CASE WHEN has_fresh THEN f_country ELSE s_country END AS country,
       CASE WHEN has_fresh THEN f_date ELSE s_date END AS ingested_date,
       CASE WHEN id IS NULL THEN 'missing' WHEN NOT has_fresh THEN 'orphan' ELSE 'differs' END AS status,
       id AS stored_id
FROM j WHERE id IS NULL OR NOT has_fresh OR differs
"""
