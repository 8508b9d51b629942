"""Jobs that set a station's observations beside other data: air quality,
neighbouring stations and its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import is_raining, parse_iso_ntz, reading_date, row_digest
from stationflow.operators import dashboard, forecast, neighbours, storms
from stationflow.operators.asof import join_latest
from stationflow.plans import sqlparts as q
from stationflow.sinks.pages import write_dashboard
from stationflow.sinks.workspace import fresh_folder
from stationflow.sources.replies import air_quality
from stationflow.sources.tables import read_table

#: 2026-03-25T00:00:00Z
FORECAST_START = 1774396800


def air_quality_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with its station's latest air-quality measurement."""
    polls = read_table(spark, data_dir, "observations").select(
        "run_id",
        "id",
        F.col("name").alias("city"),
        parse_iso_ntz(F.col("_extracted_at")).alias("extracted_at"),
        F.col("main.temp").alias("temp_c"),
        F.col("main.humidity").alias("humidity"),
    )
    joined = join_latest(polls, air_quality(read_table(spark, data_dir, "fetch_log")), ["id"], "extracted_at", "air")
    age = F.timestamp_diff("MICROSECOND", F.col("air.extracted_at"), F.col("extracted_at")) / F.lit(3_600_000_000.0)
    return joined.select(*polls.columns, "air.aqi", "air.pm2_5", age.alias("air_age_hours"))


MEASUREMENTS_CTE = f"""
good AS (
    SELECT body, {q.parse_time('extracted_at')} AS measured FROM fetch_log
    WHERE status = 200 AND error IS NULL AND CASE WHEN json_valid(body) THEN json_type(body, '$.air') = 'OBJECT' END
), m AS (
    SELECT CAST(body ->> '$.id' AS BIGINT) AS id, measured, CAST(body ->> '$.air.pm2_5' AS DOUBLE) AS pm2_5,
           CASE WHEN json_type(body, '$.air.aqi') IN ('BIGINT', 'UBIGINT') THEN CAST(body ->> '$.air.aqi' AS INT) END AS aqi
    FROM good
    WHERE measured IS NOT NULL AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, '$.air.pm2_5') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), once AS (
    SELECT id, measured, max((aqi, pm2_5)) AS air FROM m GROUP BY id, measured
)"""

AIR_QUALITY_JOIN_SQL = f"""
WITH {MEASUREMENTS_CTE}, o AS (
    SELECT run_id, id, name AS city, {q.parse_time('_extracted_at')} AS extracted_at, main.temp AS temp_c, main.humidity AS humidity
    FROM observations
)
SELECT run_id, o.id, city, extracted_at, temp_c, humidity, air[1] AS aqi, air[2] AS pm2_5,
       epoch_us(extracted_at - measured) / 3600000000.0 AS air_age_hours
FROM o ASOF LEFT JOIN once ON o.id = once.id AND o.extracted_at >= once.measured
"""


def combined_dashboard(spark: SparkSession, data_dir: str, page: str | None = None) -> DataFrame:
    """Observations, temperature and fine dust by country and day, with all totals.

    The figures also go to an HTML page, in the new folder ``page`` or one under the shared checkpoint folder.
    """
    observations = read_table(spark, data_dir, "observations")
    polls = observations.select(
        "id",
        parse_iso_ntz(F.col("_extracted_at")).alias("extracted_at"),
        F.col("sys.country").alias("country"),
        F.col("main.temp").alias("temp_c"),
        F.coalesce(is_raining(F.get("weather", F.lit(0))["main"]), F.lit(False)).alias("rainy"),
        row_digest(*observations.columns).alias("row"),
    ).distinct()
    joined = join_latest(polls, air_quality(read_table(spark, data_dir, "fetch_log")), ["id"], "extracted_at", "air")
    folder = fresh_folder(spark, "dashboard")
    dashboard.totals(joined.select("*", reading_date(F.col("extracted_at")).alias("date"), "air.pm2_5")).write.parquet(f"{folder}/figures")
    figures = spark.read.parquet(f"{folder}/figures")
    write_dashboard(figures, page or f"{folder}/page")
    return figures


COMBINED_DASHBOARD_SQL = f"""
WITH {MEASUREMENTS_CTE}, o AS (
    SELECT id, {q.parse_time('_extracted_at')} AS extracted_at, sys.country AS country, main.temp AS temp,
           coalesce(weather[1].main IN ('Rain', 'Drizzle', 'Thunderstorm'), false) AS rainy
    FROM (SELECT DISTINCT * FROM observations)
), j AS (
    SELECT o.*, CAST(extracted_at AS DATE) AS date, air[2] AS pm2_5
    FROM o ASOF LEFT JOIN once ON o.id = once.id AND o.extracted_at >= once.measured
)
SELECT CASE grouping(country, date) WHEN 0 THEN 'country_day' WHEN 1 THEN 'country' WHEN 2 THEN 'day' ELSE 'all' END AS level,
       country, date, count(*) AS observations, count(DISTINCT id) AS stations,
       avg(temp) FILTER (WHERE NOT isnan(temp)) AS mean_temp, avg(pm2_5) FILTER (WHERE NOT isnan(pm2_5)) AS mean_pm2_5,
       avg(pm2_5) FILTER (WHERE rainy AND NOT isnan(pm2_5)) AS rainy_pm2_5
FROM j GROUP BY CUBE (country, date)
"""


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe observations joined into storms, so that each storm counts once."""
    return storms.join_storms(storms.severe_observations(*(read_table(spark, data_dir, name) for name in ("observations", "stations"))))


STORM_EVENTS_SQL = f"""
WITH RECURSIVE o AS (
    SELECT id, dt, max({q.round2('wind.speed')}) FILTER (WHERE NOT isnan(wind.speed)) AS wind,
           bool_or(coalesce(weather[1].main = 'Thunderstorm', false)) AS stormy
    FROM observations WHERE id IS NOT NULL AND dt IS NOT NULL GROUP BY id, dt
), s AS (
    SELECT row_number() OVER (ORDER BY dt, id) AS k, id, dt, wind, radians(lat) AS lat, radians(lon) AS lon
    FROM o JOIN stations ON id = station_id
    WHERE (stormy OR wind >= 15) AND abs(lat) <= 90 AND abs(lon) <= 180
), near AS (
    SELECT a.k AS a, b.k AS b FROM s a JOIN s b ON abs(a.dt - b.dt) <= 21600
    WHERE 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 500
), reached AS (
    SELECT a, b FROM near UNION SELECT reached.a, near.b FROM reached JOIN near ON reached.b = near.a
), roots AS (
    SELECT a AS k, min(b) AS root FROM reached GROUP BY a
)
SELECT min(dt) AS start_dt, arg_min(id, k) AS start_id, max(dt) AS end_dt, count(*) AS observations,
       count(DISTINCT id) AS stations, max(wind) AS max_wind
FROM s JOIN roots USING (k) GROUP BY root
"""


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily mean temperature beside that of the five nearest stations reporting that day."""
    observations, stations = (read_table(spark, data_dir, name) for name in ("observations", "stations"))
    days = neighbours.station_days(observations, stations, parse_iso_ntz(F.col("_extracted_at")))
    return neighbours.compare_with_neighbours(days, k=5).select(
        "id", F.col("day").alias("date"), F.col("value").alias("temp"), "neighbours", "farthest_km", F.col("neighbour_value").alias("neighbour_temp")
    )


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH o AS (
    SELECT id, CAST({q.parse_time('_extracted_at')} AS DATE) AS date, main.temp AS temp
    FROM (SELECT DISTINCT * FROM observations) WHERE NOT isnan(main.temp)
), d AS (
    SELECT id, date, avg(temp) AS temp, any_value(radians(lat)) AS lat, any_value(radians(lon)) AS lon
    FROM o JOIN stations ON id = station_id
    WHERE date IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY id, date
), p AS (
    SELECT a.id, a.date, b.id AS other, b.temp,
           2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
    FROM d a JOIN d b ON a.date = b.date AND a.id <> b.id
), n AS (
    SELECT id, date, count(*) AS neighbours, max(km) AS farthest_km, avg(temp) AS neighbour_temp
    FROM (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY km, other) <= 5) GROUP BY id, date
)
SELECT id, date, d.temp, CAST(coalesce(neighbours, 0) AS INT) AS neighbours, farthest_km, neighbour_temp
FROM d LEFT JOIN n USING (id, date)
"""


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures forecast for the observations from 25 March 2026 on, learnt from those before."""
    return forecast.forecast_temperatures(read_table(spark, data_dir, "observations"), FORECAST_START)
