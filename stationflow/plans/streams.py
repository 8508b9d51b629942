"""Streaming jobs over the tables folder: each reads its table as a file
stream, processes what is available now, and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.plans import sqlparts as q
from stationflow.plans.tables import current_tables
from stationflow.schemas import TABLES
from stationflow.sinks.workspace import fresh_folder
from stationflow.streaming import changelog, frost, jobs


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` (and any later files of that name) as a stream."""
    reader = spark.readStream.schema(TABLES[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the reply log into the tables; returns the readings table."""
    readings, summary, root = current_tables(spark, data_dir, "stream-ingest")
    query = jobs.archive_ingest(
        table_stream(spark, data_dir, "fetch_log"), readings, summary, f"{root}/checkpoint", quarantine=f"{root}/quarantine"
    )
    query.awaitTermination()
    return readings.read()


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-run de-duplication on a stream with watermark-bounded state."""
    root = fresh_folder(spark, "stream-dedup")
    changes = jobs.dedup_readings(table_stream(spark, data_dir, "staged_readings"))
    changelog.run_available(changes, f"{root}/changes", f"{root}/checkpoint")
    return jobs.deduped_readings_view(changelog.latest(spark, f"{root}/changes", ["city", "extracted_at"], changes.schema))


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run pre-load check results as staged runs arrive."""
    root = fresh_folder(spark, "stream-quality")
    changes = jobs.run_quality(table_stream(spark, data_dir, "staged_readings"))
    changelog.run_available(changes, f"{root}/changes", f"{root}/checkpoint", "append")
    return jobs.run_quality_view(changelog.written(spark, f"{root}/changes", changes.schema))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request success and failure per fetch hour over the reply log as a stream."""
    root = fresh_folder(spark, "stream-health")
    changes = jobs.fetch_health(table_stream(spark, data_dir, "fetch_log"))
    changelog.run_available(changes, f"{root}/changes", f"{root}/checkpoint", "append")
    return jobs.fetch_health_view(changelog.written(spark, f"{root}/changes", changes.schema))


STREAM_DEDUP_READINGS_SQL = f"""
WITH {q.CLEAN_CTE}
SELECT {q.READING_COLUMNS_SQL} FROM clean WHERE extracted_at IS NOT NULL
"""

STREAM_FETCH_HEALTH_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM fetch_log),
h AS (SELECT *, date_trunc('hour', {q.parse_time('extracted_at')}) AS hour FROM d)
SELECT hour, count(*) AS requests,
       count(*) FILTER (WHERE error IS NOT NULL OR status IS NULL OR status <> 200) AS failures,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       count(*) FILTER (WHERE error IS NOT NULL OR status IS NULL OR status <> 200) / count(*) AS failure_rate
FROM h GROUP BY hour
"""

# Clean rows per run, keys de-duplicated within the run. Which row of a key
# survives is open, so the humidity count is stated for the first by value.
STREAM_QUALITY_ALERTS_SQL = f"""
WITH {q.COMPLETE_CTE},
runs AS (SELECT DISTINCT run_id FROM staged_readings),
per_key AS (
    SELECT run_id, city, extracted_at, arg_min(humidity, humidity) AS humidity, count(*) AS n
    FROM complete GROUP BY run_id, city, extracted_at
),
per_run AS (
    SELECT run_id, count(*) AS rows,
           count(*) FILTER (WHERE humidity IS NULL OR humidity < 0 OR humidity > 100) AS bad
    FROM per_key GROUP BY run_id
)
SELECT r.run_id, coalesce(p.rows, 0) AS rows, CAST(0 AS BIGINT) AS null_temp,
       coalesce(p.bad, 0) AS humidity_out_of_range,
       coalesce(p.rows, 0) > 0 AND coalesce(p.bad, 0) = 0 AS passed
FROM runs r LEFT JOIN per_run p ON r.run_id = p.run_id
"""


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary kept up to date while staged runs stream in."""
    root = fresh_folder(spark, "stream-daily")
    changes = jobs.daily_summary(table_stream(spark, data_dir, "staged_readings"))
    changelog.run_available(changes, f"{root}/changes", f"{root}/checkpoint")
    return changelog.latest(spark, f"{root}/changes", ["city", "country", "ingested_date"], changes.schema)


def stream_frost_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frost warnings per station, corrected by late observations. Every change is reported in ``<work folder>/changes``."""
    root = fresh_folder(spark, "stream-frost")
    changes = frost.frost_warnings(table_stream(spark, data_dir, "observations"))
    changelog.run_available(changes, f"{root}/changes", f"{root}/checkpoint")
    return frost.standing_warnings(changelog.latest(spark, f"{root}/changes", ["id", "start_dt"], changes.schema))


STREAM_FROST_WARNINGS_SQL = """
WITH o AS (
    SELECT id, dt, min(main.temp) AS temp FROM observations
    WHERE id IS NOT NULL AND dt IS NOT NULL AND main.temp IS NOT NULL AND NOT isnan(main.temp) GROUP BY id, dt
), s AS (
    SELECT *, lead(dt) OVER w AS next_dt, count(*) FILTER (WHERE temp > 0) OVER w AS thaws FROM o WINDOW w AS (PARTITION BY id ORDER BY dt)
), last AS (
    SELECT id, max(dt) AS newest FROM o GROUP BY id
)
SELECT id, min(dt) AS start_dt, max(dt) AS last_dt, CASE WHEN max(dt) < any_value(newest) THEN max(next_dt) END AS end_dt,
       min(temp) AS min_temp, count(*) AS observations
FROM s JOIN last USING (id) WHERE temp <= 0 GROUP BY id, thaws
"""
