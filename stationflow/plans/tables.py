"""Jobs that maintain the readings and summary tables, the raw archive and
the staging area.

Each job works in a fresh folder under the session's shared checkpoint
folder: it first lays down the tables as they stand (the stored readings
and summary), then runs its step and returns what the table holds
afterwards.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import cleaning
from stationflow.operators.quality import KeyConflictError, QualityCheckError
from stationflow.operators.summaries import daily_summary
from stationflow.plans import sqlparts as q
from stationflow.plans.readings import clean, staged
from stationflow.schemas import READING_COLUMNS
from stationflow.sinks import archive, typed, warehouse
from stationflow.sinks.ids import number_rows, reading_id
from stationflow.sinks.tables import ReadingsTable, SummaryTable, load_batch
from stationflow.sinks.workspace import fresh_folder
from stationflow.sources import replies
from stationflow.sources.tables import read_table

log = logging.getLogger(__name__)


def current_tables(
    spark: SparkSession, data_dir: str, name: str, with_summary: bool = True
) -> tuple[ReadingsTable, SummaryTable | None, str]:
    """The readings (and summary) tables as stored, laid down in a fresh folder."""
    root = fresh_folder(spark, name)
    readings = ReadingsTable(spark, f"{root}/readings").create(read_table(spark, data_dir, "stored_readings"))
    summary = None
    if with_summary:
        summary = SummaryTable(spark, f"{root}/summary").create(read_table(spark, data_dir, "stored_summary"))
    return readings, summary, root


def typed_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """Both tables with declared types and lengths, the stored rows moved into them, and their work folder."""
    root = fresh_folder(spark, "typed")
    run = root.rsplit("-", 1)[1]
    for table, name in ((typed.READINGS, "readings"), (typed.SUMMARY, "summary")):
        table.create(spark, f"{name}_{run}", f"{root}/{name}")
        table.move_in(read_table(spark, data_dir, f"stored_{name}"), f"{name}_{run}", f"{root}/quarantine/{name}")
    return spark.table(f"readings_{run}"), spark.table(f"summary_{run}"), root


def create_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define both tables with declared types and lengths and move the stored rows
    into them; returns the readings table. Rows that do not fit, or repeat a key,
    are in ``<work folder>/quarantine``."""
    return typed_tables(spark, data_dir)[0]


def warehouse_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both typed tables as files for a warehouse's bulk load; returns the readings read back from them."""
    readings, summary, root = typed_tables(spark, data_dir)
    warehouse.export_files(summary, f"{root}/warehouse/summary")
    warehouse.export_files(readings, f"{root}/warehouse/readings")
    return warehouse.read_export(spark, f"{root}/warehouse/readings", readings.schema)


def load_readings_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned batch, skipping keys already stored; returns the table."""
    readings, _, _ = current_tables(spark, data_dir, "load-idempotent", with_summary=False)
    readings.append_new(clean(spark, data_dir))
    return readings.read()


def append_readings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned batch, refusing the whole batch if any key is stored.

    On refusal the error is logged and the unchanged table is returned.
    """
    readings, _, _ = current_tables(spark, data_dir, "append-strict", with_summary=False)
    try:
        readings.append_strict(clean(spark, data_dir))
    except KeyConflictError as err:
        log.warning("append refused: %s", err)
    return readings.read()


def refresh_day_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch, then rebuild every day it touches; returns the summary table."""
    readings, summary, _ = current_tables(spark, data_dir, "refresh-days")
    load_batch(readings, summary, clean(spark, data_dir))
    return summary.read()


def full_refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the whole summary table with the current batch's summary."""
    _, summary, _ = current_tables(spark, data_dir, "full-refresh")
    summary.replace_all(daily_summary(clean(spark, data_dir)))
    return summary.read()


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2026, 3, 10),
    last: dt.date = dt.date(2026, 3, 12),
) -> DataFrame:
    """Recompute and replace the summaries of ``first`` to ``last`` from the stored readings."""
    readings, summary, _ = current_tables(spark, data_dir, "backfill")
    summary.backfill(readings.read(), first, last)
    return summary.read()


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only when the pre-load checks pass; otherwise write nothing.

    Returns the readings table afterwards (unchanged when a check failed).
    """
    readings, summary, _ = current_tables(spark, data_dir, "quality-gate")
    try:
        load_batch(readings, summary, clean(spark, data_dir), checks=True)
    except QualityCheckError as err:
        log.warning("load stopped: %s", err)
    return readings.read()


def compact_readings_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch, then compact every day it touched; returns the readings table.

    Each load adds files to the days it touches; compaction rewrites those
    days into few files sorted by key, leaving rows and ids as they were.
    """
    readings, _, _ = current_tables(spark, data_dir, "compact", with_summary=False)
    days = readings.append_new(clean(spark, data_dir))
    readings.compact(days)
    return readings.read()


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable id per clean reading, a function of (city, extracted_at) only."""
    return clean(spark, data_dir).select("city", "extracted_at", reading_id().alias("id"))


def numbered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean readings with ids from 1 on, without gaps or collisions at any size."""
    folder = fresh_folder(spark, "numbered")
    clean(spark, data_dir).write.parquet(folder)
    return number_rows(spark.read.parquet(folder), ("city", "extracted_at"))[0].select("id", *READING_COLUMNS)


def transform_task(spark: SparkSession, staged_rows: DataFrame, readings_path: str, summary_path: str) -> None:
    """Clean a staged batch and summarise it, replacing whatever both paths held."""
    readings = cleaning.clean_readings(staged_rows)
    readings.write.mode("overwrite").parquet(readings_path)
    daily_summary(spark.read.parquet(readings_path)).write.mode("overwrite").parquet(summary_path)


def overwrite_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform task into fixed paths; returns the readings path read back."""
    root = fresh_folder(spark, "transform")
    transform_task(spark, staged(spark, data_dir), f"{root}/clean", f"{root}/summary")
    return spark.read.parquet(f"{root}/clean")


def replay_archive_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild readings from raw JSON-array files and load them without duplicates.

    Bad files and records go to ``<work folder>/quarantine`` with file name
    and reason; the archive itself is only read.
    """
    readings, summary, root = current_tables(spark, data_dir, "replay-archive")
    files = read_table(spark, data_dir, "archive_files")
    flat = replies.replay_with_quarantine(files, f"{root}/quarantine").drop("file_name")
    load_batch(readings, summary, cleaning.clean_readings(flat))
    return readings.read()


def stage_flat_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage flattened replies as Parquet, one folder per run; returns all staged rows."""
    root = fresh_folder(spark, "staged")
    flat = replies.flatten_observations(read_table(spark, data_dir, "observations"))
    archive.stage_runs(spark, flat, root)
    return archive.read_staged(spark, root)


def archive_fetch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every request result under one folder per run; returns the archive."""
    root = fresh_folder(spark, "archive")
    archive.archive_runs(spark, read_table(spark, data_dir, "fetch_log"), root)
    return archive.read_archive(spark, root)


def mirror_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the archived files to a second location; returns the mirror read back."""
    target = fresh_folder(spark, "mirror")
    files = read_table(spark, data_dir, "archive_files").select("file_name", F.col("content"))
    location = archive.mirror_files(spark, files, target)
    return archive.read_mirror(spark, location)


# -- reference SQL for the tables afterwards (id values are open, so left out) --

_READING_VALUES = q.READING_COLUMNS_SQL
_STORED_PLUS_NEW = f"""{q.CLEAN_CTE},
after AS (
    SELECT {_READING_VALUES} FROM stored_readings
    UNION ALL
    SELECT {_READING_VALUES} FROM clean c
    WHERE NOT EXISTS (SELECT 1 FROM stored_readings s
                      WHERE s.city = c.city AND s.extracted_at IS NOT DISTINCT FROM c.extracted_at)
)"""

READINGS_AFTER_IDEMPOTENT_LOAD_SQL = f"""
WITH {_STORED_PLUS_NEW}
SELECT * FROM after
"""

SUMMARY_AFTER_DAY_REFRESH_SQL = f"""
WITH {_STORED_PLUS_NEW},
days AS (SELECT DISTINCT ingested_date FROM clean)
SELECT city, country, ingested_date, avg_temp_c, max_temp_c, min_temp_c, avg_humidity, avg_wind_speed,
       rainy_readings, total_readings
FROM stored_summary s
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.ingested_date IS NOT DISTINCT FROM s.ingested_date)
UNION ALL
SELECT city, country, ingested_date, {q.summary_measures()}
FROM after a
WHERE EXISTS (SELECT 1 FROM days d WHERE d.ingested_date IS NOT DISTINCT FROM a.ingested_date)
GROUP BY city, country, ingested_date
"""

SUMMARY_AFTER_FULL_REFRESH_SQL = f"""
WITH {q.CLEAN_CTE}
SELECT city, country, ingested_date, {q.summary_measures()}
FROM clean GROUP BY city, country, ingested_date
"""

SUMMARY_AFTER_BACKFILL_SQL = f"""
SELECT city, country, ingested_date, avg_temp_c, max_temp_c, min_temp_c, avg_humidity, avg_wind_speed,
       rainy_readings, total_readings
FROM stored_summary
WHERE ingested_date IS NULL OR ingested_date NOT BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'
UNION ALL
SELECT city, country, ingested_date, {q.summary_measures()}
FROM stored_readings
WHERE ingested_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'
GROUP BY city, country, ingested_date
"""

STORED_READINGS_SQL = f"SELECT {_READING_VALUES} FROM stored_readings"
