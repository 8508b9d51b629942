"""Raw reply archive, flat staging and the archive mirror.

The archive is JSON Lines, one folder per run (``run_id=<id>``), with reply
bodies kept verbatim as text so unknown fields and escapes survive. JSON
Lines splits across tasks; a JSON array per file would not. A run that is
complete is never written again: archiving it once more fails.

Every write is an attempt with a folder of its own inside each run's folder.
When all its rows are there, one small file under ``_metrics`` says so. Readers
take complete attempts only, so what a stopped write left behind is neither
read nor mistaken for the run, and the run can simply be written again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from stationflow.schemas import FETCH_LOG, STAGED

RUN = "run_id"
ATTEMPT = "attempt"
MIRROR = StructType(
    [StructField("file_name", StringType(), True), StructField("content", BinaryType(), True)]
)
METRICS = StructType(
    [
        StructField(RUN, StringType(), True),
        StructField("rows_written", LongType(), True),
        StructField("failures", LongType(), True),
        StructField(ATTEMPT, StringType(), True),
    ]
)


class RunExistsError(RuntimeError):
    """A run is already complete in an immutable archive."""


def _folder_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The complete runs under ``root``: rows written, failures and attempt."""
    if not _folder_exists(spark, f"{root}/_metrics"):
        return spark.createDataFrame([], METRICS)
    return spark.read.schema(METRICS).parquet(f"{root}/_metrics")


def existing_runs(spark: SparkSession, root: str, runs: list[str]) -> list[str]:
    """Which of ``runs`` are complete under ``root``."""
    # One value per run: bounded by the runs, not the rows.
    done = {r[0] for r in run_metrics(spark, root).select(RUN).collect()}
    return [r for r in runs if r in done]


def without_runs(rows: DataFrame, done: DataFrame) -> DataFrame:
    """``rows`` of runs that ``done`` does not list; a null run is a run."""
    listed = done.select(F.col(RUN).alias("_done")).distinct()
    return rows.join(listed, rows[RUN].eqNullSafe(listed["_done"]), "left_anti")


def _runs_of(batch: DataFrame) -> list[str]:
    # One value per run in the batch: bounded by the runs, not the rows.
    return [r[0] for r in batch.select(RUN).distinct().collect()]


def _write_attempt(rows: DataFrame, root: str, fmt: str, failed: Column) -> DataFrame:
    """Write ``rows`` by run, then what was written per run. Returns the latter."""
    spark, attempt = rows.sparkSession, uuid.uuid4().hex
    # Rows of a run are brought together first, so a run has few files.
    tagged = rows.withColumn(ATTEMPT, F.lit(attempt)).hint("rebalance", RUN)
    tagged.write.format(fmt).mode("append").partitionBy(RUN, ATTEMPT).save(root)
    written = spark.read.schema(tagged.schema).format(fmt).load(root).filter(F.col(ATTEMPT) == attempt)
    counts = written.groupBy(RUN).agg(F.count(F.lit(1)).alias("rows_written"), F.count_if(failed).alias("failures"))
    # One file, so either all runs of the attempt are complete or none is.
    counts.withColumn(ATTEMPT, F.lit(attempt)).coalesce(1).write.mode("append").parquet(f"{root}/_metrics")
    return spark.read.schema(METRICS).parquet(f"{root}/_metrics").filter(F.col(ATTEMPT) == attempt).drop(ATTEMPT)


def _read_complete(spark: SparkSession, root: str, fmt: str, schema: StructType) -> DataFrame:
    done = spark.read.schema(METRICS).parquet(f"{root}/_metrics").select(ATTEMPT).distinct()
    rows = spark.read.schema(StructType([*schema.fields, METRICS[ATTEMPT]])).format(fmt).load(root)
    return rows.join(done, ATTEMPT, "left_semi").select(*schema.names)


def archive_runs(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """Append request results under ``root/run_id=<id>/`` as JSON Lines.

    Fails before writing if any run of the batch is already archived.
    Returns rows written and failures per run, also kept under
    ``root/_metrics`` (folders starting with '_' are skipped by readers).
    """
    clash = existing_runs(spark, root, _runs_of(requests))
    if clash:
        raise RunExistsError(f"{len(clash)} runs already archived, e.g. {min(map(str, clash))}")
    ok = (F.col("status") == 200) & F.col("error").isNull() & F.col("body").isNotNull()
    return _write_attempt(requests.select(*FETCH_LOG.names), root, "json", ~ok)


def archive_missing_runs(spark: SparkSession, requests: DataFrame, root: str) -> None:
    """Archive the runs of ``requests`` that are not complete under ``root`` yet."""
    missing = without_runs(requests, run_metrics(spark, root))
    if not missing.isEmpty():
        archive_runs(spark, missing, root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The JSON Lines archive as fetch_log rows."""
    return _read_complete(spark, root, "json", FETCH_LOG)


def write_missing_runs(rows: DataFrame, root: str) -> list[str]:
    """Write ``rows`` as Parquet, one folder per run, but for runs that are complete
    under ``root``; returns the runs written."""
    new = without_runs(rows, run_metrics(rows.sparkSession, root))
    todo = _runs_of(new)
    if todo:
        _write_attempt(new, root, "parquet", F.lit(False))
    return todo


def stage_runs(spark: SparkSession, flat: DataFrame, root: str) -> list[str]:
    """Write flat observations as Parquet, one folder per run, declared types.

    Runs already staged are left as they are; returns the runs written.
    """
    return write_missing_runs(flat.select(*[F.col(f.name).cast(f.dataType) for f in STAGED.fields]), root)


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    return _read_complete(spark, root, "parquet", STAGED)


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as (file_name relative to root, raw bytes)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # Listed paths are fully qualified (``file:/...``, ``s3a://...``); the
    # relative name starts right after the first occurrence of the root.
    bare = root.rstrip("/").split(":", 1)[-1] if "://" not in root else root.rstrip("/")
    start = F.locate(bare, F.col("path")) + F.lit(len(bare) + 1)
    rel = F.col("path").substr(start, F.lit(1 << 30))
    return files.select(rel.alias("file_name"), F.col("content"))


def mirror_files(spark: SparkSession, files: DataFrame, target: str) -> str:
    """Copy archive files (file_name, content) to ``target``; returns ``target``.

    The mirror is a Parquet dataset of file names and their bytes, which any
    Hadoop file system URI can hold (``s3a://`` in production). Files already
    mirrored are skipped, so mirroring again writes nothing.
    """
    rows = files.select(F.col("file_name"), F.col("content").cast("binary").alias("content"))
    if _folder_exists(spark, target):
        have = spark.read.schema(MIRROR).parquet(target).select("file_name")
        rows = rows.join(have, "file_name", "left_anti")
    rows.write.mode("append").parquet(target)
    return target


def read_mirror(spark: SparkSession, target: str) -> DataFrame:
    # A cast keeps the bytes as they are, even a file cut inside a character.
    return spark.read.schema(MIRROR).parquet(target).select("file_name", F.col("content").cast("string").alias("content"))
