"""A replay-safe sink for update-mode streaming aggregations.

Each micro-batch's updated groups are written to their own folder
``batch=<id>`` with overwrite, so a micro-batch replayed after a failure
replaces its own output instead of adding to it. The current value of each
group is its row from the highest batch id.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"
log = logging.getLogger(__name__)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a changelog with their ``batch`` (none when the stream never produced one)."""
    full = StructType(schema.fields + [StructField(BATCH, LongType(), True)])
    try:
        log = spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], full)
    return log


def latest(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The last written row of every group in a changelog of rows shaped like ``schema``."""
    log = written(spark, path, schema)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    pick = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return log.groupBy(*keys).agg(pick).select(*keys, "_v.*")


def run_available(stream: DataFrame, path: str, checkpoint: str, mode: str = "update") -> int:
    """Process everything available now into the changelog and stop.

    Returns how many rows came too late for the watermark and were dropped. Dropping happens
    after rows are partly grouped, so rows of one group can count as one.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(changelog_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    late: dict[int, int] = {}
    running = True
    while running:  # progress is only kept for the latest batches
        running = not query.awaitTermination(1)
        for progress in query.recentProgress:
            late[progress["batchId"]] = sum(state["numRowsDroppedByWatermark"] for state in progress["stateOperators"])
    dropped = sum(late.values())
    if dropped:
        log.warning("%d rows came too late for the watermark and were dropped", dropped)
    return dropped
