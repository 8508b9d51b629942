"""The readings table and the daily summary table as Parquet partitioned by day.

Partitioning by ``ingested_date`` makes every maintenance step touch only
the days it needs: key lookups for an append read the batch's days, and a
summary refresh rewrites only those days (dynamic partition overwrite).

Parquet has no transactions, so one writer per table is assumed and the
order of steps is what keeps re-runs safe: readings first, then the
summaries of every day the batch touches. The touched days come from the
batch itself, not from the rows that turned out new, so a re-run after a
crash between the two writes still rebuilds the summary.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.quality import KeyConflictError, require_checks, require_conforming
from stationflow.operators.summaries import daily_summary
from stationflow.schemas import (
    READINGS_TABLE,
    READINGS_TABLE_COLUMNS,
    SUMMARY_TABLE,
    SUMMARY_TABLE_COLUMNS,
)
from stationflow.sinks.ids import number_rows, reading_id, summary_id
from stationflow.sinks.workspace import shared_root

DAY = "ingested_date"
READING_KEY = ("city", "extracted_at")
SUMMARY_KEY = ("city", "country")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


# -- generic helpers -------------------------------------------------------------

def table_exists(spark: SparkSession, path: str, schema) -> bool:
    """Whether a table folder exists (resolving a missing path fails at once)."""
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_partitioned(spark: SparkSession, path: str, schema, columns: Sequence[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


def day_filter(days: Iterable[dt.date | None], column: str = DAY) -> Column:
    """Predicate selecting the given days (a None day selects the null partition).

    Literal values let the scan prune partitions before reading any file.
    """
    days = list(days)
    known = [d for d in days if d is not None]
    cond = F.col(column).isin(*known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(column).isNull()
    return cond


def touched_days(batch: DataFrame) -> list[dt.date | None]:
    """Distinct days of a batch. The list is bounded by the calendar, not the
    rows, so collecting it is safe."""
    return [r[0] for r in batch.select(DAY).distinct().collect()]


def write_days(
    df: DataFrame, path: str, mode: str, order: Sequence[str] = (), overwrite_days_only: bool = True
) -> None:
    """Write partitioned by day. The rebalance hint lets adaptive execution
    size the files: small days are coalesced and a hot day is split, instead
    of every task writing one small file per day. Rows are sorted by
    ``order`` within each day, so Parquet min/max statistics let later key
    lookups skip row groups."""
    rows = df.hint("rebalance", DAY).sortWithinPartitions(DAY, *order)
    writer = rows.write.mode(mode).partitionBy(DAY)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if overwrite_days_only else "static")
    writer.parquet(path)


def empty_days(table: DataFrame, path: str, days: Sequence[dt.date | None]) -> None:
    """Remove all rows of the given days from the ``table`` at ``path``."""
    empty = table.limit(0).drop(DAY)
    for d in touched_days(table.filter(day_filter(days))):
        folder = NULL_PARTITION if d is None else d.isoformat()
        empty.write.mode("overwrite").parquet(f"{path}/{DAY}={folder}")


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the block, unless a caller already did; only what
    this block persisted is released at its end."""
    mine = not df.storageLevel.useMemory and not df.storageLevel.useDisk
    if mine:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        if mine:
            df.unpersist()


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def matched_by_key(rows: DataFrame, others: DataFrame, how: str, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """``rows`` whose key is among ``others`` (``how='left_semi'``) or is not (``'left_anti'``); nulls are equal.

    Only keys with a null are compared null-safely. The others are compared by plain equality, so
    rows that de-duplication has already spread by key are not shuffled once more for the join.
    """
    def part(side: DataFrame, with_null: bool) -> DataFrame:
        null = reduce(or_, [F.col(k).isNull() for k in keys])
        return side.filter(null if with_null else ~null)

    plain, known = part(rows, False), part(others, False)
    equal = reduce(and_, [plain[k] == known[k] for k in keys])
    partly_null, known_partly = part(rows, True), part(others, True)
    return plain.join(known, equal, how).unionByName(
        partly_null.join(known_partly, null_safe_keys(partly_null, known_partly, keys), how)
    )


# -- readings table ----------------------------------------------------------------

class ReadingsTable:
    """Readings keyed by (city, extracted_at) with a surrogate id.

    Ids of new rows are hashes of their key or, with ``numbered``, the numbers after the
    highest id so far. Use one kind for a table from its first row on, and one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, numbered: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.numbered = numbered
        self.last_appended = 0

    def create(self, rows: DataFrame | None = None) -> "ReadingsTable":
        """Create the table if absent, optionally from existing rows (which keep their ids)."""
        if table_exists(self.spark, self.path, READINGS_TABLE):
            return self
        if rows is None:
            rows = self.spark.createDataFrame([], READINGS_TABLE)
        rows = rows.select(*READINGS_TABLE_COLUMNS)
        # The table comes last: if creating stops before it, the next call does all of this again.
        astray = rows.filter(~F.col(DAY).eqNullSafe(F.col("extracted_at").cast("date")))
        astray.select(*READING_KEY).distinct().write.mode("append").parquet(self.astray_path)
        if self.numbered:
            self._reserve(rows.agg(F.max("id")).first()[0] or 0)
        write_days(rows, self.path, "errorifexists", READING_KEY)
        return self

    @property
    def numbers_path(self) -> str:
        """The highest id given out by each load of a numbered table."""
        return f"{self.path}_highest_ids"

    def _reserve(self, highest: int) -> None:
        self.spark.createDataFrame([(highest,)], "highest long").coalesce(1).write.mode("append").parquet(self.numbers_path)

    def _with_ids(self, fresh: DataFrame) -> DataFrame:
        if not self.numbered:
            return fresh.withColumn("id", reading_id())
        highest = self.spark.read.schema("highest long").parquet(self.numbers_path).agg(F.max("highest")).first()[0]
        # numbered and written from one stored copy; numbers are taken before the rows are
        # written, so a load that stops can leave a gap but never has its numbers given twice
        shared_root(self.spark)
        rows, last = number_rows(fresh.checkpoint(), READING_KEY, after=highest)
        self._reserve(last)
        return rows

    @property
    def astray_path(self) -> str:
        """Keys of rows the table was created with whose day is not that of their time.

        A lookup by day misses them. Later appends always agree on the day.
        """
        return f"{self.path}_keys_on_other_days"

    def read(self) -> DataFrame:
        return read_partitioned(self.spark, self.path, READINGS_TABLE, READINGS_TABLE_COLUMNS)

    def register(self, name: str = "readings") -> str:
        """Expose the table to SQL in this session (day filters still prune partitions)."""
        self.read().createOrReplaceTempView(name)
        return name

    def keys_on(self, days: Sequence[dt.date | None]) -> DataFrame:
        """Distinct stored keys of the given days (partition-pruned scan), and those filed under another day.

        Stored rows may repeat a key; making the keys unique (a partial
        aggregation) keeps a much-repeated key from loading one join task.
        """
        keys = self.read().filter(day_filter(days)).select(*READING_KEY)
        schema = keys.schema
        if table_exists(self.spark, self.astray_path, schema):
            keys = keys.unionByName(self.spark.read.schema(schema).parquet(self.astray_path))
        return keys.distinct()

    def _new_rows(self, batch: DataFrame, days) -> DataFrame:
        fresh = matched_by_key(batch, self.keys_on(days), "left_anti")
        return self._with_ids(fresh).select(*READINGS_TABLE_COLUMNS)

    def append_new(
        self, batch: DataFrame, days: Sequence[dt.date | None] | None = None, count: bool = False
    ) -> list:
        """Append the batch rows whose key is not stored yet; returns the batch's days.

        A re-run of the same batch appends nothing. Stored rows are never
        rewritten. With ``count`` the number of appended rows is kept in
        ``last_appended`` (the new rows are then computed once, counted and
        written).
        """
        with computed_once(batch):
            days = touched_days(batch) if days is None else list(days)
            self.last_appended = 0
            if days and count:
                with computed_once(self._new_rows(batch, days)) as rows:
                    self.last_appended = rows.count()
                    write_days(rows, self.path, "append", READING_KEY)
            elif days:
                write_days(self._new_rows(batch, days), self.path, "append", READING_KEY)
            return days

    def append_strict(self, batch: DataFrame) -> list:
        """Append the whole batch, or raise before writing if any key is already stored."""
        with computed_once(batch):
            days = touched_days(batch)
            if days:
                repeated = matched_by_key(batch, self.keys_on(days), "left_semi").count()
                if repeated:
                    raise KeyConflictError(f"{repeated} batch keys are already stored; nothing written")
                rows = self._with_ids(batch).select(*READINGS_TABLE_COLUMNS)
                write_days(rows, self.path, "append", READING_KEY)
            return days

    def compact(self, days: Sequence[dt.date | None]) -> None:
        """Rewrite the given days into few, key-sorted files; rows and ids unchanged.

        Spark will not overwrite a path it is still reading, so the days are
        first checkpointed to the shared checkpoint folder (cutting the
        lineage to the table's current files), then written back with a
        dynamic partition overwrite.
        """
        days = list(days)
        if not days:
            return
        rows = self.read().filter(day_filter(days)).checkpoint(eager=True)
        write_days(rows, self.path, "overwrite", READING_KEY)

    def exchange(self, keys: DataFrame, rows: DataFrame, days: Sequence[dt.date | None]) -> None:
        """Take the readings with these keys out of the given days and put ``rows`` in.

        All other rows of the days keep their values and ids. Doing it again changes nothing,
        since ids follow from keys; a numbered table would give new ones and is refused.
        """
        if self.numbered:
            raise ValueError("readings of a numbered table can't be exchanged")
        if not days:
            return
        stored = self.read().filter(day_filter(days))
        left = matched_by_key(stored, keys, "left_anti")
        shared_root(self.spark)
        content = left.unionByName(self._with_ids(rows).select(*READINGS_TABLE_COLUMNS)).checkpoint()
        write_days(content, self.path, "overwrite", READING_KEY)
        held = touched_days(content)
        empty_days(self.read(), self.path, [d for d in days if d not in held])


# -- summary table -----------------------------------------------------------------

class SummaryTable:
    """Daily summary keyed by (city, country, ingested_date) with a surrogate id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, rows: DataFrame | None = None) -> "SummaryTable":
        if table_exists(self.spark, self.path, SUMMARY_TABLE):
            return self
        if rows is None:
            rows = self.spark.createDataFrame([], SUMMARY_TABLE)
        write_days(rows.select(*SUMMARY_TABLE_COLUMNS), self.path, "errorifexists", SUMMARY_KEY)
        return self

    def read(self) -> DataFrame:
        return read_partitioned(self.spark, self.path, SUMMARY_TABLE, SUMMARY_TABLE_COLUMNS)

    def register(self, name: str = "daily_summary") -> str:
        """Expose the table to SQL in this session (day filters still prune partitions)."""
        self.read().createOrReplaceTempView(name)
        return name

    def _with_ids(self, summary: DataFrame) -> DataFrame:
        return summary.withColumn("id", summary_id()).select(*SUMMARY_TABLE_COLUMNS)

    def replace_days(
        self, readings: DataFrame, days: Sequence[dt.date | None], may_be_empty: bool = False
    ) -> None:
        """Recompute the given days from all their readings and replace just those days.

        Days touched by a load always have readings. With ``may_be_empty``
        (a backfill range) days without readings are emptied as well.
        """
        days = list(days)
        if not days:
            return
        fresh = self._with_ids(daily_summary(readings.filter(day_filter(days))))
        write_days(fresh, self.path, "overwrite", SUMMARY_KEY)
        if may_be_empty:
            left = touched_days(readings.filter(day_filter(days)))
            empty_days(self.read(), self.path, [d for d in days if d not in left])

    def replace_all(self, summary: DataFrame) -> None:
        """Delete every row, then insert ``summary`` (column names and types kept)."""
        write_days(self._with_ids(summary), self.path, "overwrite", SUMMARY_KEY, overwrite_days_only=False)

    def backfill(self, readings: DataFrame, first: dt.date, last: dt.date) -> None:
        """Recompute and replace the days from ``first`` to ``last`` inclusive."""
        n = (last - first).days + 1
        self.replace_days(readings, [first + dt.timedelta(days=i) for i in range(n)], may_be_empty=True)


# -- the load ------------------------------------------------------------------------

def load_batch(
    readings: ReadingsTable,
    summary: SummaryTable,
    batch: DataFrame,
    on_conflict: str = "ignore",
    checks: bool = False,
    conform: bool = False,
    count: bool = False,
) -> list:
    """Load clean readings, then rebuild the summaries of every day they touch.

    ``on_conflict='ignore'`` skips keys already stored (a re-run changes
    nothing); ``'error'`` raises before writing if any key is stored. With
    ``checks`` the pre-load checks run first and a failure writes nothing;
    with ``conform`` values that do not fit the stored types stop the load;
    with ``count`` the readings table records how many rows were appended.
    """
    if on_conflict not in ("ignore", "error"):
        raise ValueError(f"on_conflict must be 'ignore' or 'error', not {on_conflict!r}")
    # The batch feeds the checks, the day list and the write: compute it once.
    with computed_once(batch):
        if checks:
            require_checks(batch)
        if conform:
            require_conforming(batch)
        if on_conflict == "ignore":
            days = readings.append_new(batch, count=count)
        else:
            days = readings.append_strict(batch)
        summary.replace_days(readings.read(), days)
        return days
