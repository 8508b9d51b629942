"""Readings and summary tables whose definitions hold column types and lengths.

They are tables of the session's catalog, kept as Parquet at a given path and
partitioned by day. Spark refuses a write that breaks a declared type or length,
so rows moved in are checked first: those that do not fit, or repeat a key, go to
quarantine with the reason, and no value is cut or made null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stationflow.functions.rounding import round2
from stationflow.operators.quality import DECIMAL_COLUMNS, VARCHAR_LIMITS, unfit_values
from stationflow.schemas import READINGS_TABLE, SUMMARY_TABLE
from stationflow.sinks.tables import DAY, READING_KEY, SUMMARY_KEY, day_filter, null_safe_keys, table_exists, write_days

DECIMAL = "decimal(6,2)"
COUNTS = ("rainy_readings", "total_readings")


@dataclass(frozen=True)
class TypedTable:
    """What a table holds: its columns, its unique key, its two-place decimals and its text lengths."""

    schema: StructType
    key: tuple[str, ...]
    decimals: tuple[str, ...]
    lengths: tuple[tuple[str, int], ...]

    def create(self, spark: SparkSession, name: str, path: str) -> None:
        """Define the table ``name`` over ``path`` unless the catalog has it; data already there is kept."""
        types = {f.name: f.dataType.simpleString() for f in self.schema.fields}
        types |= dict.fromkeys(self.decimals, DECIMAL) | {c: f"varchar({n})" for c, n in self.lengths}
        columns = ", ".join(f"{c} {kind}" for c, kind in types.items())
        held = table_exists(spark, path, self.schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({DAY}) LOCATION '{path}'")
        if held:
            spark.catalog.recoverPartitions(name)

    def move_in(self, rows: DataFrame, name: str, quarantine: str) -> None:
        """Add ``rows`` to the table, each key once, and write the others to ``quarantine``.

        Decimals are rounded first. Of the fitting rows with a key the one with the
        smallest id stays; nulls in keys are equal. ``quarantine`` gets ``id``,
        ``reason`` and ``copies`` (how many equal rows), and is replaced when the
        move runs again, which adds only keys that the table lacks.
        """
        columns = [f.name for f in self.schema.fields]
        others = [c for c in columns if c not in self.key]
        rounded = rows.select(*[round2(F.col(c)).alias(c) if c in self.decimals else F.col(c) for c in columns])
        problem = F.get(unfit_values(self.decimals, self.lengths), F.lit(0))
        # Equal rows are counted, and a key's first row is found, by aggregates
        # that combine inside map tasks, so a much-repeated key is no single task.
        counted = rounded.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        counted = counted.withColumn("reason", F.concat(problem["column_name"], F.lit(" "), problem["problem"]))
        first = counted.filter(F.col("reason").isNull()).groupBy(*self.key).agg(F.min(F.struct(*others)).alias("first"))

        marked = counted.join(first, null_safe_keys(counted, first, self.key), "left")
        stays = F.col("reason").isNull() & F.struct(*others).eqNullSafe(F.col("first"))
        spare = marked.select(
            "id", F.coalesce("reason", F.lit("repeated key")).alias("reason"), (F.col("copies") - stays.cast("int")).alias("copies")
        )
        spare.filter(F.col("copies") > 0).write.mode("overwrite").parquet(quarantine)

        self.append_new(first.select(*self.key, "first.*"), name)

    def _typed(self, rows: DataFrame, name: str) -> DataFrame:
        types = {f.name: f.dataType for f in rows.sparkSession.table(name).schema}
        return rows.select(*[F.col(c).cast(kind) for c, kind in types.items()])

    def append_new(self, rows: DataFrame, name: str, days: Sequence[dt.date | None] | None = None) -> None:
        """Add the rows whose key the table lacks. ``rows`` fit the types and hold a key once.

        ``days`` limits the search for stored keys; it suits tables whose rows
        all lie under the day of their key's time.
        """
        table = rows.sparkSession.table(name)
        stored = table if days is None else table.filter(day_filter(days))
        new = rows.join(stored, null_safe_keys(rows, stored, self.key), "left_anti").hint("rebalance", DAY)
        self._typed(new, name).write.insertInto(name)

    def replace_days(self, rows: DataFrame, name: str, path: str) -> None:
        """Put ``rows`` in place of all rows of the days they cover."""
        write_days(self._typed(rows, name), path, "overwrite", self.key)
        rows.sparkSession.catalog.recoverPartitions(name)


READINGS = TypedTable(READINGS_TABLE, READING_KEY, DECIMAL_COLUMNS, VARCHAR_LIMITS)
SUMMARY = TypedTable(
    StructType([StructField(f.name, IntegerType() if f.name in COUNTS else f.dataType) for f in SUMMARY_TABLE]),
    (*SUMMARY_KEY, DAY),
    ("avg_temp_c", "max_temp_c", "min_temp_c", "avg_humidity", "avg_wind_speed"),
    tuple((c, n) for c, n in VARCHAR_LIMITS if c in SUMMARY_KEY),
)
