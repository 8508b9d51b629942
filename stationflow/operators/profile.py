"""Column profiles: how complete and how varied every column is, for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def profile_columns(batch: DataFrame, by: str = "run_id") -> DataFrame:
    """One row per value of ``by`` and other column of ``batch``: ``column_name``, ``rows``, ``nulls``,
    ``nans``, ``distinct_values``, ``min_value`` and ``max_value``.

    Columns hold text or numbers. Null and NaN are no values; text has no smallest or largest.
    All columns are profiled in one pass: equal values are first counted together, which
    takes a run with few different values to few rows before anything is shuffled.
    """
    cells = []
    for field in batch.schema.fields:
        if field.name == by:
            continue
        if not isinstance(field.dataType, (StringType, NumericType)):
            raise TypeError(f"{field.name} is neither text nor a number")
        text = isinstance(field.dataType, StringType)
        nothing = F.lit(None)
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                (F.col(field.name) if text else nothing.cast("string")).alias("text"),
                (nothing.cast("double") if text else F.col(field.name).cast("double")).alias("number"),
            )
        )
    counted = batch.select(by, F.inline(F.array(*cells))).groupBy(by, "column_name", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    number, nan = F.col("number"), F.coalesce(F.isnan("number"), F.lit(False))
    null = F.col("text").isNull() & number.isNull()
    return counted.groupBy(by, "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(null, F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(nan, F.col("n")).otherwise(0)).alias("nans"),
        F.count_if(~null & ~nan).alias("distinct_values"),
        F.min(F.when(~nan, number)).alias("min_value"),
        F.max(F.when(~nan, number)).alias("max_value"),
    )
