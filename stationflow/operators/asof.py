"""As-of join: give each row the latest earlier row of another table.

A window over a whole entity would put a busy one into a single task. Both
tables are therefore cut into entity-days. What came before a day is carried
into it as one row, found in a window over days instead of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(rows: DataFrame, events: DataFrame, by: Sequence[str], time_col: str, matched: str = "latest") -> DataFrame:
    """``rows`` with a struct column ``matched``: the latest row of ``events`` with the same
    ``by`` columns whose time is at or before the row's own, however old.

    ``time_col`` is the time's name in both tables; ``matched`` holds it and all columns of
    ``events`` outside ``by``. It is null where there is no such event, or where the row's
    time or a ``by`` column is null. Of events of one instant the largest counts, as a whole.
    Every row comes back once, repeated ones too. Needs room for two more columns,
    ``_day`` and ``_is_row``.
    """
    by = list(by)
    complete = F.lit(True)
    for name in (*by, time_col):
        complete = complete & F.col(name).isNotNull()
    day = F.to_date(time_col)
    event = F.struct(time_col, *(c for c in events.columns if c not in (*by, time_col)))
    # of events at one instant a single one is needed
    known = events.where(complete).groupBy(*by, time_col).agg(F.max(event).alias(matched)).withColumn("_day", day)

    asked = rows.where(complete).withColumn("_day", day)
    last = known.groupBy(*by, "_day").agg(F.max(matched).alias(matched))
    days = last.unionByName(asked.select(*by, "_day").distinct(), allowMissingColumns=True).groupBy(*by, "_day").agg(F.max(matched).alias(matched))
    earlier = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn(matched, F.last(matched, ignorenulls=True).over(earlier)).where(F.col(matched).isNotNull())

    marks = known.unionByName(carried, allowMissingColumns=True).withColumn(time_col, F.col(matched)[time_col]).withColumn("_is_row", F.lit(False))
    both = asked.withColumn("_is_row", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    so_far = Window.partitionBy(*by, "_day").orderBy(time_col, "_is_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn(matched, F.last(matched, ignorenulls=True).over(so_far)).where("_is_row").drop("_day", "_is_row")
    return found.unionByName(rows.where(~complete), allowMissingColumns=True).select(*rows.columns, matched)
