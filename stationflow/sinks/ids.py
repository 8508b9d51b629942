"""Surrogate ids: hashes of the key, or numbers without gaps.

A hashed id needs no global ordering. It is a 63-bit hash of the row's key: the same key gets the same id in
every run, batch split and partitioning, so a re-run writes the same ids and
no task has to count rows of other tasks. Distinct keys collide with
probability about n^2 / 2^64 for n keys, which is likely from about 3e9 keys on.

Numbered ids never collide. Rows are numbered within buckets in parallel, and each
bucket starts where the ones before it end; only the buckets' sizes reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITIVE = 0x7FFFFFFFFFFFFFFF


def surrogate_id(*key: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    return F.xxhash64(*cols).bitwiseAND(F.lit(_POSITIVE))


def reading_id() -> Column:
    return surrogate_id("city", "extracted_at")


def summary_id() -> Column:
    return surrogate_id("city", "country", "ingested_date")


def number_rows(rows: DataFrame, key: Sequence[str], after: int = 0, bucket_rows: int = 1_000_000, most_buckets: int = 10_000) -> tuple[DataFrame, int]:
    """``rows`` with ``id`` numbers from ``after + 1`` on, without gaps, and the last number given.

    ``key`` must tell the rows apart; which row gets which number then depends on the rows
    alone, not on how they are spread, so a task that runs again gives the same ones.
    ``rows`` is computed three times unless it is stored or persisted.
    """
    buckets = min(rows.count() // bucket_rows + 1, most_buckets)
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    sizes = sorted((r["_bucket"], r["count"]) for r in bucketed.groupBy("_bucket").count().collect())
    ends = list(accumulate((size for _, size in sizes), initial=after))
    starts = rows.sparkSession.createDataFrame([(b, start) for (b, _), start in zip(sizes, ends, strict=False)], "_bucket long, _start long")
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key))
    numbered = bucketed.join(F.broadcast(starts), "_bucket").withColumn("id", F.col("_start") + place)
    return numbered.drop("_bucket", "_start"), ends[-1]
