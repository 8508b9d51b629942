"""The hourly run: fetch every enabled key, archive, check, clean, load, summarise.

Order of side effects:

1. fetch once and checkpoint the replies (no request is ever repeated);
2. stop if no request succeeded, before anything is written;
3. archive the run (immutable, one folder per run);
4. parse the archived replies, quarantining corrupt ones;
5. clean, run the pre-load checks and the stored-type check;
6. load readings idempotently, then rebuild every touched day's summary.

A retried run finds its archive folder and replays it without fetching; the
idempotent load then adds nothing that is already stored and rewrites the
same summaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import cleaning
from stationflow.operators.fetchlog import fetch_run_metrics, require_success
from stationflow.sinks.archive import archive_runs, existing_runs, read_archive
from stationflow.sinks.tables import ReadingsTable, SummaryTable, computed_once, load_batch
from stationflow.sinks.workspace import shared_root
from stationflow.sources.fetch import PARALLEL_REQUESTS, Reply, fetch_by_key, utc_now_iso
from stationflow.sources.replies import flat_outcomes


def hourly_run(
    spark: SparkSession,
    keys: DataFrame,
    transport: Callable[[str], Reply],
    readings: ReadingsTable,
    summary: SummaryTable,
    archive_root: str,
    run_id: str,
    clock: Callable[[], str] = utc_now_iso,
    parallelism: int = PARALLEL_REQUESTS,
) -> DataFrame:
    """Run one hour's job; returns the run's report (see ``run_report``)."""
    shared_root(spark)
    if not existing_runs(spark, archive_root, [run_id]):
        fetched = fetch_by_key(keys, transport, run_id, clock, parallelism).checkpoint(eager=True)
        require_success(fetched)
        archive_runs(spark, fetched, archive_root)
    # A retried run finds its archive and replays it instead of fetching again.
    replies = read_archive(spark, archive_root).filter(F.col("run_id") == run_id)
    parsed = flat_outcomes(replies)
    corrupt = parsed.filter(F.col("reason").isNotNull()).select("run_id", "request_key", "extracted_at", "reason")
    corrupt.write.mode("overwrite").parquet(f"{archive_root}/_quarantine/run_id={run_id}")
    flat = parsed.filter(F.col("reason").isNull()).drop("request_key", "reason")
    with computed_once(cleaning.clean_readings(flat)) as batch:
        clean_rows = batch.count()
        days = load_batch(readings, summary, batch, checks=True, conform=True, count=True)
        return run_report(replies, parsed, clean_rows, readings.last_appended, len(days))


def run_report(replies: DataFrame, parsed: DataFrame, clean_rows: int, added: int, days: int) -> DataFrame:
    """One row per run: distinct requests and failures, usable and quarantined
    replies, readings added, clean keys skipped as already stored, and days
    rebuilt. The counts of the load come in as numbers already known."""
    counts = parsed.groupBy("run_id").agg(
        F.count_if(F.col("reason").isNull()).alias("usable"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    metrics = fetch_run_metrics(replies).select("run_id", "requests", "failed")
    return metrics.join(counts, "run_id", "left").select(
        "run_id",
        "requests",
        "failed",
        F.coalesce("usable", F.lit(0)).alias("usable"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
        F.lit(added).cast("long").alias("readings_added"),
        F.lit(clean_rows - added).cast("long").alias("keys_skipped"),
        F.lit(days).cast("int").alias("days_rebuilt"),
    )
