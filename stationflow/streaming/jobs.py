"""Structured Streaming forms of the incremental jobs.

* ``archive_ingest``: the default incremental path. A stateless stream over
  the reply log whose ``foreachBatch`` parses, cleans, loads idempotently and
  refreshes touched days. It keeps no stream state and accepts late replies
  of any age; the checkpoint records progress and the idempotent load makes a
  replayed micro-batch add nothing.
* ``dedup_readings``: cross-run de-duplication with state bounded by a
  watermark on extraction time.
* ``run_quality``: per-run pre-load check totals as runs arrive.
* ``fetch_health``: request success and failure per hour of fetch time.
* ``daily_summary``: the per-day summary, updated as readings arrive.

Event times are wall-clock UTC. Watermarks need TIMESTAMP, so the parsed
TIMESTAMP_NTZ is rendered with a 'Z' and read back as an instant, which no
session time zone can shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions import parse_iso_ntz
from stationflow.operators import cleaning
from stationflow.operators.fetchlog import failed
from stationflow.operators.summaries import summary_measures
from stationflow.schemas import READING_COLUMNS
from stationflow.sinks.tables import ReadingsTable, SummaryTable, load_batch
from stationflow.sources.replies import flat_from_fetch_log, parse_with_quarantine

EVENT = "_event"


def as_instant(ntz: Column) -> Column:
    """TIMESTAMP_NTZ holding UTC wall clock -> TIMESTAMP of the same instant."""
    return F.concat(ntz.cast("string"), F.lit("Z")).try_cast("timestamp")


def archive_ingest(
    replies: DataFrame,
    readings: ReadingsTable,
    summary: SummaryTable,
    checkpoint: str,
    processing_time: str | None = None,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Start the incremental load over a stream of request-log rows.

    With no ``processing_time`` it processes what is there and stops
    (``availableNow``); otherwise it runs on that schedule. Corrupt replies
    of each micro-batch go to ``quarantine/batch=<id>`` (replaced on replay).
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        if quarantine:
            flat = parse_with_quarantine(batch, f"{quarantine}/batch={batch_id}", "overwrite")
        else:
            flat = flat_from_fetch_log(batch)
        load_batch(readings, summary, cleaning.clean_readings(flat.drop("request_key")))

    writer = replies.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def dedup_readings(staged: DataFrame, delay: str = "5 days") -> DataFrame:
    """Update-mode stream of the surviving row per (city, extracted_at).

    The survivor is the smallest (run_id, values) row seen, so the earliest
    run wins however rows are split into micro-batches. Keys are grouped with
    their event time, so their state is dropped once the watermark passes;
    rows with no time or older than the watermark are dropped.
    """
    rows = cleaning.round_measures(cleaning.drop_incomplete(cleaning.parse_times(staged)))
    rows = rows.filter(F.col("extracted_at").isNotNull()).withColumn(EVENT, as_instant(F.col("extracted_at")))
    others = [c for c in staged.columns if c not in ("run_id", "city", "extracted_at")]
    return (
        rows.withWatermark(EVENT, delay)
        .groupBy("city", "extracted_at", EVENT)
        .agg(F.min(F.struct("run_id", *others)).alias("_row"))
        .select("city", "extracted_at", "_row.*")
    )


def deduped_readings_view(changes: DataFrame) -> DataFrame:
    """Clean readings from the latest survivors of ``dedup_readings``."""
    return cleaning.add_derived(changes).select(*READING_COLUMNS)


def run_quality(staged: DataFrame) -> DataFrame:
    """Rounded staged rows as they arrive, each with whether it is ``complete``.

    Nothing is kept in stream state and nothing is too late: the rows go to a
    changelog, from which ``run_quality_view`` takes each run's totals.
    """
    return cleaning.round_measures(cleaning.parse_times(staged)).withColumn("complete", cleaning.complete_rows())


def run_quality_view(rows: DataFrame) -> DataFrame:
    """Check totals per run. Keys are de-duplicated within a run (the smallest
    row by value stays); incomplete rows only make the run appear."""
    values = [c for c in rows.columns if c not in ("run_id", "city", "extracted_at", "complete", "batch")]
    kept = rows.groupBy("run_id", "complete", "city", "extracted_at").agg(F.min(F.struct(*values)).alias("_row"))
    h, complete = F.col("_row.humidity"), F.col("complete")
    totals = kept.groupBy("run_id").agg(
        F.count_if(complete).alias("rows"),
        F.count_if(complete & F.col("_row.temp_c").isNull()).alias("null_temp"),
        F.count_if(complete & (h.isNull() | ~h.between(0, 100))).alias("humidity_out_of_range"),
    )
    passed = (F.col("rows") > 0) & (F.col("null_temp") == 0) & (F.col("humidity_out_of_range") == 0)
    return totals.withColumn("passed", passed)


def fetch_health(requests: DataFrame) -> DataFrame:
    """What counts of each request as it arrives: its hour, a digest of the whole
    row, and whether it failed or timed out.

    Nothing is kept in stream state and nothing is too late: the rows go to a
    changelog, from which ``fetch_health_view`` takes each hour's totals.
    """
    return requests.select(
        F.date_trunc("hour", parse_iso_ntz(F.col("extracted_at"))).cast("timestamp_ntz").alias("hour"),
        F.sha2(F.to_json(F.struct(*requests.columns)), 256).alias("digest"),
        failed(requests).alias("failed"),
        F.col("status").isNull().alias("timed_out"),
    )


def fetch_health_view(rows: DataFrame) -> DataFrame:
    """Totals per hour; exact repeated requests count once, times that do not parse under a null hour."""
    totals = rows.drop("batch").distinct().groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("failed").alias("failures"),
        F.count_if("timed_out").alias("timeouts"),
    )
    return totals.withColumn("failure_rate", F.col("failures") / F.col("requests"))


def daily_summary(staged: DataFrame, delay: str = "5 days") -> DataFrame:
    """Update-mode stream of the per-day summary as readings arrive.

    Readings are de-duplicated within the watermark (the first arrival of a
    key is kept, which is the earliest run's row when runs arrive in order),
    then summarised per (city, country) in one-day tumbling windows. Windows
    are aligned to UTC midnight, so each matches one ``ingested_date``; their
    state is dropped once the watermark passes the window's end.
    """
    rows = cleaning.round_measures(cleaning.drop_incomplete(cleaning.parse_times(staged)))
    rows = rows.filter(F.col("extracted_at").isNotNull()).withColumn(EVENT, as_instant(F.col("extracted_at")))
    deduped = rows.withWatermark(EVENT, delay).dropDuplicates(["city", "extracted_at", EVENT])
    return (
        cleaning.add_derived(deduped)
        .groupBy("city", "country", "ingested_date", F.window(EVENT, "1 day").alias("_day"))
        .agg(*summary_measures())
        .drop("_day")
    )
