"""Streaming jobs: results equal the batch statements, across micro-batch
splits and a restart from the checkpoint."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from stationflow.plans import sqlparts as q
from stationflow.plans import streams as S
from stationflow.sinks.tables import ReadingsTable, SummaryTable, load_batch
from stationflow.sources.replies import flat_from_fetch_log
from stationflow.operators import cleaning
from stationflow.streaming import changelog, jobs
from tests.oracle import assert_same, duck, rows_of


def test_dedup_stream_matches_batch(spark, sf001):
    assert_same(S.stream_dedup_readings(spark, sf001), sf001, S.STREAM_DEDUP_READINGS_SQL)


def test_dedup_stream_across_micro_batches(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    staged = spark.read.parquet(f"{sf001}/staged_readings.parquet")
    runs = sorted(r[0] for r in staged.select("run_id").distinct().collect())
    cut = [runs[0], runs[len(runs) // 3], runs[2 * len(runs) // 3], runs[-1] + "~"]
    for i in range(3):
        staged.filter((F.col("run_id") >= cut[i]) & (F.col("run_id") < cut[i + 1])).coalesce(1).write.parquet(
            os.path.join(src, f"b{i}")
        )
    stream = spark.readStream.schema(staged.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(src)
    changelog.run_available(jobs.dedup_readings(stream), f"{scratch}/ch", f"{scratch}/ck")
    changes = jobs.dedup_readings(stream)
    got = jobs.deduped_readings_view(changelog.latest(spark, f"{scratch}/ch", ["city", "extracted_at"], changes.schema))
    assert_same(got, sf001, S.STREAM_DEDUP_READINGS_SQL)


def test_fetch_health(spark, odd):
    out = S.stream_fetch_health(spark, odd)
    assert dict(out.dtypes)["hour"] == "timestamp_ntz"
    assert_same(out, odd, S.STREAM_FETCH_HEALTH_SQL)


def test_quality_alerts_runs_and_rows(spark, odd):
    rows = S.stream_quality_alerts(spark, odd).collect()
    _, expected = duck(odd, S.STREAM_QUALITY_ALERTS_SQL)
    assert {r["run_id"]: (r["rows"], r["null_temp"]) for r in rows} == {r[0]: (r[1], r[2]) for r in expected}
    # which of two rows with one key counts is open, but the verdict must follow from the figures
    assert all(r["passed"] == (r["rows"] > 0 and not r["null_temp"] and not r["humidity_out_of_range"]) for r in rows)
    _, (bounds,) = duck(odd, HUMIDITY_BOUNDS_SQL)
    assert bounds[0] <= sum(r["humidity_out_of_range"] for r in rows) <= bounds[1]


HUMIDITY_BOUNDS_SQL = f"""
WITH {q.COMPLETE_CTE},
k AS (SELECT min(CAST(humidity NOT BETWEEN 0 AND 100 AS INT)) AS least, max(CAST(humidity NOT BETWEEN 0 AND 100 AS INT)) AS most
      FROM complete GROUP BY run_id, city, extracted_at)
SELECT sum(least), sum(most) FROM k
"""


def test_rows_behind_the_watermark_are_reported(spark, sf001, scratch):
    staged = spark.read.parquet(f"{sf001}/staged_readings.parquet").schema
    for k, day in enumerate(("20", "21", "01", "22")):
        known = {"run_id": f"r{k}", "city": "Riga", "temp_c": 1.0, "humidity": 50, "extracted_at": f"2026-03-{day}T05:00:00"}
        spark.createDataFrame([tuple(known.get(f.name) for f in staged.fields)], staged).coalesce(1).write.parquet(f"{scratch}/staged/{k}")
    for job in (jobs.dedup_readings, jobs.daily_summary):
        stream = spark.readStream.schema(staged).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{scratch}/staged")
        assert changelog.run_available(job(stream), f"{scratch}/{job.__name__}", f"{scratch}/{job.__name__}-progress") == 1


def test_archive_ingest_resumes_from_checkpoint(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/fetch_log.parquet")
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    runs = sorted(r[0] for r in log.select("run_id").distinct().collect())
    half = runs[len(runs) // 2]
    first, second = log.filter(F.col("run_id") < half), log.filter(F.col("run_id") >= half)
    stored = spark.read.parquet(f"{odd}/stored_readings.parquet")
    readings = ReadingsTable(spark, f"{scratch}/r").create(stored)
    summary = SummaryTable(spark, f"{scratch}/s").create(spark.read.parquet(f"{odd}/stored_summary.parquet"))
    ck = f"{scratch}/ck"
    first.coalesce(1).write.parquet(os.path.join(src, "a"))

    def stream():
        return spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(src)

    jobs.archive_ingest(stream(), readings, summary, ck).awaitTermination()
    mid = readings.read().count()
    second.coalesce(1).write.parquet(os.path.join(src, "b"))
    jobs.archive_ingest(stream(), readings, summary, ck).awaitTermination()
    jobs.archive_ingest(stream(), readings, summary, ck).awaitTermination()
    after = readings.read()
    # One-shot batch load over the whole log gives the same keys.
    r2 = ReadingsTable(spark, f"{scratch}/r2").create(stored)
    s2 = SummaryTable(spark, f"{scratch}/s2").create(spark.read.parquet(f"{odd}/stored_summary.parquet"))
    load_batch(r2, s2, cleaning.clean_readings(flat_from_fetch_log(log).drop("request_key")))

    def keys(df):
        return Counter(rows_of(df.select("city", "extracted_at")))

    assert keys(after) == keys(r2.read())
    assert mid < after.count()
    assert Counter(rows_of(summary.read().drop("id"))) == Counter(rows_of(s2.read().drop("id")))


def test_stream_daily_summary_matches_batch_groups(spark, sf001):
    from stationflow.plans import readings as R

    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in S.stream_daily_summary(spark, sf001).collect()}
    batch = {(r[0], r[1], r[2]): tuple(r)[3:] for r in R.daily_summary(spark, sf001).collect() if r[2] is not None}
    assert set(got) == set(batch)
    assert all(got[k][-1] == batch[k][-1] for k in batch)
    same = sum(got[k] == batch[k] for k in batch)
    assert same >= 0.95 * len(batch)


def test_stream_over_an_empty_table_gives_no_rows(spark, sf001, scratch):
    empty = spark.read.parquet(f"{sf001}/staged_readings.parquet").limit(0)
    empty.write.parquet(f"{scratch}/staged_readings.parquet")
    out = S.stream_quality_alerts(spark, scratch)
    assert out.count() == 0 and out.columns == ["run_id", "rows", "null_temp", "humidity_out_of_range", "passed"]


def test_fetch_health_counts_repeats_across_micro_batches_once(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/fetch_log.parquet")
    src = os.path.join(scratch, "log")
    # The same rows arrive twice, in separate files (separate micro-batches).
    log.coalesce(1).write.parquet(os.path.join(src, "a"))
    log.coalesce(1).write.parquet(os.path.join(src, "b"))
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(src)
    changes = jobs.fetch_health(stream)
    changelog.run_available(changes, f"{scratch}/ch", f"{scratch}/ck", "append")
    got = jobs.fetch_health_view(changelog.written(spark, f"{scratch}/ch", changes.schema))
    assert_same(got, odd, S.STREAM_FETCH_HEALTH_SQL)


def test_late_rows_and_unparsable_times_are_counted(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/fetch_log.parquet").schema
    request = ("20260301T050000Z-w000", "Riga", 200, None, "{}", "2026-03-01T05:00:00")
    batches = [[request, (*request[:5], "soon")], [(*request[:5], "2026-03-09T05:00:00")], [(*request[:2], None, "Timeout", None, "2026-03-01T05:30:00"), request]]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, log).coalesce(1).write.parquet(f"{scratch}/log/{k}")
    stream = spark.readStream.schema(log).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{scratch}/log")
    changes = jobs.fetch_health(stream)
    changelog.run_available(changes, f"{scratch}/ch", f"{scratch}/ck", "append")
    got = jobs.fetch_health_view(changelog.written(spark, f"{scratch}/ch", changes.schema)).collect()
    assert {(str(r["hour"]), *r[1:]) for r in got} == {
        ("2026-03-01 05:00:00", 2, 1, 1, 0.5), ("2026-03-09 05:00:00", 1, 0, 0, 0.0), ("None", 1, 0, 0, 0.0)
    }


def test_a_run_split_by_a_later_one_keeps_all_its_rows(spark, sf001, scratch):
    staged = spark.read.parquet(f"{sf001}/staged_readings.parquet").schema

    def reading(run, city, humidity):
        known = {"run_id": run, "city": city, "country": "LV", "temp_c": 1.0, "humidity": humidity, "extracted_at": "2026-03-01T05:00:00"}
        return tuple(known.get(f.name) for f in staged.fields)

    first, later = "20260301T050000Z-w000", "20260305T050000Z-w000"
    for k, rows in enumerate([[reading(first, "Riga", 50)], [reading(later, "Riga", 60)], [reading(first, "Cesis", 255), reading(first, "Riga", 50)]]):
        spark.createDataFrame(rows, staged).coalesce(1).write.parquet(f"{scratch}/staged/{k}")
    stream = spark.readStream.schema(staged).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{scratch}/staged")
    changes = jobs.run_quality(stream)
    changelog.run_available(changes, f"{scratch}/ch", f"{scratch}/ck", "append")
    got = jobs.run_quality_view(changelog.written(spark, f"{scratch}/ch", changes.schema)).collect()
    assert {tuple(r) for r in got} == {(first, 2, 0, 1, False), (later, 1, 0, 0, True)}
