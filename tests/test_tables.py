"""Readings and summary table maintenance, archive, staging and mirror."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from stationflow.operators.quality import KeyConflictError, QualityCheckError
from stationflow.plans import readings as R
from stationflow.plans import tables as T
from stationflow.sinks import archive
from stationflow.sinks import tables as stored_tables
from stationflow.sinks.ids import number_rows
from stationflow.sinks.tables import ReadingsTable, SummaryTable, load_batch
from tests.oracle import assert_same, rows_of


def _values(df):
    return df.drop("id")


def _stored_ids(spark, data_dir, name):
    return {r["id"]: tuple(r) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_idempotent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = T.load_readings_idempotent(spark, data_dir)
    assert_same(_values(out), data_dir, T.READINGS_AFTER_IDEMPOTENT_LOAD_SQL)
    ids = [r["id"] for r in out.select("id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    stored = _stored_ids(spark, data_dir, "stored_readings")
    kept = {r["id"] for r in out.collect() if r["id"] in stored}
    assert kept == set(stored)


def test_load_twice_equals_once_and_splits_agree(spark, sf001, scratch):
    stored = spark.read.parquet(f"{sf001}/stored_readings.parquet")
    batch = R.clean(spark, sf001)
    once = ReadingsTable(spark, f"{scratch}/once").create(stored)
    once.append_new(batch)
    once.append_new(batch)
    split = ReadingsTable(spark, f"{scratch}/split").create(stored)
    for part in (batch.filter(F.col("city") < "M"), batch.filter(F.col("city") >= "M")):
        split.append_new(part)
    a, b = rows_of(once.read()), rows_of(split.read())
    assert Counter(a) == Counter(b)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refresh_day_summaries(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = T.refresh_day_summaries(spark, data_dir)
    assert_same(_values(out), data_dir, T.SUMMARY_AFTER_DAY_REFRESH_SQL)
    ids = [r["id"] for r in out.collect()]
    assert len(ids) == len(set(ids))


def test_refresh_rerun_and_resume_heal(spark, sf001, scratch):
    stored_r = spark.read.parquet(f"{sf001}/stored_readings.parquet")
    stored_s = spark.read.parquet(f"{sf001}/stored_summary.parquet")
    batch = R.clean(spark, sf001)
    readings = ReadingsTable(spark, f"{scratch}/r").create(stored_r)
    summary = SummaryTable(spark, f"{scratch}/s").create(stored_s)
    # A load that stopped after the readings write:
    readings.append_new(batch)
    load_batch(readings, summary, batch)
    healed = Counter(rows_of(summary.read()))
    load_batch(readings, summary, batch)
    assert Counter(rows_of(summary.read())) == healed
    assert_same(_values(summary.read()), sf001, T.SUMMARY_AFTER_DAY_REFRESH_SQL)
    assert_same(_values(readings.read()), sf001, T.READINGS_AFTER_IDEMPOTENT_LOAD_SQL)


def test_strict_append_refuses_and_leaves_table(spark, sf001):
    out = T.append_readings_strict(spark, sf001)
    assert_same(_values(out), sf001, T.STORED_READINGS_SQL)


def test_strict_append_raises_with_count(spark, sf001, scratch):
    table = ReadingsTable(spark, f"{scratch}/r").create(spark.read.parquet(f"{sf001}/stored_readings.parquet"))
    with pytest.raises(KeyConflictError, match=r"^\d+ batch keys"):
        table.append_strict(R.clean(spark, sf001))


def test_strict_append_of_new_keys(spark, sf001, scratch):
    batch = R.clean(spark, sf001)
    table = ReadingsTable(spark, f"{scratch}/r").create()
    table.append_strict(batch)
    assert table.read().count() == batch.count()


def test_quality_gate_blocks_and_passes(spark, sf001, scratch):
    assert_same(_values(T.quality_gate(spark, sf001)), sf001, T.STORED_READINGS_SQL)
    good = R.clean(spark, sf001).filter(F.col("humidity").between(0, 100))
    readings = ReadingsTable(spark, f"{scratch}/r").create()
    summary = SummaryTable(spark, f"{scratch}/s").create()
    load_batch(readings, summary, good, checks=True)
    assert readings.read().count() == good.count()
    with pytest.raises(QualityCheckError, match="humidity_range"):
        load_batch(readings, summary, R.clean(spark, sf001), checks=True)


def test_full_refresh(spark, sf001):
    out = T.full_refresh_summary(spark, sf001)
    assert_same(_values(out), sf001, T.SUMMARY_AFTER_FULL_REFRESH_SQL)
    assert out.schema == spark.read.schema(out.schema).parquet(f"{sf001}/stored_summary.parquet").schema


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = T.backfill_date_range(spark, data_dir)
    assert_same(_values(out), data_dir, T.SUMMARY_AFTER_BACKFILL_SQL)
    stored = _stored_ids(spark, data_dir, "stored_summary")
    for r in out.collect():
        d = r["ingested_date"]
        if d is None or not dt.date(2026, 3, 10) <= d <= dt.date(2026, 3, 12):
            assert stored[r["id"]][0] == r["id"]


def test_backfill_empties_days_without_readings(spark, sf001, scratch):
    summary = SummaryTable(spark, f"{scratch}/s").create(spark.read.parquet(f"{sf001}/stored_summary.parquet"))
    readings = ReadingsTable(spark, f"{scratch}/r").create()
    summary.backfill(readings.read(), dt.date(2026, 1, 1), dt.date(2026, 3, 31))
    left = summary.read().filter(F.col("ingested_date").isNotNull()).count()
    assert left == 0


def test_surrogate_ids_stable_and_distinct(spark, sf001):
    a = {(r[0], r[1]): r[2] for r in T.surrogate_ids(spark, sf001).collect()}
    b = {(r[0], r[1]): r[2] for r in T.surrogate_ids(spark, sf001).repartition(3).collect()}
    assert a == b and len(set(a.values())) == len(a)


def test_numbers_have_no_gaps_and_do_not_depend_on_partitions(spark, sf001):
    rows = R.clean(spark, sf001).cache()
    first, last = number_rows(rows, ("city", "extracted_at"), after=100, bucket_rows=50)
    again, _ = number_rows(rows.repartition(3), ("city", "extracted_at"), after=100, bucket_rows=50)
    ids = {(r["city"], r["extracted_at"]): r["id"] for r in first.collect()}
    assert sorted(ids.values()) == list(range(101, last + 1)) and last == 100 + rows.count()
    assert ids == {(r["city"], r["extracted_at"]): r["id"] for r in again.collect()}
    assert number_rows(rows.limit(0), ("city",), after=7)[1] == 7
    assert T.numbered_readings(spark, sf001).count() == rows.count()


def test_numbered_table_keeps_its_ids(spark, sf001, scratch):
    batch = R.clean(spark, sf001)
    table = ReadingsTable(spark, f"{scratch}/r", numbered=True).create(spark.read.parquet(f"{sf001}/stored_readings.parquet"))
    stored = Counter(rows_of(table.read()))
    table.append_new(batch.filter("city < 'M'"))
    once = Counter(rows_of(table.read()))
    table.append_new(batch)
    table.append_new(batch)
    after = table.read()
    assert not stored - once and not once - Counter(rows_of(after))
    assert after.select("id").distinct().count() == after.count()


def test_a_create_that_stopped_is_done_again(spark, sf001, scratch):
    at = dt.datetime(2026, 3, 1, 5)
    known = {"id": 1, "city": "Riga", "extracted_at": at}
    stored = spark.read.parquet(f"{sf001}/stored_readings.parquet").schema
    rows = spark.createDataFrame([tuple(known.get(f.name) for f in stored.fields)], stored)
    with patch.object(stored_tables, "write_days", side_effect=RuntimeError("stopped")), pytest.raises(RuntimeError):
        ReadingsTable(spark, f"{scratch}/r").create(rows)
    table = ReadingsTable(spark, f"{scratch}/r").create(rows)
    table.append_new(rows.drop("id").withColumn("ingested_date", F.lit(at.date())))
    assert table.read().count() == 1


def test_overwrite_outputs_twice_equals_once(spark, sf001, scratch):
    staged = R.staged(spark, sf001)
    for _ in range(2):
        T.transform_task(spark, staged, f"{scratch}/clean", f"{scratch}/summary")
    assert_same(spark.read.parquet(f"{scratch}/clean"), sf001, R.CLEAN_READINGS_SQL)
    assert_same(spark.read.parquet(f"{scratch}/summary"), sf001, R.DAILY_SUMMARY_SQL)


def test_stage_flat_batch_keeps_types_and_runs(spark, odd, scratch):
    out = T.stage_flat_batch(spark, odd)
    from stationflow.plans.replies import FLATTEN_PAYLOADS_SQL, flatten_payloads

    assert out.schema == flatten_payloads(spark, odd).schema
    assert_same(out, odd, FLATTEN_PAYLOADS_SQL)
    flat = flatten_payloads(spark, odd)
    first = archive.stage_runs(spark, flat, f"{scratch}/st")
    again = archive.stage_runs(spark, flat, f"{scratch}/st")
    assert first and again == []


def test_archive_round_trip_and_immutability(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/fetch_log.parquet")
    root = f"{scratch}/arch"
    metrics = archive.archive_runs(spark, log, root)
    assert Counter(rows_of(archive.read_archive(spark, root))) == Counter(rows_of(log))
    assert metrics.agg(F.sum("rows_written")).first()[0] == log.count()
    with pytest.raises(archive.RunExistsError):
        archive.archive_runs(spark, log.limit(1), root)
    assert os.path.isdir(os.path.join(root, "_metrics"))


def test_mirror_real_files_byte_for_byte(spark, odd, scratch):
    src = os.path.join(scratch, "raw")
    files = spark.read.parquet(f"{odd}/archive_files.parquet").collect()
    for f in files:
        path = os.path.join(src, f["file_name"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write(f["content"])
    target = f"{scratch}/mirror"
    listing = archive.read_archive_folder(spark, src)
    assert archive.mirror_files(spark, listing, target) == target
    first = Counter(rows_of(archive.read_mirror(spark, target)))
    archive.mirror_files(spark, archive.read_archive_folder(spark, src), target)
    assert Counter(rows_of(archive.read_mirror(spark, target))) == first
    assert first == Counter((f["file_name"], f["content"]) for f in files)


def test_replayed_archive_adds_each_key_once(spark, odd):
    out = T.replay_archive_to_tables(spark, odd)
    rows = out.collect()
    keys = Counter((r["city"], r["extracted_at"]) for r in rows)
    stored = _stored_ids(spark, odd, "stored_readings")
    new = [r for r in rows if r["id"] not in stored]
    assert all(keys[(r["city"], r["extracted_at"])] == 1 for r in new)
    assert len(rows) > len(stored)


def test_compaction_keeps_rows_and_reduces_files(spark, sf001, scratch):
    table = ReadingsTable(spark, f"{scratch}/r").create(spark.read.parquet(f"{sf001}/stored_readings.parquet"))
    batch = R.clean(spark, sf001)
    for part in range(4):
        table.append_new(batch.filter(F.abs(F.xxhash64("city")) % 4 == part))
    before = Counter(rows_of(table.read()))

    def files():
        return sum(1 for _, _, fs in os.walk(f"{scratch}/r") for f in fs if f.endswith(".parquet"))

    n_before = files()
    days = [r[0] for r in table.read().select("ingested_date").distinct().collect()]
    table.compact(days)
    assert Counter(rows_of(table.read())) == before
    assert files() < n_before


def test_compact_job_equals_idempotent_load(spark, sf001):
    out = T.compact_readings_days(spark, sf001)
    assert_same(_values(out), sf001, T.READINGS_AFTER_IDEMPOTENT_LOAD_SQL)


def test_conform_gate_stops_load_before_writing(spark, sf001, scratch):
    from stationflow.operators.quality import StoredTypeError

    clean = R.clean(spark, sf001)
    # One made-up reading with a temperature beyond NUMERIC(6,2).
    hot = clean.limit(1).withColumns({"city": F.lit("Overflow Test"), "temp_c": F.lit(10000.0)})
    batch = clean.unionByName(hot)
    readings = ReadingsTable(spark, f"{scratch}/r").create()
    summary = SummaryTable(spark, f"{scratch}/s").create()
    with pytest.raises(StoredTypeError):
        load_batch(readings, summary, batch, conform=True)
    assert readings.read().count() == 0 and summary.read().count() == 0


def test_jdbc_values_conform_to_stored_types(spark, sf001):
    from stationflow.sinks.jdbc import conform

    fits = R.clean(spark, sf001).filter(F.abs("temp_c") < 10000)
    out = conform(fits)
    assert dict(out.dtypes)["temp_c"] == "decimal(6,2)" and dict(out.dtypes)["heat_index"] == "decimal(6,2)"
    assert out.count() == fits.count()
