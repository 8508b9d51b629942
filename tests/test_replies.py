"""Reply, request-log and archive jobs."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from stationflow.plans import replies as P
from stationflow.schemas import REPLY, field_paths
from stationflow.sources import replies as replies_src
from tests import brute
from tests.oracle import _norm, assert_same, rows_of

CASES = [
    (P.flatten_payloads, P.FLATTEN_PAYLOADS_SQL),
    (P.primary_condition, P.PRIMARY_CONDITION_SQL),
    (P.missing_fields, P.MISSING_FIELDS_SQL),
    (P.repeated_replies, P.REPEATED_REPLIES_SQL),
    (P.station_dimension, P.STATION_DIMENSION_SQL),
    (P.stale_observations, P.STALE_OBSERVATIONS_SQL),
    (P.fetch_failures, P.FETCH_FAILURES_SQL),
    (P.fetch_run_metrics, P.FETCH_RUN_METRICS_SQL),
    (P.empty_extraction_guard, P.EMPTY_EXTRACTION_GUARD_SQL),
    (P.error_class_trend, P.ERROR_CLASS_TREND_SQL),
    (P.station_poll_gaps, P.STATION_POLL_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def _log(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/fetch_log.parquet").collect()


def _ok(r):
    return r["status"] == 200 and r["error"] is None and r["body"] is not None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_and_quarantine_match_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    good, bad = Counter(), Counter()
    for r in _log(spark, data_dir):
        if not _ok(r):
            continue
        reason, doc = brute.classify(r["body"])
        if reason:
            bad[(r["run_id"], r["request_key"], r["extracted_at"], reason)] += 1
        else:
            good[tuple(_norm(v) for v in (r["run_id"], r["request_key"], *brute.flat(doc, r["extracted_at"])))] += 1
    assert Counter(rows_of(P.parse_fetch_log(spark, data_dir))) == good
    assert Counter(rows_of(P.corrupt_replies(spark, data_dir))) == bad
    assert bad, "the tables hold corrupt replies"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_archive_replay_and_stats(spark, request, which):
    data_dir = request.getfixturevalue(which)
    files = spark.read.parquet(f"{data_dir}/archive_files.parquet").collect()
    flat, stats = Counter(), {}
    for f in files:
        try:
            arr = json.loads(f["content"])
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            stats[f["file_name"]] = ("invalid", 0, 0, 0)
            continue
        corrupt = 0
        for el in arr:
            reason, doc = brute.classify(json.dumps(el), stamped=True)
            if reason:
                corrupt += 1
            else:
                flat[tuple(_norm(v) for v in (f["file_name"], f["run_id"], *brute.flat(doc, doc.get("_extracted_at"))))] += 1
        stats[f["file_name"]] = ("empty" if not arr else "ok", len(arr), corrupt, len(arr) - corrupt)
    assert Counter(rows_of(P.replay_json_archive(spark, data_dir))) == flat
    got = {r["file_name"]: (r["status"], r["records"], r["corrupt"], r["good"]) for r in P.archive_file_stats(spark, data_dir).collect()}
    assert got == stats


def test_schema_drift_matches_plain_python(spark, odd):
    known = set(field_paths(REPLY))
    replies, first = Counter(), {}
    for r in _log(spark, odd):
        if not _ok(r):
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        for p in brute.key_paths(doc) - known:
            replies[p] += 1
            first[p] = min(first.get(p, r["run_id"]), r["run_id"])
    got = {r["field_path"]: (r["replies"], r["first_run"]) for r in P.schema_drift_fields(spark, odd).collect()}
    assert got == {p: (n, first[p]) for p, n in replies.items()}
    assert got


def test_request_key_resolution(spark, odd):
    seen = Counter()
    for r in set(tuple(x) for x in _log(spark, odd)):
        run_id, key, status, error, body, ts = r
        if status == 200 and error is None and body is not None:
            reason, doc = brute.classify(body)
            if not reason:
                seen[(key, doc.get("id"), doc.get("name"), (doc.get("sys") or {}).get("country"))] += 1
    got = {(r[0], r[1], r[2], r[3]): r[4] for r in P.request_key_resolution(spark, odd).collect()}
    assert got == dict(seen)


def test_unresolved_request_keys(spark, odd):
    stations = spark.read.parquet(f"{odd}/stations.parquet").collect()
    log = set(tuple(x) for x in _log(spark, odd))
    expected = {}
    for s in stations:
        if not s["enabled"]:
            continue
        rows = [r for r in log if r[1] == s["request_key"]]
        usable = [r for r in rows if r[2] == 200 and r[3] is None and r[4] is not None and brute.classify(r[4])[0] is None]
        if not usable:
            latest = max(rows, key=lambda r: r[5])[3] if rows else None
            expected[s["station_id"]] = (s["request_key"], len(rows), latest)
    got = {r["station_id"]: (r["request_key"], r["attempts"], r["last_error"]) for r in P.unresolved_request_keys(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, (key, n, _) in expected.items():
        assert got[k][:2] == (key, n)


def test_array_files_read_from_disk_replay_like_the_table(spark, odd, scratch):
    import os

    from pyspark.sql import functions as F

    files = spark.read.parquet(f"{odd}/archive_files.parquet").collect()
    for f in files:
        path = os.path.join(scratch, f"run_id={f['run_id']}", os.path.basename(f["file_name"]))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write(f["content"])
    disk = replies_src.read_array_files(spark, scratch)
    got = Counter(rows_of(replies_src.replay_archive(disk).drop("file_name")))
    table = spark.read.parquet(f"{odd}/archive_files.parquet")
    expected = Counter(rows_of(replies_src.replay_archive(table).drop("file_name")))
    assert got == expected and got
    assert disk.filter(F.col("run_id").isNull()).count() == 0


def test_quarantines_are_written(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/fetch_log.parquet")
    good = replies_src.parse_with_quarantine(log, f"{scratch}/q1")
    assert Counter(rows_of(spark.read.parquet(f"{scratch}/q1"))) == Counter(rows_of(P.corrupt_replies(spark, odd)))
    assert good.count() == P.parse_fetch_log(spark, odd).count()
    files = spark.read.parquet(f"{odd}/archive_files.parquet")
    replies_src.replay_with_quarantine(files, f"{scratch}/q2")
    q = spark.read.parquet(f"{scratch}/q2").collect()
    stats = {r["file_name"]: r for r in P.archive_file_stats(spark, odd).collect()}
    assert {r["file_name"] for r in q if r["reason"] == "invalid_file"} == {
        f for f, r in stats.items() if r["status"] == "invalid"
    }
    assert sum(1 for r in q if r["reason"] != "invalid_file") == sum(r["corrupt"] for r in stats.values())


def test_required_field_policies(spark, odd, scratch):
    from stationflow.operators.quality import MissingFieldsError, enforce_required_fields

    flat = P.flatten_payloads(spark, odd)
    assert enforce_required_fields(flat).count() == flat.count()
    kept = enforce_required_fields(flat, "quarantine", f"{scratch}/q")
    held = spark.read.parquet(f"{scratch}/q")
    assert kept.count() + held.count() == flat.count()
    assert held.count() == P.missing_fields(spark, odd).count() > 0
    with pytest.raises(MissingFieldsError):
        enforce_required_fields(flat, "raise")


def test_silent_stations_match_plain_python(spark, odd):
    import datetime as dt

    def parse(t):
        try:
            return dt.datetime.fromisoformat(t.strip().rstrip("Z"))
        except (ValueError, AttributeError):
            return None

    log = _log(spark, odd)
    times = [parse(r["extracted_at"]) for r in log]
    end = max(t for t in times if t is not None)
    last = {}
    for r, t in zip(log, times):
        if _ok(r) and brute.classify(r["body"])[0] is None and t is not None:
            last[r["request_key"]] = max(last.get(r["request_key"], t), t)
    stations = spark.read.parquet(f"{odd}/stations.parquet").collect()
    expected = {
        s["station_id"]: (last.get(s["request_key"]), None if s["request_key"] not in last else (end - last[s["request_key"]]).total_seconds() / 3600)
        for s in stations if s["enabled"]
    }
    got = {r["station_id"]: (r["last_usable_at"], r["hours_silent"]) for r in P.silent_stations(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, (ts, h) in expected.items():
        assert got[k][0] == ts
        assert (h is None and got[k][1] is None) or abs(got[k][1] - h) < 1e-9
