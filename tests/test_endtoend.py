"""Runs taken in from the request log to the summary table."""

from __future__ import annotations

import json
import os
from collections import defaultdict

from pyspark.sql import functions as F

from stationflow.functions import parse_iso_ntz
from stationflow.plans import endtoend
from stationflow.schemas import FETCH_LOG
from stationflow.sinks import archive
from stationflow.sources.replies import flat_from_fetch_log
from tests.oracle import rows_of
from tests.test_fetch import FakeTransport


def _request(run, city, at, temp=20, humidity=50, **fields):
    """A made-up answer of the service."""
    body = {"name": city, "main": {"temp": temp, "humidity": humidity}, **fields}
    return run, city, 200, None, json.dumps(body), f"2026-03-01T{at}:00:00"


def _log(spark, *rows):
    return spark.createDataFrame(list(rows), FETCH_LOG)


def test_runs_load_in_order_unless_held_back(spark, scratch):
    log = _log(
        spark,
        _request("R1", "Riga", "01", temp=1, humidity=101),
        _request("R1", "Cesis", "01"),
        _request("R2", "Riga", "01", temp=2.005),
        _request("R3", "Riga", "01", temp=3),
        _request("R3", "Riga", "02", temp=4),
        _request("R4", "Riga", "03", temp=10000),
        ("R5", "Oslo", None, "Timeout", None, "2026-03-01T05:00:00"),
        ("R6", "Oslo", 200, None, '{"name": "Oslo", "main": {"humidity": "high"}}', "2026-03-01T06:00:00"),
        _request("R6", "Oslo", "06", temp=6),
        _request(None, "Bern", "07", temp=7),
    )
    home = f"{scratch}/home"
    for _ in range(2):
        out = endtoend.take_in(log, home)
        rows = {r["city"]: (str(r["avg_temp_c"]), str(r["max_temp_c"]), r["total_readings"]) for r in out.collect()}
        assert rows == {"Riga": ("3.01", "4.00", 2), "Oslo": ("6.00", "6.00", 1), "Bern": ("7.00", "7.00", 1)}
        assert {r["run_id"]: r["held_back"] for r in endtoend.runs_taken_in(spark, home).collect()} == {
            "R1": "humidity_range", "R2": None, "R3": None, "R4": "stored_types", "R5": "not_empty", "R6": None, None: None,
        }
    assert dict(out.dtypes)["avg_temp_c"] == "decimal(6,2)" and dict(out.dtypes)["total_readings"] == "int"
    for copy in ("archive", "mirror"):
        assert sorted(rows_of(archive.read_archive(spark, f"{home}/{copy}")), key=str) == sorted(rows_of(log), key=str)
    assert archive.read_staged(spark, f"{home}/staged").count() == 8
    (bad,) = spark.read.parquet(f"{home}/quarantine").collect()
    assert (bad["run_id"], bad["reason"]) == ("R6", "wrong_type")

    later = _log(spark, _request("R7", "Riga", "02", temp=9), _request("R7", "Riga", "08", temp=9))
    out = endtoend.take_in(later, home)
    assert [r["total_readings"] for r in out.filter("city = 'Riga'").collect()] == [3]


def test_a_stopped_load_ends_with_the_same_tables(spark, scratch, monkeypatch):
    log = _log(spark, _request("R1", "Riga", "01"), _request("R2", "Riga", "02", temp=4))
    home = f"{scratch}/home"

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # the readings are written, their summary is not
        patched.setattr(endtoend, "daily_summary", stop)
        try:
            endtoend.take_in(log, home)
        except KeyboardInterrupt:
            pass
    (row,) = endtoend.take_in(log, home).collect()
    assert (str(row["avg_temp_c"]), row["total_readings"]) == ("12.00", 2)
    assert spark.read.parquet(f"{home}/readings").count() == 2


def test_equals_one_run_after_the_other(spark, odd, scratch):
    log = spark.read.parquet(os.path.join(odd, "fetch_log.parquet"))
    flat = flat_from_fetch_log(log).withColumn("extracted_at", parse_iso_ntz(F.col("extracted_at")))
    runs = defaultdict(set)
    for r in flat.filter("city IS NOT NULL AND temp_c IS NOT NULL AND humidity IS NOT NULL").collect():
        fits = 0 <= r["humidity"] <= 100 and abs(r["temp_c"]) < 9999.99 and len(r["city"]) <= 100
        runs[r["run_id"]].add((r["city"], r["extracted_at"], fits))
    stored = set()
    for rows in runs.values():
        if all(fits for *_, fits in rows):
            stored |= {(city, at) for city, at, _ in rows}
    out = endtoend.take_in(log, f"{scratch}/home")
    readings = spark.read.parquet(f"{scratch}/home/readings").select("city", "extracted_at").collect()
    assert len(readings) == len(stored) and {tuple(r) for r in readings} == stored
    assert out.agg(F.sum("total_readings")).first()[0] == len(stored)
    assert out.select("city", "country", "ingested_date").distinct().count() == out.count()


def test_a_fetched_run_is_asked_for_once(spark, scratch):
    keys = spark.createDataFrame([("alpha",), ("bad1",)], "request_key string")
    first = endtoend.fetch_run(spark, keys, FakeTransport(), f"{scratch}/home", "R1").collect()
    assert [(r["city"], r["total_readings"]) for r in first] == [("Alpha", 1)]
    # Without a transport, a second request would fail.
    assert endtoend.fetch_run(spark, keys, None, f"{scratch}/home", "R1").collect() == first


def test_the_load_command(spark, scratch):
    _log(spark, _request("R1", "Riga", "01")).write.parquet(f"{scratch}/log")
    endtoend.main(["load", f"{scratch}/log", f"{scratch}/home"])
    assert [r["held_back"] for r in endtoend.runs_taken_in(spark, f"{scratch}/home").collect()] == [None]
    assert spark.read.parquet(f"{scratch}/home/summary").count() == 1


def test_each_reply_is_parsed_once(spark, scratch, monkeypatch):
    # made-up replies of two runs, one of them corrupt
    rows = [_request("r1", "Riga", "05"), ("r1", "Cesis", 200, None, "{", "2026-03-01T05:00:00"), _request("r2", "Riga", "05")]
    parsed = spark.sparkContext.accumulator(0)

    def counted(run):
        parsed.add(1)
        return run

    flat_outcomes = endtoend.flat_outcomes
    monkeypatch.setattr(endtoend, "flat_outcomes", lambda new: flat_outcomes(new).withColumn("run_id", F.udf(counted, "string")("run_id")))
    assert endtoend.take_in(_log(spark, *rows), f"{scratch}/home").count() == 1
    assert parsed.value == len(rows)
