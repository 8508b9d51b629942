"""Keyed fetch and the hourly run with a fake transport (no network)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from stationflow.operators.fetchlog import EmptyExtractionError
from stationflow.plans.hourly import hourly_run
from stationflow.sinks.archive import read_archive
from stationflow.sinks.tables import ReadingsTable, SummaryTable
from stationflow.sources.fetch import Reply, fetch_by_key


class FakeTransport:
    """Made-up replies for the test: 'bad' keys get a 404, 'slow' ones time out."""

    def __call__(self, key):
        if key.startswith("bad"):
            return Reply(404, '{"cod": "404"}', "HTTPError 404")
        if key.startswith("slow"):
            return Reply(None, None, "Timeout")
        body = {"name": key.strip().title(), "sys": {"country": "XA"}, "main": {"temp": 21, "humidity": 50,
                "feels_like": 20.5, "pressure": 1000}, "wind": {"speed": 4.995}, "weather": [{"main": "Rain"}]}
        return Reply(200, json.dumps(body), None)


class Clock:
    def __init__(self):
        self.n = 0

    def __call__(self):
        self.n += 1
        return f"2026-03-01T05:00:{self.n:02d}.000001"


def _keys(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "request_key string")


def test_fetch_once_per_key_and_isolates_failures(spark):
    out = fetch_by_key(_keys(spark, ["alpha", "alpha", "bad1", "slow1", None]), FakeTransport(), "R1", Clock(), 2)
    rows = {r["request_key"]: r for r in out.collect()}
    assert set(rows) == {"alpha", "bad1", "slow1"}
    assert rows["alpha"]["status"] == 200 and rows["alpha"]["error"] is None
    assert rows["bad1"]["status"] == 404 and rows["bad1"]["error"] == "HTTPError 404"
    assert rows["slow1"]["status"] is None and rows["slow1"]["error"] == "Timeout"
    assert all(r["run_id"] == "R1" and r["extracted_at"].startswith("2026-03-01T05:00:") for r in rows.values())


def test_hourly_run_loads_good_keys(spark, scratch):
    readings = ReadingsTable(spark, f"{scratch}/r").create()
    summary = SummaryTable(spark, f"{scratch}/s").create()
    keys = _keys(spark, ["alpha", "beta ", "bad1"])
    report = hourly_run(spark, keys, FakeTransport(), readings, summary, f"{scratch}/a", "R1", Clock())
    (m,) = report.collect()
    assert (m["requests"], m["failed"], m["usable"], m["quarantined"]) == (3, 1, 2, 0)
    assert (m["readings_added"], m["keys_skipped"], m["days_rebuilt"]) == (2, 0, 1)
    got = readings.read().collect()
    assert sorted(r["city"] for r in got) == ["Alpha", "Beta"]
    assert all(r["temp_c"] == 21.0 and r["wind_category"] == "moderate" and r["is_raining"] for r in got)
    assert summary.read().count() == 2
    # A retry of the same run replays its archive: nothing fetched, nothing added.
    (again,) = hourly_run(spark, keys, None, readings, summary, f"{scratch}/a", "R1", Clock()).collect()
    assert (again["readings_added"], again["keys_skipped"]) == (0, 2)
    assert readings.read().count() == 2
    assert read_archive(spark, f"{scratch}/a").count() == 3


def test_hourly_run_with_no_success_writes_nothing(spark, scratch):
    readings = ReadingsTable(spark, f"{scratch}/r").create()
    summary = SummaryTable(spark, f"{scratch}/s").create()
    with pytest.raises(EmptyExtractionError):
        hourly_run(spark, _keys(spark, ["bad1", "slow2"]), FakeTransport(), readings, summary, f"{scratch}/a", "R2", Clock())
    assert readings.read().count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, f"{scratch}/a").count()
    assert summary.read().filter(F.col("city").isNotNull()).count() == 0


def test_http_transport_maps_errors_to_classes(monkeypatch):
    import io
    import socket
    from urllib.error import HTTPError, URLError

    from stationflow.sources import fetch as fetch_module

    seen = []

    def fake_urlopen(url, timeout):
        seen.append((url, timeout))
        key = url.split("q=")[1].split("&")[0]
        if key == "gone":
            raise HTTPError(url, 404, "Not Found", {}, io.BytesIO(b'{"cod": "404"}'))
        if key == "slow":
            raise socket.timeout("timed out")
        if key == "down":
            raise URLError(ConnectionRefusedError("refused"))

        class Response(io.BytesIO):
            status = 200

            def __enter__(self):
                return self

            def __exit__(self, *exc):
                return False

        return Response('{"name": "Ok"}'.encode())

    monkeypatch.setattr(fetch_module, "urlopen", fake_urlopen)
    # A made-up key and endpoint for the test.
    transport = fetch_module.HttpTransport("http://service.invalid/weather", api_key="not-a-real-key", timeout=3.0)
    assert transport("ok") == Reply(200, '{"name": "Ok"}', None)
    assert transport("gone") == Reply(404, '{"cod": "404"}', "HTTPError 404")
    assert transport("slow") == Reply(None, None, "Timeout")
    assert transport("down") == Reply(None, None, "URLError")
    assert all(t == 3.0 and "units=metric" in u for u, t in seen)


def test_a_half_written_run_is_fetched_again(spark, scratch):
    # What a stopped write leaves: a made-up row in the run's folder and no word that the run is complete.
    left = spark.createDataFrame([("R1", "beta", "x")], "run_id string, request_key string, attempt string")
    left.write.partitionBy("run_id", "attempt").json(f"{scratch}/a")
    readings = ReadingsTable(spark, f"{scratch}/r").create()
    summary = SummaryTable(spark, f"{scratch}/s").create()
    hourly_run(spark, _keys(spark, ["alpha", "beta"]), FakeTransport(), readings, summary, f"{scratch}/a", "R1", Clock())
    assert sorted(r["city"] for r in readings.read().collect()) == ["Alpha", "Beta"]
    assert read_archive(spark, f"{scratch}/a").count() == 2
