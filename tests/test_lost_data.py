"""Cases in which a reply, a key or a request could be lost or doubled without an error. All replies are made up for the tests."""

from __future__ import annotations

from http.client import RemoteDisconnected
from unittest.mock import patch

import pytest

from stationflow.functions.timeparse import run_hour
from stationflow.operators.quality import KeyConflictError
from stationflow.schemas import READINGS_TABLE
from stationflow.sinks.tables import ReadingsTable
from stationflow.sources import fetch, replies


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        ('{"name":"A"}', None),
        ('{"name":"A","name":"B"}', None),
        ('{"name":null,"extra":{"name":5}}', None),
        ('{"name":"A"} trailing', "invalid_json"),
        ('{"name":"A"},{"name":"B"}', "invalid_json"),
        ('{"name":"A"}]} x', "invalid_json"),
        ('{"name":"A"}],"only":[{"name":"B"}', "invalid_json"),
        ('{"name":"A"},"x":{"name":"B"}', "invalid_json"),
        ('{"name":"A"}}', "invalid_json"),
        ('{"name":5}', "wrong_type"),
        ('{"weather":[{"main":{"a":1}}]}', "wrong_type"),
        ('{"main":{"temp":"NaN"}}', "wrong_type"),
        ('{"main":{"temp":NaN}}', "invalid_json"),
        ("[]", "wrong_type"),
        ("", "invalid_json"),
    ],
)
def test_corrupt_replies(spark, body, reason):
    log = spark.createDataFrame([("r", "k", 200, None, body, "t")], "run_id string, request_key string, status int, error string, body string, extracted_at string")
    assert replies.parse_fetch_bodies(log).first()["reason"] == reason


def test_archive_file_keeps_its_good_elements(spark):
    good, twice, bad = '{"name":"A"}', '{"name":"A","name":"B"}', '{"name":7}'
    contents = [f"[{good},{twice},{bad}]", "[]", f"[{good}", good, f"[{good}] x", None, f"[{good}]] trailing text"]
    files = spark.createDataFrame([(str(k), "r", None, c) for k, c in enumerate(contents)], "file_name string, run_id string, written_at timestamp_ntz, content string")
    found = {r["file_name"]: (r["status"], r["good"], r["corrupt"]) for r in replies.archive_file_stats(files).collect()}
    assert found == {"0": ("ok", 2, 1), "1": ("empty", 0, 0)} | dict.fromkeys("23456", ("invalid", 0, 0))


def test_archive_file_above_128_mb_is_read(spark, scratch):
    # written first: from constants alone, the text would be put together while planning
    spark.range(1).selectExpr(
        "'big' as file_name", "'r' as run_id", "cast(null as timestamp_ntz) as written_at",
        """concat('[', array_join(array_repeat(concat('{"name":"A","pad":"', repeat(cast(id as string), 1000000), '"}'), 140), ','), ']') as content""",
    ).write.parquet(f"{scratch}/files")
    files = spark.read.parquet(f"{scratch}/files")
    assert replies.split_archive(files).selectExpr("status", "size(_elements) as n").first() == ("ok", 140)


def test_keys_filed_under_another_day_are_found(spark, scratch):
    import datetime as dt

    at, day = dt.datetime(2026, 3, 1, 5), dt.date(2026, 3, 1)

    def rows(*keys):
        named = [{"city": c, "extracted_at": t, "ingested_date": d} for c, t, d in keys]
        return spark.createDataFrame([tuple(r.get(f.name) for f in READINGS_TABLE.fields) for r in named], READINGS_TABLE)

    table = ReadingsTable(spark, f"{scratch}/r").create(rows(("Riga", at, None), ("Cesis", None, day)))
    table.append_new(rows(("Riga", at, day)))
    table.append_new(rows(("Cesis", None, None), ("Liepaja", at, day)))
    assert sorted(r["city"] for r in table.read().collect()) == ["Cesis", "Liepaja", "Riga"]
    with pytest.raises(KeyConflictError):
        table.append_strict(rows(("Riga", at, day)))


@pytest.mark.parametrize("error", [ConnectionResetError(), RemoteDisconnected("gone"), TimeoutError()])
def test_a_dropped_connection_costs_one_request(error):
    with patch.object(fetch, "urlopen", side_effect=error):
        reply = fetch.HttpTransport("http://example.invalid", "key")("Riga")
    assert (reply.status, reply.body) == (None, None)
    assert reply.error == ("Timeout" if isinstance(error, TimeoutError) else type(error).__name__)


def test_requests_spread_over_tasks_by_default(spark):
    keys = spark.range(200).selectExpr("cast(id as string) as request_key")
    fetched = fetch.fetch_by_key(keys, lambda key: fetch.Reply(200, key, None), "r")
    assert fetched.selectExpr("spark_partition_id() as p").distinct().count() > 8


def test_run_hour_does_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        runs = spark.createDataFrame([("20260308T020000Z-w000",), ("later",), (None,)], "run_id string")
        assert [str(r[0]) for r in runs.select(run_hour(runs["run_id"])).collect()] == ["2026-03-08 02:00:00", "None", "None"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
