"""Hand-made rows for the cleaning and summary rules, and property tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationflow.functions import exact_mean_2dp, parse_iso_ntz, round2
from stationflow.operators.cleaning import clean_readings
from stationflow.operators.summaries import daily_summary
from stationflow.schemas import STAGED
from tests.oracle import rows_of

NAN = float("nan")

# Made-up staged rows: (city, extracted_at, temp_c, humidity, wind_speed, weather_main)
ROWS = [
    ("Alpha", "2026-01-01T00:00:00.000001", 30.0, 50, 4.99, "Clear"),
    ("Alpha", "2026-01-01T06:00:00", 20.0, 100, 4.996, "Drizzle"),
    ("Alpha", "2026-01-01T23:59:59.999999", 14.5, 0, 15.0, "Rain"),
    ("Alpha", "2026-01-01T23:59:59.999999", 14.5, 0, 15.0, "Rain"),
    ("Alpha", "2026-01-02T00:00:00", -1.005, 80, 14.99, "Thunderstorm"),
    ("Beta", "2026-01-01T12:00:00", 25.0, 60, None, None),
    (None, "2026-01-01T12:00:00", 25.0, 60, 1.0, "Clear"),
    ("Beta", "2026-01-01T13:00:00", NAN, 60, 1.0, "Clear"),
    ("Beta", "2026-01-01T14:00:00", 25.0, None, 1.0, "Clear"),
    ("Gamma", "2026-01-01T12:00:00", 10.0, 101, 0.0, "rain"),
]


def _staged(spark, rows, run="R1"):
    full = [
        (run, c, "XA", t, t, h, 1000, w, 90, m, None if m is None else m.lower(), 10000, ts)
        for c, ts, t, h, w, m in rows
    ]
    return spark.createDataFrame(full, STAGED)


def test_clean_rows(spark):
    got = {(r["city"], r["extracted_at"]): r for r in clean_readings(_staged(spark, ROWS)).collect()}
    assert len(got) == 6
    a1 = got[("Alpha", dt.datetime(2026, 1, 1, 0, 0, 0, 1))]
    assert (a1["heat_index"], a1["is_raining"], a1["wind_category"]) == (25.74, False, "calm")
    a2 = got[("Alpha", dt.datetime(2026, 1, 1, 6))]
    assert (a2["heat_index"], a2["is_raining"], a2["wind_category"], a2["wind_speed"]) == (20.0, True, "moderate", 5.0)
    a3 = got[("Alpha", dt.datetime(2026, 1, 1, 23, 59, 59, 999999))]
    assert (a3["heat_index"], a3["wind_category"], a3["ingested_date"]) == (14.5, "strong", dt.date(2026, 1, 1))
    a5 = got[("Alpha", dt.datetime(2026, 1, 2))]
    assert (a5["temp_c"], a5["heat_index"], a5["wind_category"]) == (-1.01, 0.7, "moderate")
    b = got[("Beta", dt.datetime(2026, 1, 1, 12))]
    assert (b["heat_index"], b["is_raining"], b["wind_category"]) == (22.69, None, "strong")
    g = got[("Gamma", dt.datetime(2026, 1, 1, 12))]
    assert (g["heat_index"], g["is_raining"], g["wind_category"]) == (9.98, False, "calm")


def test_summary_rows(spark):
    got = {(r["city"], r["ingested_date"]): tuple(r)[3:] for r in daily_summary(clean_readings(_staged(spark, ROWS))).collect()}
    assert got == {
        ("Alpha", dt.date(2026, 1, 1)): (21.5, 30.0, 14.5, 50.0, 8.33, 2, 3),
        ("Alpha", dt.date(2026, 1, 2)): (-1.01, -1.01, -1.01, 80.0, 14.99, 1, 1),
        ("Beta", dt.date(2026, 1, 1)): (25.0, 25.0, 25.0, 60.0, None, None, 1),
        ("Gamma", dt.date(2026, 1, 1)): (10.0, 10.0, 10.0, 101.0, 0.0, 0, 1),
    }


def test_nan_wind_makes_mean_nan(spark):
    rows = [("A", "2026-01-01T00:00:00", 1.0, 1, NAN, "Clear"), ("A", "2026-01-01T01:00:00", 1.0, 1, 2.0, "Clear")]
    (r,) = daily_summary(clean_readings(_staged(spark, rows))).collect()
    assert math.isnan(r["avg_wind_speed"])


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-04T05:00:12", dt.datetime(2026, 3, 4, 5, 0, 12)),
        ("2026-03-04T05:00:12.000000", dt.datetime(2026, 3, 4, 5, 0, 12)),
        ("2026-03-04T05:00:12.5", dt.datetime(2026, 3, 4, 5, 0, 12, 500000)),
        (" 2026-03-04 05:00:12Z\t", dt.datetime(2026, 3, 4, 5, 0, 12)),
        ("2026-02-30T01:00:00", None),
        ("2026-03-04", None),
        ("20260304T050012", None),
        ("2026-03-04T05:00:12.1234567", None),
        ("2026-03-04T05:00:12+01:00", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_times(spark, text, expected):
    (r,) = spark.createDataFrame([(text,)], "t string").select(parse_iso_ntz(F.col("t")).alias("ts")).collect()
    assert r["ts"] == expected


def test_parse_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-04T23:30:00",)], "t string").select(parse_iso_ntz(F.col("t")).alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        (r,) = df.select("ts", F.to_date("ts").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r["ts"] == dt.datetime(2026, 3, 4, 23, 30) and r["d"] == dt.date(2026, 3, 4)


def _half_up(x: float, places: int = 2) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e5, max_value=1e5, allow_nan=False, allow_infinity=False), min_size=1, max_size=30))
def test_round_and_exact_mean_match_decimal(spark, values):
    rounded = [_half_up(v) for v in values]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select(round2(F.col("v")).alias("r")).collect()
    assert [r["r"] for r in got] == rounded
    (m,) = df.select(round2(F.col("v")).alias("v")).agg(exact_mean_2dp(F.col("v")).alias("m")).collect()
    exact = sum(Decimal(repr(v)) for v in rounded) / len(rounded)
    assert m["m"] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_clean_independent_of_order_and_partitioning(spark, odd):
    staged = spark.read.parquet(f"{odd}/staged_readings.parquet")
    a = Counter(rows_of(clean_readings(staged)))
    b = Counter(rows_of(clean_readings(staged.orderBy(F.rand(7)).repartition(5))))
    assert a == b


def test_exact_mean_survives_values_beyond_bigint(spark):
    # Made-up extreme values for the test.
    df = spark.createDataFrame([(1, 1e300), (1, 2e300), (2, 9.2e18), (2, 9.2e18), (3, 1.25), (3, 1.26)], "k int, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(exact_mean_2dp(F.col("v")).alias("m")).collect()}
    assert got[1] == pytest.approx(1.5e300)
    assert got[2] == pytest.approx(9.2e18)
    assert got[3] == 1.26


def test_daily_summary_independent_of_session_zone(spark, odd):
    from stationflow.plans.readings import daily_summary as job

    base = Counter(rows_of(job(spark, odd)))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        shifted = Counter(rows_of(job(spark, odd)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert base == shifted
