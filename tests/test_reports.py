"""Report jobs against reference SQL, plus bounds for the approximate ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stationflow.operators import reports, timeline
from stationflow.plans import reports as P
from stationflow.plans.readings import clean
from tests.oracle import assert_same, duck

CASES = [
    (P.station_coverage, P.STATION_COVERAGE_SQL),
    (P.poll_gaps, P.POLL_GAPS_SQL),
    (P.late_arrivals, P.LATE_ARRIVALS_SQL),
    (P.hottest_cities_top_k, P.HOTTEST_CITIES_TOP_K_SQL),
    (P.rainy_days_ranking, P.RAINY_DAYS_RANKING_SQL),
    (P.condition_mix, P.CONDITION_MIX_SQL),
    (P.wind_category_mix, P.WIND_CATEGORY_MIX_SQL),
    (P.heat_index_extremes, P.HEAT_INDEX_EXTREMES_SQL),
    (P.temperature_anomalies, P.TEMPERATURE_ANOMALIES_SQL),
    (P.summary_key_conflicts, P.SUMMARY_KEY_CONFLICTS_SQL),
    (P.quality_report, P.QUALITY_REPORT_SQL),
    (P.key_violations, P.KEY_VIOLATIONS_SQL),
    (P.conform_stored_types, P.CONFORM_STORED_TYPES_SQL),
    (P.reconcile_summary, P.RECONCILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_approx_station_count_within_bounds(spark, sf01):
    got = {r["ingested_date"]: r["stations"] for r in P.approx_station_count(spark, sf01).collect()}
    exact = {
        r["ingested_date"]: r["n"]
        for r in clean(spark, sf01)
        .groupBy("ingested_date")
        .agg(F.count_distinct(F.to_json(F.struct("city", "country"))).alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_approx_count_exact_when_small(spark):
    # Made-up cities and countries for the test.
    rows = [(f"city{i % 73}", None if i % 5 == 0 else "XA", "2026-03-01") for i in range(400)]
    df = spark.createDataFrame(rows, "city string, country string, d string").withColumn(
        "ingested_date", F.to_date("d")
    )
    (r,) = reports.approx_station_count(df).collect()
    expected = len({(c, k) for c, k, _ in rows})
    assert r["stations"] == expected


def test_temperature_quantiles_rank_bounds(spark, sf001):
    got = {(r["city"], r["country"]): r for r in P.temperature_quantiles(spark, sf001).collect()}
    groups: dict = {}
    for r in clean(spark, sf001).select("city", "country", "temp_c").collect():
        if r["temp_c"] is not None and not math.isnan(r["temp_c"]):
            groups.setdefault((r["city"], r["country"]), []).append(r["temp_c"])
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["n"] == n
        tol = math.ceil(0.01 * n)
        for p, col in ((0.5, "p50"), (0.95, "p95")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (key, col)
            assert min(abs(rk - target) for rk in ranks) <= tol


def test_with_previous_matches_plain_lag(spark):
    # Made-up polls: one station over several days with equal dt runs.
    rows = []
    for i in range(300):
        rows.append((7, f"2026-03-{1 + i // 40:02d}T{(i % 40) // 2:02d}:{i % 2 * 30:02d}:00", i // 3))
    df = spark.createDataFrame(rows, "id long, t string, dt long").select(
        "id", F.col("t").cast("timestamp_ntz").alias("ts"), "dt"
    )
    got = {
        (r["ts"], r["previous_ts"], r["previous_dt"])
        for r in timeline.with_previous(df, ["id"], "ts", ["dt"]).collect()
    }
    ordered = sorted(rows, key=lambda r: r[1])
    assert len(got) == len(rows)
    prev = {r["ts"]: r for r in df.collect()}
    first = min(prev)
    for ts, pts, pdt in got:
        if ts == first:
            assert pts is None and pdt is None
        else:
            assert pts == max(t for t in prev if t < ts)
            assert pdt == prev[pts]["dt"]
    assert ordered


def test_poll_gaps_across_empty_days(spark):
    # Made-up readings for the test: a two-day silence for one pair only.
    rows = [("A", "XA", "2026-03-01T10:00:00"), ("A", "XA", "2026-03-03T09:00:00"),
            ("A", "XA", "2026-03-03T11:00:00"), ("A", None, "2026-03-01T00:00:00"),
            ("A", None, "2026-03-02T00:00:00")]
    df = spark.createDataFrame(rows, "city string, country string, t string").select(
        "city", "country", F.col("t").cast("timestamp_ntz").alias("extracted_at")
    )
    out = timeline.poll_gaps(df).collect()
    assert len(out) == 1
    assert out[0]["country"] == "XA" and out[0]["gap_hours"] == 47.0


def test_duck_helper_sees_tables(sf001):
    cols, rows = duck(sf001, "SELECT count(*) AS n FROM staged_readings")
    assert rows[0][0] > 0
