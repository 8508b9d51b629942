"""Air quality, neighbours and forecasts against reference SQL and plain versions. Rows are made up for the tests where no table is named."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationflow.operators import dashboard, forecast, neighbours, storms
from stationflow.operators.asof import join_latest
from stationflow.plans import stations
from stationflow.sinks.pages import write_dashboard
from stationflow.sources.replies import air_quality
from stationflow.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (stations.air_quality_join, stations.AIR_QUALITY_JOIN_SQL),
        (stations.neighbour_temperature_check, stations.NEIGHBOUR_TEMPERATURE_CHECK_SQL),
        (stations.combined_dashboard, stations.COMBINED_DASHBOARD_SQL),
        (stations.storm_events, stations.STORM_EVENTS_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), data_dir, sql) > 0


def test_latest_event_is_found_across_days(spark):
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour)

    events = spark.createDataFrame([(1, at(1, 5), "a"), (1, at(3, 5), "b"), (1, at(3, 5), "c"), (2, at(2, 0), "d"), (None, at(1, 0), "x"), (1, None, "y")], "k int, t timestamp_ntz, v string")
    rows = [(1, at(1, 4)), (1, at(1, 5)), (1, at(2, 9)), (1, at(9, 0)), (1, at(9, 0)), (1, at(3, 4)), (2, at(1, 23)), (3, at(5, 0)), (None, at(5, 0)), (1, None)]
    found = join_latest(spark.createDataFrame(rows, "k int, t timestamp_ntz"), events, ["k"], "t").select("k", "t", "latest.v").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(*r, v) for r, v in zip(rows, [None, "a", "a", "c", "c", "a", None, None, None, None])], key=repr)


def test_only_usable_air_quality_counts(spark):
    bodies = {
        '{"id":1,"air":{"aqi":2,"pm2_5":3}}': (1, 2, 3.0),
        '{"id":1,"air":{"aqi":2.5,"pm2_5":3.5},"main":{"temp":"hot"}}': (1, None, 3.5),
        '{"id":1,"\\u0061ir":{"aqi":"2","pm2_5":4}}': (1, None, 4.0),
        '{"id":1.5,"air":{"aqi":2,"pm2_5":3}}': None,
        '{"id":1,"air":{"aqi":2,"pm2_5":"3"}}': None,
        '{"id":1,"air":[{"aqi":2,"pm2_5":3}]}': None,
        '{"id":1,"air":{"aqi":2,"pm2_5":3}} x': None,
        '{"id":1,"air":{"aqi":2,"pm2_5":3}}]} x': None,
    }
    for body, want in bodies.items():
        log = spark.createDataFrame([(200, None, body, "2026-03-01T05:00:00")], "status int, error string, body string, extracted_at string")
        assert [(r["id"], r["aqi"], r["pm2_5"]) for r in air_quality(log).collect()] == ([want] if want else []), body


def test_neighbours_across_meridian_and_poles(spark):
    places = [(0.0, 179.9), (0.0, -179.9), (0.0, 178.0), (89.9, 0.0), (89.9, 180.0), (-90.0, 7.0), (10.0, 10.0), (10.0, 10.0), (10.0, 10.0), (10.1, 10.0)]
    day = dt.date(2026, 3, 1)
    reports = [(k, day, lat, lon, float(k)) for k, (lat, lon) in enumerate(places)] + [(0, dt.date(2026, 3, 2), 0.0, 0.0, 1.0)]

    def km(a, b):
        (x, y), (u, v) = (map(math.radians, places[p]) for p in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2))

    found = neighbours.compare_with_neighbours(spark.createDataFrame(reports, "id long, day date, lat double, lon double, value double"), k=2)
    got = {(r["id"], r["day"].day): r for r in found.collect()}
    assert got[0, 2]["neighbours"] == 0 and got[0, 2]["farthest_km"] is None and got[0, 2]["neighbour_value"] is None
    for a in range(len(places)):
        nearest = sorted((km(a, b), b) for b in range(len(places)) if b != a)[:2]
        assert got[a, 1]["neighbour_value"] == sum(b for _, b in nearest) / 2
        assert got[a, 1]["farthest_km"] == pytest.approx(nearest[1][0])


def test_forecast_beats_the_mean_and_ignores_later_temperatures(spark, sf01):
    observations = read_table(spark, sf01, "observations")
    found = {(r["id"], r["dt"]): r for r in stations.temperature_forecast(spark, sf01).collect()}
    readings = forecast.observed(observations)
    past = readings.where(F.col("dt") < stations.FORECAST_START)
    means, overall = {r[0]: r[1] for r in past.groupBy("id").avg("temp").collect()}, past.agg(F.avg("temp")).first()[0]
    assert len(found) == readings.where(F.col("dt") >= stations.FORECAST_START).count()
    error = sum(abs(r["forecast"] - r["actual_temp"]) for r in found.values())
    assert error <= 0.6 * sum(abs(means.get(r["id"], overall) - r["actual_temp"]) for r in found.values())

    later = F.col("dt") >= stations.FORECAST_START
    changed = observations.withColumn("main", F.when(later, F.col("main").withField("temp", F.lit(99.0))).otherwise(F.col("main")))
    again = forecast.forecast_temperatures(changed, stations.FORECAST_START).where("not isnan(forecast)").collect()
    assert all(found[r["id"], r["dt"]]["forecast"] == pytest.approx(r["forecast"], abs=1e-9) for r in again if (r["id"], r["dt"]) in found)
    assert forecast.forecast_temperatures(observations, 0).agg(F.max("forecast"), F.min("forecast")).first() == (0.0, 0.0)


def test_storms_match_a_plain_search(spark):
    rng = random.Random(5)
    # crowded places, far chains, the 180th meridian and a pole; every station has its own place
    centres = [(0.0, 179.0), (89.0, 0.0), (50.0, 10.0), (50.0, 16.5), (-30.0, 40.0)]
    places = [(a + rng.uniform(-3, 1), (o + rng.uniform(-3, 3) + 180) % 360 - 180) for a, o in centres for _ in range(12)]
    seen = sorted({(k, int(rng.expovariate(1) * 90_000)) for k in range(len(places)) for _ in range(4)})

    def km(a, b):
        (x, y), (u, v) = (map(math.radians, places[p]) for p in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2))

    left, want = set(seen), set()
    while left:
        storm = todo = {left.pop()}
        while todo:
            todo = {o for o in left for s in todo if abs(o[1] - s[1]) <= 21600 and km(o[0], s[0]) <= 500}
            left -= todo
            storm = storm | todo
        start = min(storm, key=lambda o: (o[1], o[0]))
        want.add((start[1], start[0], max(t for _, t in storm), len(storm), len({k for k, _ in storm}), None))
    rows = spark.createDataFrame([(k, t, None, *places[k]) for k, t in seen], "id long, dt long, wind double, lat double, lon double")
    assert len(want) > 8
    assert set(map(tuple, storms.join_storms(rows).collect())) == want
    assert storms.join_storms(rows.limit(0)).count() == 0


def test_storms_are_joined_without_copying_a_table_to_every_executor(spark):
    # made-up thunderstorms: a chain of three stations, the same places a day later, and one far away
    spots = [(1, 0, 50.0, 10.0), (2, 9_000, 50.0, 16.5), (3, 20_000, 50.0, 23.0), (1, 90_000, 50.0, 10.0), (4, 0, -30.0, 40.0)]
    rows = spark.createDataFrame([(k, t, None, *place) for k, t, *place in spots], "id long, dt long, wind double, lat double, lon double")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any such copy now fails
    try:
        found = storms.join_storms(rows).select("start_dt", "start_id", "end_dt", "observations").collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert set(map(tuple, found)) == {(0, 1, 20_000, 3), (90_000, 1, 90_000, 1), (0, 4, 0, 1)}


def test_dashboard_page_shows_every_figure_and_no_markup_from_data(spark, scratch):
    day = dt.date(2026, 3, 1)
    # made-up readings; one country tries to be markup
    rows = [("<script>x</script>", day, 1, 2.0, 5.0, True), (None, day, 1, float("nan"), None, False), ("LV", None, 2, 4.0, 7.0, False)]
    figures = dashboard.totals(spark.createDataFrame(rows, "country string, date date, id long, temp_c double, pm2_5 double, rainy boolean"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in figures.collect()}
    assert got["all", None, None] == (3, 2, 3.0, 6.0, 5.0)
    assert got["day", None, day] == (2, 1, 2.0, 5.0, 5.0) and got["country", None, None] == (1, 1, None, None, None)
    write_dashboard(figures, f"{scratch}/page")
    (page,) = Path(scratch, "page").glob("*.html")
    text = page.read_text()
    assert text.startswith("<!DOCTYPE html>") and text.rstrip().endswith("</html>")
    assert "<script" not in text and "&lt;script&gt;" in text and text.count("<tr>") == len(got) + 4
