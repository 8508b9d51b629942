"""Frost warnings on a stream. Observations are made up for the tests where no table is named."""

from __future__ import annotations

import random

import pytest

from stationflow.plans import streams
from stationflow.streaming import changelog, frost
from tests.oracle import assert_same

OBSERVATION = "id long, dt long, main struct<temp: double>"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_warnings_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(streams.stream_frost_warnings(spark, data_dir), data_dir, streams.STREAM_FROST_WARNINGS_SQL) > 0


def run(spark, scratch, name, batches):
    """Feed the batches one by one, each in a run that resumes from the last; returns standing warnings and changes."""
    for rows in batches:
        spark.createDataFrame([(i, t, (c,)) for i, t, c in rows], OBSERVATION).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/in")
        stream = frost.frost_warnings(spark.readStream.schema(OBSERVATION).parquet(f"{scratch}/{name}/in"))
        changelog.run_available(stream, f"{scratch}/{name}/out", f"{scratch}/{name}/checkpoint")
    latest = changelog.latest(spark, f"{scratch}/{name}/out", ["id", "start_dt"], stream.schema)
    changes = changelog.written(spark, f"{scratch}/{name}/out", stream.schema).orderBy("batch", "start_dt")
    return sorted(map(tuple, frost.standing_warnings(latest).collect()), key=repr), [(r["start_dt"], r["change"]) for r in changes.collect()]


def test_late_observations_split_join_and_close_warnings(spark, scratch):
    batches = [
        [(1, 10, -1.0), (1, 30, -3.0)],
        [(1, 40, 2.0)],
        [(1, 20, 5.0), (1, 20, 6.0)],
        [(1, 20, 0.0), (1, None, -9.0), (None, 5, -9.0), (1, 6, float("nan")), (1, 7, None)],
    ]
    standing, changes = run(spark, scratch, "late", batches)
    assert standing == [(1, 10, 30, 40, -3.0, 3)]
    assert changes == [(10, "opened"), (10, "closed"), (10, "changed"), (30, "closed"), (10, "changed"), (30, "withdrawn")]


def test_order_and_batches_change_nothing(spark, scratch):
    rng = random.Random(3)
    rows = [(rng.randrange(3), rng.randrange(40), float(rng.randrange(-3, 4))) for _ in range(150)]
    whole, _ = run(spark, scratch, "whole", [rows])
    rng.shuffle(rows)
    parts, _ = run(spark, scratch, "parts", [rows[:20], rows[20:90], rows[90:]])
    assert whole == parts and len(whole) > 5
