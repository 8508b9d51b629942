"""Randomized checks of the day-bucketed time-order operators against plain Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationflow.operators import timeline

BASE = dt.datetime(2026, 3, 1)

# Made-up polls: (entity, minutes after the base time, observation time).
POLLS = st.lists(
    st.tuples(st.sampled_from([1, 2, 3]), st.integers(min_value=0, max_value=60 * 24 * 9), st.integers(0, 3)),
    min_size=1,
    max_size=60,
    unique_by=lambda p: (p[0], p[1]),
)


def _frame(spark, polls):
    rows = [(e, BASE + dt.timedelta(minutes=m), d) for e, m, d in polls]
    return spark.createDataFrame(rows, "id long, ts timestamp_ntz, dt long")


@settings(max_examples=15, deadline=None)
@given(POLLS)
def test_with_previous_equals_plain_lag(spark, polls):
    got = {
        (r["id"], r["ts"]): (r["previous_ts"], r["previous_dt"])
        for r in timeline.with_previous(_frame(spark, polls), ["id"], "ts", ["dt"]).collect()
    }
    expected = {}
    for entity in {p[0] for p in polls}:
        seq = sorted((BASE + dt.timedelta(minutes=m), d) for e, m, d in polls if e == entity)
        prev = (None, None)
        for ts, d in seq:
            expected[(entity, ts)] = prev
            prev = (ts, d)
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(POLLS)
def test_poll_gaps_equal_plain_python(spark, polls):
    df = _frame(spark, polls).select(F.col("id").cast("string").alias("city"), F.lit("XA").alias("country"),
                                      F.col("ts").alias("extracted_at"))
    got = {(r["city"], r["gap_start"], r["gap_end"], r["gap_hours"]) for r in timeline.poll_gaps(df).collect()}
    expected = set()
    for entity in {p[0] for p in polls}:
        seq = sorted(BASE + dt.timedelta(minutes=m) for e, m, _ in polls if e == entity)
        for a, b in zip(seq, seq[1:]):
            if b - a > dt.timedelta(hours=24):
                expected.add((str(entity), a, b, (b - a).total_seconds() / 3600))
    assert got == expected
