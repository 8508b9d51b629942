"""The hourly temperature series: every hour once, gaps on a straight line."""

from __future__ import annotations

import datetime as dt

from stationflow.operators.timeline import hourly_series
from tests.oracle import rows_of

AT = dt.datetime(2026, 3, 1, 5)


def test_hours_without_readings_lie_on_a_line(spark):
    rows = [("A", None, AT, 1.0), ("A", None, AT + dt.timedelta(minutes=59), 3.0), ("A", None, AT + dt.timedelta(hours=4), 8.0),
            ("A", "X", AT, 5.0), ("A", "X", None, 5.0), ("B", "X", AT, float("nan")), ("C", "X", AT, None)]
    found = hourly_series(spark.createDataFrame(rows, "city string, country string, extracted_at timestamp_ntz, temp_c double"))
    got = sorted(rows_of(found), key=repr)
    hours = [(AT + dt.timedelta(hours=k)).isoformat() for k in range(5)]
    assert got == sorted(
        [("A", "X", hours[0], 5.0, 1, False), ("A", None, hours[0], 2.0, 2, False), ("A", None, hours[1], 3.5, 0, True),
         ("A", None, hours[2], 5.0, 0, True), ("A", None, hours[3], 6.5, 0, True), ("A", None, hours[4], 8.0, 1, False)], key=repr)
