"""The command-line runner."""

from __future__ import annotations

import pytest

from stationflow.__main__ import resolve, run
from stationflow.plans import readings as R
from tests.oracle import assert_same


def test_run_writes_the_job_result(spark, sf001, scratch):
    run(spark, "readings.daily_summary", sf001, f"{scratch}/out")
    assert_same(spark.read.parquet(f"{scratch}/out"), sf001, R.DAILY_SUMMARY_SQL)


def test_unknown_jobs_are_refused():
    with pytest.raises(SystemExit):
        resolve("readings.no_such_job")
    with pytest.raises(SystemExit):
        resolve("daily_summary")
