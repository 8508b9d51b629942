"""Cleaning steps, clean readings and summaries against reference SQL."""

from __future__ import annotations

import pytest

from stationflow.plans import readings as R
from tests.oracle import assert_same

CASES = [
    (R.parse_extracted_at, R.PARSE_EXTRACTED_AT_SQL),
    (R.round_measures, R.ROUND_MEASURES_SQL),
    (R.drop_incomplete, R.DROP_INCOMPLETE_SQL),
    (R.dedup_readings, R.DEDUP_READINGS_SQL),
    (R.heat_index, R.HEAT_INDEX_SQL),
    (R.rain_flag, R.RAIN_FLAG_SQL),
    (R.wind_category, R.WIND_CATEGORY_SQL),
    (R.reading_date, R.READING_DATE_SQL),
    (R.clean_readings, R.CLEAN_READINGS_SQL),
    (R.daily_summary, R.DAILY_SUMMARY_SQL),
    (R.readings_lineage, R.READINGS_LINEAGE_SQL),
    (R.monthly_summary, R.MONTHLY_SUMMARY_SQL),
    (R.country_daily_summary, R.COUNTRY_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, data_dir), data_dir, sql) > 0


def test_preview_in_key_order(spark, odd):
    assert_same(R.preview_readings(spark, odd), odd, R.PREVIEW_READINGS_SQL, ordered=True)
