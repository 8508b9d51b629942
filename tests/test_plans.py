"""Physical plans: what reaches the scan, where Python runs, what is pruned."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from stationflow.plans import readings as R
from stationflow.plans import reports as P
from stationflow.sinks.tables import ReadingsTable, SummaryTable, computed_once, day_filter, matched_by_key, null_safe_keys, touched_days


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_summary_stay_in_the_jvm(spark, sf001):
    for df in (R.clean_readings(spark, sf001), R.daily_summary(spark, sf001), P.station_coverage(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_filters_pushed_and_columns_pruned(spark, sf001):
    plan = _plan(R.clean_readings(spark, sf001))
    assert "PushedFilters: [IsNotNull(city), IsNotNull(temp_c), IsNotNull(humidity)]" in plan
    late = _plan(P.late_arrivals(spark, sf001))
    assert "ReadSchema: struct<run_id:string,extracted_at:string>" in late


def test_loads_and_refreshes_read_only_touched_days(spark, sf001, scratch):
    readings = ReadingsTable(spark, f"{scratch}/r").create(spark.read.parquet(f"{sf001}/stored_readings.parquet"))
    batch = R.clean(spark, sf001).filter(F.col("ingested_date") == "2026-03-05")
    days = touched_days(batch)
    keys_plan = _plan(readings.keys_on(days))
    assert "PartitionFilters: [isnotnull(ingested_date" in keys_plan or "PartitionFilters: [(ingested_date" in keys_plan
    assert "2026-03-05" in keys_plan
    refresh_plan = _plan(readings.read().filter(day_filter(days)))
    assert "PartitionFilters" in refresh_plan and "2026-03-05" in refresh_plan
    summary = SummaryTable(spark, f"{scratch}/s").create()
    summary.replace_days(readings.read(), days)
    assert summary.read().select("ingested_date").distinct().collect()[0][0].isoformat() == "2026-03-05"


def test_top_k_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(P.hottest_cities_top_k(spark, sf001))


def test_deduplication_and_summaries_combine_map_side(spark, sf001):
    plan = _plan(R.daily_summary(spark, sf001))
    assert "partial_min(struct(" in plan
    assert "partial_sum(" in plan and "partial_count(" in plan


def test_registered_tables_prune_days_in_sql(spark, sf001, scratch):
    table = ReadingsTable(spark, f"{scratch}/r").create(spark.read.parquet(f"{sf001}/stored_readings.parquet"))
    name = table.register("readings_under_test")
    df = spark.sql(f"SELECT city, count(*) AS n FROM {name} WHERE ingested_date = DATE'2026-03-05' GROUP BY city")
    assert "PartitionFilters" in _plan(df) and "2026-03-05" in _plan(df)
    expected = table.read().filter(F.col("ingested_date") == "2026-03-05").count()
    assert sum(r["n"] for r in df.collect()) == expected


def test_clean_batches_are_not_shuffled_again_to_find_new_keys(spark, sf001, scratch):
    readings = ReadingsTable(spark, f"{scratch}/r").create(spark.read.parquet(f"{sf001}/stored_readings.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with computed_once(R.clean(spark, sf001)) as batch:
            plan = _plan(readings._new_rows(batch, touched_days(batch)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    below_join = r"SortMergeJoin \[city#\d+, extracted_at#\d+\].*\n(?:[ :+-]*(?:Sort|Filter) .*\n)*[ :+-]*InMemoryTableScan"
    assert re.search(below_join, plan)


def test_matching_by_key_treats_nulls_as_equal(spark):
    schema = "city string, extracted_at string, n int"
    rows = spark.createDataFrame([(c, t, n) for n in (1, 2) for c in ("a", "b", "", None) for t in ("x", "y", None)], schema)
    others = spark.createDataFrame([("a", "x"), ("a", None), (None, "y"), (None, None), ("c", "x")], "city string, extracted_at string")
    for how, size in (("left_semi", 8), ("left_anti", 16)):
        found = matched_by_key(rows, others, how)
        expected = rows.join(others, null_safe_keys(rows, others, ("city", "extracted_at")), how)
        assert found.count() == size and found.exceptAll(expected).isEmpty()
