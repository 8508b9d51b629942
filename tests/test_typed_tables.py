"""Tables with declared column types: what moves in and what is quarantined."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stationflow.plans import tables
from stationflow.schemas import READINGS_TABLE
from stationflow.sinks import typed

AT = dt.datetime(2026, 3, 1, 5)


def _readings(spark, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in READINGS_TABLE.fields) for r in rows], READINGS_TABLE)


def test_rows_that_fit_move_once_and_the_others_are_quarantined(spark, scratch):
    day = {"extracted_at": AT, "ingested_date": AT.date()}
    rows = _readings(
        spark,
        {"id": 2, "city": "Riga", "temp_c": 1.005, **day},
        {"id": 1, "city": "Riga", "temp_c": 10000.0, **day},
        {"id": 3, "city": "Riga", "temp_c": 4.0, **day},
        {"id": 4, "city": "x" * 101, **day},
        {"id": 5, "city": "Riga"},
        {"id": 5, "city": "Riga"},
        {"id": 6, "city": "Riga", "heat_index": float("nan")},
        {"id": 7, "city": "Cesis", "temp_c": 9999.996, **day},
        {"id": 8, "city": "ā" * 100, "temp_c": -9999.99, **day},
    )
    name = f"typed_{os.path.basename(scratch).replace('-', '_')}"
    for _ in range(2):
        typed.READINGS.create(spark, name, f"{scratch}/t")
        typed.READINGS.move_in(rows, name, f"{scratch}/q")
        assert {r["id"]: str(r["temp_c"]) for r in spark.table(name).collect()} == {2: "1.01", 5: "None", 8: "-9999.99"}
        assert {(r["id"], r["reason"], r["copies"]) for r in spark.read.parquet(f"{scratch}/q").collect()} == {
            (1, "temp_c overflow", 1), (3, "repeated key", 1), (4, "city too_long", 1),
            (5, "repeated key", 1), (6, "heat_index not_a_number", 1), (7, "temp_c overflow", 1),
        }
    with pytest.raises(Exception, match="(?i)length|varchar"):
        spark.table(name).withColumn("city", F.lit("x" * 101)).write.insertInto(name)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_typed_readings_hold_each_key_once(spark, request, which):
    out = tables.create_typed_tables(spark, request.getfixturevalue(which))
    types = dict(out.dtypes)
    assert (types["temp_c"], types["heat_index"], types["city"]) == ("decimal(6,2)", "decimal(6,2)", "string")
    assert out.count() == out.select("city", "extracted_at").distinct().count() > 0
