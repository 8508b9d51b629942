"""Files for a warehouse's bulk load: exact text, exact round trip, and exports that stop."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest

from stationflow.plans import tables
from stationflow.sinks import warehouse
from tests.oracle import rows_of

TYPES = "id long, city string, temp_c decimal(6,2), is_raining boolean, extracted_at timestamp_ntz, ingested_date date"


def test_files_hold_the_typed_table(spark, odd):
    table, loaded = tables.create_typed_tables(spark, odd), tables.warehouse_load_files(spark, odd)
    assert table.dtypes == loaded.dtypes
    assert sorted(rows_of(table), key=repr) == sorted(rows_of(loaded), key=repr)


def test_every_text_comes_back(spark, scratch):
    # made-up texts with everything that the format gives a meaning
    texts = [None, "", " ", '"', '""', ",", "a,b", "\n", "\r", "\r\n", "x\r\ny", "\\", '\\"', "#c", "null", "\t", "Åž€𝄞", "ÿ", "\u0000", " ", " a ", "'", 'say "hi", then\nleave']
    time = dt.datetime(2026, 3, 29, 2, 30)
    rows = [(k, t, Decimal("-0.50"), k % 2 == 0, time + dt.timedelta(microseconds=k), time.date()) for k, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, (99, None, None, None, None, None)], TYPES)
    warehouse.export_files(table, scratch, rows_per_file=3)
    assert sorted(map(tuple, warehouse.read_export(spark, scratch, table.schema).collect())) == sorted(map(tuple, table.collect()))


def manifest_lines(path) -> list[dict]:
    return sorted((json.loads(line) for p in Path(path, "manifests").glob("*.json") for line in p.read_text().splitlines()), key=lambda m: m["number"])


def test_only_complete_exports_count(spark, scratch, monkeypatch):
    time = dt.datetime(2026, 3, 1, 5)
    table = spark.createDataFrame([(1, "", Decimal("4"), True, time, time.date()), (2, None, None, None, None, None)], TYPES).coalesce(1)
    assert warehouse.read_export(spark, scratch, table.schema).count() == 0
    warehouse.export_files(table, scratch)
    (manifest,) = manifest_lines(scratch)
    (file,) = manifest["files"]
    data = Path(scratch, manifest["folder"], file["file"]).read_bytes()
    assert data == b'1,"",4.00,true,2026-03-01 05:00:00.000000,2026-03-01\n2,,,,,\n'
    assert (file["rows"], file["bytes"]) == (2, len(data))

    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "_read", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.export_files(table.where("id = 1"), scratch)
    assert warehouse.read_export(spark, scratch, table.schema).count() == 2
    warehouse.export_files(table, scratch)
    assert warehouse.read_export(spark, scratch, table.schema).count() == 2
    warehouse.export_files(table.limit(0), scratch)
    assert warehouse.read_export(spark, scratch, table.schema).count() == 0 and len(manifest_lines(scratch)) == 3
