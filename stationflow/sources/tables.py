"""Parquet scans of the project's tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema.

    Declaring the schema skips footer inference and keeps the types fixed;
    later ``select``/``filter`` calls are pushed into the scan by Catalyst.
    """
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(data_dir, name))
