"""Cut a DataFrame's lineage in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationflow.sinks.workspace import fresh_folder, shared_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under ``spark.checkpoint.dir``, so later
    steps neither recompute it nor depend on the executors that made it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read again,
    so that later steps read only the columns they need."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
