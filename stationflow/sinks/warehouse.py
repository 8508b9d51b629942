"""Tables as text files that a data warehouse can bulk-load.

Files are comma-separated UTF-8 text without header. Null is an empty field and empty
text two double quotes; text with a comma, double quote or line break stands in double
quotes, with its own doubled. Every export writes a new folder of files and, once they
are complete, one new manifest. The manifest with the highest number holds, so an
export that stops changes nothing, and one that is repeated replaces the last.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

MANIFEST = "number long, folder string, files array<struct<file: string, rows: long, bytes: long>>"


def as_field(value: Column, kind) -> Column:
    """A value as a field of the file."""
    text = value.cast("string")
    if isinstance(kind, StringType):
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when((text == "") | text.rlike('[,"\\r\\n]'), quoted).otherwise(text)
    elif isinstance(kind, TimestampNTZType):  # always six places, which the cast leaves out if zero
        text = F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    return F.coalesce(text, F.lit(""))


def manifests(spark: SparkSession, path: str) -> DataFrame:
    """All manifests of the exports under ``path``."""
    try:
        return spark.read.schema(MANIFEST).json(f"{path}/manifests")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST)


def export_files(table: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Write ``table`` under ``path`` and then the manifest that lists its files with their rows and bytes.

    The rows of each file are counted by reading it back, so a listed file is one that loads.
    One export at a time, of tables with two columns or more. A manifest is one JSON line, made in one task from a row per file.
    """
    spark = table.sparkSession
    fields = [as_field(F.col(f.name), f.dataType) for f in table.schema.fields]
    folder = f"export-{uuid.uuid4().hex[:12]}"
    lines = table.select(F.concat_ws(",", *fields).alias("line"))
    lines.write.options(lineSep="\n", maxRecordsPerFile=rows_per_file, extension="csv").text(f"{path}/{folder}")

    written = _read(spark, [f"{path}/{folder}"], table.schema).select("_metadata.file_name", "_metadata.file_size")
    files = written.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
    number = (manifests(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    listed = F.sort_array(F.collect_list(F.struct(F.col("file_name").alias("file"), "rows", "bytes")))
    manifest = files.agg(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"), listed.alias("files"))
    manifest.coalesce(1).write.mode("append").json(f"{path}/manifests")


def _read(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """The files' fields as text. Only an empty field without quotes is null, so null must have no spelling."""
    texts = StructType()
    for field in schema.fields:
        texts = texts.add(field.name, StringType())
    options = {"multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": uuid.uuid4().hex, "emptyValue": "", "mode": "FAILFAST"}
    return spark.read.schema(texts).options(**options).csv(paths)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the files that the latest manifest under ``path`` lists, with the types of ``schema``."""
    latest = manifests(spark, path).orderBy(F.desc("number")).first()
    if latest is None or not latest["files"]:
        return spark.createDataFrame([], schema)
    rows = _read(spark, [f"{path}/{latest['folder']}/{f['file']}" for f in latest["files"]], schema)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
