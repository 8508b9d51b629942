"""Export the readings table to a relational database over JDBC.

Executors write in parallel (``numPartitions`` connections, ``batchsize``
rows per round trip); no row passes through the driver. Spark creates the
target if it is absent, with the stored types and lengths. Keys the target
already holds are skipped, so exporting twice equals exporting once; this,
not a constraint of the database, keeps keys unique, so one writer at a time
is assumed.

Values are conformed to the stored types first: a value that does not fit
stops the export before anything is written, and none is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.quality import DECIMAL_COLUMNS, VARCHAR_LIMITS, require_conforming
from stationflow.sinks.ids import reading_id


def conform(readings: DataFrame) -> DataFrame:
    """Stored types: two-place decimals for measures; everything else as is."""
    return readings.withColumns({c: F.col(c).cast("decimal(6,2)") for c in DECIMAL_COLUMNS})


def export_readings(
    spark: SparkSession,
    readings: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int = 8,
    batch_size: int = 1000,
) -> None:
    """Append readings whose (city, extracted_at) the target table does not hold."""
    require_conforming(readings)
    rows = conform(readings.withColumn("id", reading_id()))
    lengths = ", ".join(f"{column} VARCHAR({limit})" for column, limit in VARCHAR_LIMITS)
    writing = {**properties, "batchsize": str(batch_size), "numPartitions": str(num_partitions)}
    # Appending no rows creates the table, so that its keys can be read.
    rows.limit(0).write.jdbc(url, table, mode="append", properties={**writing, "createTableColumnTypes": lengths})
    keys = spark.read.jdbc(url, f"(SELECT city, extracted_at FROM {table}) stored_keys", properties=properties)
    same = (rows["city"] == keys["city"]) & rows["extracted_at"].eqNullSafe(keys["extracted_at"])
    rows.join(keys, same, "left_anti").write.jdbc(url, table, mode="append", properties=writing)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], partitions: int = 8) -> DataFrame:
    """Read an exported table back in parallel, split on its id."""
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) AS b", properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=properties,
    )
