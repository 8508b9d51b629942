"""Declared schemas.

Schemas are always declared, never inferred: the service writes whole
temperatures without a decimal point, archives can be empty and optional
fields come and go, so inferred types would change from batch to batch.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One reply of the current-conditions service, as it arrives.
REPLY = _s(
    ("coord", _s(("lon", DoubleType()), ("lat", DoubleType()))),
    (
        "weather",
        ArrayType(
            _s(
                ("id", IntegerType()),
                ("main", StringType()),
                ("description", StringType()),
                ("icon", StringType()),
            )
        ),
    ),
    ("base", StringType()),
    (
        "main",
        _s(
            ("temp", DoubleType()),
            ("feels_like", DoubleType()),
            ("temp_min", DoubleType()),
            ("temp_max", DoubleType()),
            ("pressure", IntegerType()),
            ("humidity", IntegerType()),
            ("sea_level", IntegerType()),
            ("grnd_level", IntegerType()),
        ),
    ),
    ("visibility", IntegerType()),
    ("wind", _s(("speed", DoubleType()), ("deg", IntegerType()), ("gust", DoubleType()))),
    ("clouds", _s(("all", IntegerType()))),
    ("dt", LongType()),
    (
        "sys",
        _s(
            ("type", IntegerType()),
            ("id", LongType()),
            ("country", StringType()),
            ("sunrise", LongType()),
            ("sunset", LongType()),
        ),
    ),
    ("timezone", IntegerType()),
    ("id", LongType()),
    ("name", StringType()),
    ("cod", IntegerType()),
)

# A reply stamped with its own fetch time, as kept in JSON-array archives.
STAMPED_REPLY = StructType(REPLY.fields + [StructField("_extracted_at", StringType(), True)])

# Parsed replies with the run that fetched them.
OBSERVATIONS = StructType([StructField("run_id", StringType(), True)] + STAMPED_REPLY.fields)

# The twelve flat observation columns, in their staged order.
FLAT = _s(
    ("city", StringType()),
    ("country", StringType()),
    ("temp_c", DoubleType()),
    ("feels_like", DoubleType()),
    ("humidity", IntegerType()),
    ("pressure", IntegerType()),
    ("wind_speed", DoubleType()),
    ("wind_deg", IntegerType()),
    ("weather_main", StringType()),
    ("weather_desc", StringType()),
    ("visibility", IntegerType()),
    ("extracted_at", StringType()),
)
FLAT_COLUMNS = [f.name for f in FLAT.fields]

STAGED = StructType([StructField("run_id", StringType(), True)] + FLAT.fields)

# Cleaned readings: the flat columns with a parsed time and four derived ones.
READING_COLUMNS = [
    "city",
    "country",
    "temp_c",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "weather_main",
    "weather_desc",
    "visibility",
    "extracted_at",
    "heat_index",
    "is_raining",
    "wind_category",
    "ingested_date",
]
READINGS = _s(
    ("city", StringType()),
    ("country", StringType()),
    ("temp_c", DoubleType()),
    ("feels_like", DoubleType()),
    ("humidity", IntegerType()),
    ("pressure", IntegerType()),
    ("wind_speed", DoubleType()),
    ("wind_deg", IntegerType()),
    ("weather_main", StringType()),
    ("weather_desc", StringType()),
    ("visibility", IntegerType()),
    ("extracted_at", TimestampNTZType()),
    ("heat_index", DoubleType()),
    ("is_raining", BooleanType()),
    ("wind_category", StringType()),
    ("ingested_date", DateType()),
)
# The readings table adds a surrogate id in front.
READINGS_TABLE = StructType([StructField("id", LongType(), True)] + READINGS.fields)
READINGS_TABLE_COLUMNS = [f.name for f in READINGS_TABLE.fields]

SUMMARY_MEASURES = [
    "avg_temp_c",
    "max_temp_c",
    "min_temp_c",
    "avg_humidity",
    "avg_wind_speed",
    "rainy_readings",
    "total_readings",
]
SUMMARY = _s(
    ("city", StringType()),
    ("country", StringType()),
    ("ingested_date", DateType()),
    ("avg_temp_c", DoubleType()),
    ("max_temp_c", DoubleType()),
    ("min_temp_c", DoubleType()),
    ("avg_humidity", DoubleType()),
    ("avg_wind_speed", DoubleType()),
    ("rainy_readings", LongType()),
    ("total_readings", LongType()),
)
SUMMARY_TABLE = StructType([StructField("id", LongType(), True)] + SUMMARY.fields)
SUMMARY_TABLE_COLUMNS = [f.name for f in SUMMARY_TABLE.fields]

# Request keys and the station registry.
STATIONS = _s(
    ("station_id", LongType()),
    ("request_key", StringType()),
    ("name", StringType()),
    ("country", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("utc_offset_s", IntegerType()),
    ("enabled", BooleanType()),
    ("added_at", TimestampNTZType()),
)

# One row per request as archived: status, error class and the verbatim body.
FETCH_LOG = _s(
    ("run_id", StringType()),
    ("request_key", StringType()),
    ("status", IntegerType()),
    ("error", StringType()),
    ("body", StringType()),
    ("extracted_at", StringType()),
)

# Raw archive files, one row per file holding a JSON array of stamped replies.
ARCHIVE_FILES = _s(
    ("file_name", StringType()),
    ("run_id", StringType()),
    ("written_at", TimestampNTZType()),
    ("content", StringType()),
)

STORED_READINGS = _s(
    ("id", LongType()),
    ("city", StringType()),
    ("country", StringType()),
    ("temp_c", DoubleType()),
    ("feels_like", DoubleType()),
    ("humidity", IntegerType()),
    ("pressure", IntegerType()),
    ("wind_speed", DoubleType()),
    ("wind_deg", IntegerType()),
    ("weather_main", StringType()),
    ("weather_desc", StringType()),
    ("visibility", IntegerType()),
    ("heat_index", DoubleType()),
    ("is_raining", BooleanType()),
    ("wind_category", StringType()),
    ("ingested_date", DateType()),
    ("extracted_at", TimestampNTZType()),
)

TABLES = {
    "stations": STATIONS,
    "fetch_log": FETCH_LOG,
    "archive_files": ARCHIVE_FILES,
    "observations": OBSERVATIONS,
    "staged_readings": STAGED,
    "stored_readings": STORED_READINGS,
    "stored_summary": SUMMARY_TABLE,
}


def field_paths(schema: StructType, prefix: str = "") -> list[str]:
    """Every dotted field path of a schema; fields of array elements join under the array."""
    paths: list[str] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        paths.append(path)
        dtype = field.dataType
        while isinstance(dtype, ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, StructType):
            paths.extend(field_paths(dtype, path + "."))
    return paths
