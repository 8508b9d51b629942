"""Reading service replies: JSON bodies, JSON-array archive files and the
nested observation shape, into flat observations.

Bodies are parsed with the declared reply schema and a corrupt-record
column. A body that is not valid JSON, or that holds a value of the wrong
JSON type in a declared field (text where a number is declared, a number
where text is, a fraction in an integer field), is marked corrupt; missing
keys, explicit nulls and unknown fields are not. A whole number in a double
field reads as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from stationflow.functions import parse_iso_ntz
from stationflow.schemas import REPLY, STAMPED_REPLY
from stationflow.sinks.workspace import shared_root

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false"}


def parse_json_reply(text: Column, schema: StructType = REPLY) -> Column:
    """JSON text -> a struct that ``reply_of`` and ``corrupt_reason`` read.

    The text is parsed as the only element of an array, so that anything after
    the reply makes the whole invalid instead of being ignored.
    """
    alone = StructType([StructField("only", ArrayType(schema)), StructField(CORRUPT, StringType())])
    return F.from_json(F.concat(F.lit('{"only":['), text, F.lit("]}")), alone, JSON_OPTIONS)


def reply_of(parsed: Column) -> Column:
    return F.get(parsed["only"], 0)


def only_value(text: Column, kind: str = "string") -> Column:
    """The JSON value that a text holds, or null if it is not valid JSON or holds other than one value.

    A mark made from the text follows it, so a text that ends the array early, or holds
    several values, does not have the mark in second place.
    """
    mark = F.hex(F.xxhash64(text))
    before, after, marked = ("[", "]", F.array(mark)) if kind.startswith("array") else ("", "", mark)
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f',{before}"'), mark, F.lit(f'"{after}]')), f"array<{kind}>", JSON_OPTIONS)
    return F.when((F.size(values) == 2) & (F.get(values, F.lit(1)) == marked), F.get(values, F.lit(0)))


def ends_after_value(text: Column) -> Column:
    """Whether a text that is valid as the only element of an array is valid by itself.

    A text can also close that array, and go on. In place of an object's value it then
    breaks the object, as what may follow there never fits both.
    """
    inside = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), f"struct<other: boolean, {CORRUPT}: string>", JSON_OPTIONS)
    return F.coalesce(inside[CORRUPT].isNull(), F.lit(False))


def _text_fields(kind: DataType) -> DataType | None:
    """The part of a schema that is declared as text, open to any type."""
    if isinstance(kind, StringType):
        return VariantType()
    if isinstance(kind, ArrayType):
        inner = _text_fields(kind.elementType)
        return inner and ArrayType(inner)
    if isinstance(kind, StructType):
        fields = [StructField(f.name, inner) for f in kind.fields if (inner := _text_fields(f.dataType))]
        return StructType(fields) if fields else None
    return None


def _holds_other_than_text(value: Column, kind: DataType) -> Column:
    if isinstance(kind, ArrayType):
        found = F.exists(value, lambda v: _holds_other_than_text(v, kind.elementType))
    elif isinstance(kind, StructType):
        found = F.lit(False)
        for f in kind.fields:
            found = found | _holds_other_than_text(value[f.name], f.dataType)
    else:
        found = ~F.schema_of_variant(value).isin("STRING", "VOID")
    return F.coalesce(found, F.lit(False))


#: A key of a text field with a value that is neither text nor null; "main" also names an object.
SUSPECT = r'"(?:name|base|country|description|icon|_extracted_at)"\s*+:\s*+(?!"|null)|"main"\s*+:\s*+(?!"|null|\{)'


def wrong_text(text: Column, parsed: Column) -> Column:
    """Whether a field declared as text holds something else, which parsing would turn into text.

    Only replies that look like it are parsed again.
    """
    open_schema = _text_fields(STAMPED_REPLY)
    objects = F.exists(reply_of(parsed)["weather"], lambda w: w["main"].startswith("{"))
    checked = _holds_other_than_text(F.from_json(text, open_schema), open_schema)
    return F.when(text.rlike(SUSPECT) | F.coalesce(objects, F.lit(False)), checked).otherwise(F.lit(False))


def corrupt_reason(text: Column, parsed: Column) -> Column:
    """'invalid_json', 'wrong_type' or null for a good reply.

    Whether a text is valid JSON is only asked for rows already known to be corrupt.
    """
    bad = parsed[CORRUPT].isNotNull() | reply_of(parsed).isNull() | (F.size(parsed["only"]) != 1) | ~ends_after_value(text)
    valid = only_value(text).isNotNull() | (F.btrim(text, F.lit(" \t\n\r")) == "null")
    return F.when(F.coalesce(bad, F.lit(True)), F.when(valid, F.lit("wrong_type")).otherwise(F.lit("invalid_json"))).when(
        wrong_text(text, parsed), F.lit("wrong_type")
    )


def flat_columns(reply: Column, extracted_at: Column) -> list[Column]:
    """The twelve flat observation columns from a nested reply.

    Only the first weather condition counts; a null or empty list gives null
    condition columns (``get`` returns null past the end, even under ANSI).
    """
    first = F.get(reply["weather"], 0)
    return [
        reply["name"].alias("city"),
        reply["sys"]["country"].alias("country"),
        reply["main"]["temp"].alias("temp_c"),
        reply["main"]["feels_like"].alias("feels_like"),
        reply["main"]["humidity"].alias("humidity"),
        reply["main"]["pressure"].alias("pressure"),
        reply["wind"]["speed"].alias("wind_speed"),
        reply["wind"]["deg"].alias("wind_deg"),
        first["main"].alias("weather_main"),
        first["description"].alias("weather_desc"),
        reply["visibility"].alias("visibility"),
        extracted_at.alias("extracted_at"),
    ]


def flatten_observations(observations: DataFrame, keep: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Nested replies (one struct column per top-level field) -> ``keep`` columns
    and the flat columns."""
    reply = F.struct(*[F.col(f.name) for f in STAMPED_REPLY.fields])
    return observations.select(*keep, *flat_columns(reply, F.col("_extracted_at")))


def successful(fetch_log: DataFrame) -> Column:
    """Requests that returned a reply worth parsing: status 200, no error, a body."""
    return (F.col("status") == 200) & F.col("error").isNull() & F.col("body").isNotNull()


#: The part of a reply that holds air quality.
AIR_REPLY = "struct<id: bigint, air: struct<aqi: int, pm2_5: double>>"


def air_quality(fetch_log: DataFrame) -> DataFrame:
    """The air-quality measurements among successful replies: ``id``, ``extracted_at``, ``aqi`` and ``pm2_5``.

    A measurement needs a station id, a number ``pm2_5`` and a time; ``aqi`` is null unless it
    is a whole number. Other faults in a reply don't matter, as long as it is valid JSON.
    """
    body, reply = F.col("body"), F.from_json(F.col("body"), AIR_REPLY, JSON_OPTIONS)
    # most replies have no air quality, and are not parsed; a key may be written with escapes
    maybe = fetch_log.where(successful(fetch_log) & (body.contains('"air"') | body.contains("\\u00")))
    found = maybe.where(only_value(body).isNotNull()).select(reply.alias("reply"), parse_iso_ntz(F.col("extracted_at")).alias("extracted_at"))
    return found.select("reply.id", "extracted_at", "reply.air.aqi", "reply.air.pm2_5").where(
        F.col("id").isNotNull() & F.col("extracted_at").isNotNull() & F.col("pm2_5").isNotNull()
    )


def parse_fetch_bodies(fetch_log: DataFrame) -> DataFrame:
    """Successful fetch_log rows with ``_reply`` (parsed) and ``reason`` (null when good)."""
    return (
        fetch_log.filter(successful(fetch_log))
        .withColumn("_parsed", parse_json_reply(F.col("body")))
        .withColumn("reason", corrupt_reason(F.col("body"), F.col("_parsed")))
        .withColumn("_reply", reply_of(F.col("_parsed")))
        .drop("_parsed")
    )


def flat_from_fetch_log(fetch_log: DataFrame, keep_id: bool = False) -> DataFrame:
    """Good replies as run_id, request_key and the flat columns (fetch_log's time text)."""
    parsed = parse_fetch_bodies(fetch_log).filter(F.col("reason").isNull())
    extra = [F.col("_reply")["id"].alias("station_id")] if keep_id else []
    return parsed.select("run_id", "request_key", *flat_columns(F.col("_reply"), F.col("extracted_at")), *extra)


def quarantined_replies(fetch_log: DataFrame) -> DataFrame:
    """Corrupt successful replies with run_id, request_key, extracted_at and reason."""
    return (
        parse_fetch_bodies(fetch_log)
        .filter(F.col("reason").isNotNull())
        .select("run_id", "request_key", "extracted_at", "reason")
    )


def flat_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Successful replies as run_id, request_key, the flat columns and ``reason``
    (null when good), parsed once: the result is kept in the shared checkpoint
    folder, so good and corrupt replies can both be read from it."""
    shared_root(fetch_log.sparkSession)
    flat = flat_columns(F.col("_reply"), F.col("extracted_at"))
    return parse_fetch_bodies(fetch_log).select("run_id", "request_key", *flat, "reason").checkpoint()


def parse_with_quarantine(fetch_log: DataFrame, quarantine: str, mode: str = "append") -> DataFrame:
    """Good replies as flat rows; corrupt ones are written to ``quarantine``
    (run_id, request_key, extracted_at, reason) first."""
    parsed = flat_outcomes(fetch_log)
    corrupt = parsed.filter(F.col("reason").isNotNull()).select("run_id", "request_key", "extracted_at", "reason")
    corrupt.write.mode(mode).parquet(quarantine)
    return parsed.filter(F.col("reason").isNull()).drop("reason")


# -- JSON-array archive files --------------------------------------------------

def read_array_files(spark, path: str) -> DataFrame:
    """Archive files under ``path`` (a folder or glob) as file_name, run_id and
    content. Each file is read whole, since a JSON array cannot be split; the
    run is taken from a ``run_id=`` folder when there is one."""
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    name = F.col("_metadata.file_path")
    return files.select(
        name.alias("file_name"),
        F.nullif(F.regexp_extract(name, r"run_id=([^/]+)", 1), F.lit("")).alias("run_id"),
        F.col("value").alias("content"),
    )


def split_archive(files: DataFrame) -> DataFrame:
    """Add ``_elements`` (array of element JSON texts, null when the content is
    not a valid JSON array) and ``status`` ('ok', 'empty' or 'invalid')."""
    return files.withColumn("_elements", only_value(F.col("content"), "array<string>")).withColumn(
        "status",
        F.when(F.col("_elements").isNull(), F.lit("invalid"))
        .when(F.size("_elements") == 0, F.lit("empty"))
        .otherwise(F.lit("ok")),
    )


def archive_file_stats(files: DataFrame) -> DataFrame:
    """Per file: status, records, corrupt and good element counts.

    Elements are parsed inside the row with higher-order functions, so no
    explode or shuffle is needed.
    """
    split = split_archive(files)
    parsed = F.transform("_elements", lambda e: F.struct(e.alias("text"), parse_json_reply(e, STAMPED_REPLY).alias("parsed")))
    corrupt = F.size(F.filter(parsed, lambda r: corrupt_reason(r["text"], r["parsed"]).isNotNull()))
    ok = F.col("status") == "ok"
    return split.select(
        "file_name",
        "run_id",
        "written_at",
        "status",
        F.when(ok, F.size("_elements")).otherwise(0).cast("int").alias("records"),
        F.when(ok, corrupt).otherwise(0).cast("int").alias("corrupt"),
    ).withColumn("good", (F.col("records") - F.col("corrupt")).cast("int"))


def archive_elements(files: DataFrame) -> DataFrame:
    """One row per element of every valid archive file, parsed, with ``reason``."""
    split = split_archive(files).filter(F.col("status") == "ok")
    exploded = split.select(
        "file_name", "run_id", F.posexplode("_elements").alias("position", "_text")
    )
    return (
        exploded.withColumn("_parsed", parse_json_reply(F.col("_text"), STAMPED_REPLY))
        .withColumn("reason", corrupt_reason(F.col("_text"), F.col("_parsed")))
        .withColumn("_reply", reply_of(F.col("_parsed")))
        .drop("_parsed")
    )


def replay_archive(files: DataFrame) -> DataFrame:
    """Good elements of archive files as file_name, run_id and the flat columns."""
    good = archive_elements(files).filter(F.col("reason").isNull())
    reply = F.col("_reply")
    return good.select("file_name", "run_id", *flat_columns(reply, reply["_extracted_at"]))


def replay_with_quarantine(files: DataFrame, quarantine: str) -> DataFrame:
    """Good archive elements as flat rows; invalid files and corrupt elements
    are written to ``quarantine`` (file_name, run_id, position, reason) first.
    Empty files give nothing and are not quarantined."""
    archive_quarantine(files).write.mode("append").parquet(quarantine)
    return replay_archive(files)


def archive_quarantine(files: DataFrame) -> DataFrame:
    """What replay leaves out: whole invalid files and corrupt elements, with reasons."""
    bad_files = (
        split_archive(files)
        .filter(F.col("status") == "invalid")
        .select("file_name", "run_id", F.lit(None).cast("int").alias("position"), F.lit("invalid_file").alias("reason"))
    )
    bad_elements = archive_elements(files).filter(F.col("reason").isNotNull()).select(
        "file_name", "run_id", "position", "reason"
    )
    return bad_files.unionByName(bad_elements)
