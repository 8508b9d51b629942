"""Plain-Python statements of reply parsing, used to check the Spark jobs."""

from __future__ import annotations

import json

from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructType

from stationflow.schemas import REPLY, STAMPED_REPLY


def _fits(value, dtype) -> bool:
    if value is None:
        return True
    if isinstance(dtype, StructType):
        if not isinstance(value, dict):
            return False
        return all(_fits(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return isinstance(value, list) and all(_fits(v, dtype.elementType) for v in value)
    if isinstance(dtype, DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, (IntegerType, LongType)):
        if isinstance(value, bool) or not isinstance(value, int):
            return False
        bits = 31 if isinstance(dtype, IntegerType) else 63
        return -(2**bits) <= value < 2**bits
    if isinstance(dtype, StringType):
        return isinstance(value, str)
    raise AssertionError(dtype)


def classify(text: str, stamped: bool = False):
    """(reason, parsed dict or None): reason is None for a good reply."""
    def no_number(name):
        raise ValueError(name)

    try:
        doc = json.loads(text, parse_constant=no_number)
    except ValueError:
        return "invalid_json", None
    schema = STAMPED_REPLY if stamped else REPLY
    if not isinstance(doc, dict) or not _fits(doc, schema):
        return "wrong_type", None
    return None, doc


def _f(v):
    return None if v is None else float(v)


def flat(doc: dict, extracted_at):
    main = doc.get("main") or {}
    wind = doc.get("wind") or {}
    sys_ = doc.get("sys") or {}
    weather = doc.get("weather") or []
    first = weather[0] if weather else {}
    first = first or {}
    return (
        doc.get("name"),
        sys_.get("country"),
        _f(main.get("temp")),
        _f(main.get("feels_like")),
        main.get("humidity"),
        main.get("pressure"),
        _f(wind.get("speed")),
        wind.get("deg"),
        first.get("main"),
        first.get("description"),
        doc.get("visibility"),
        extracted_at,
    )


def key_paths(node, prefix="", out=None):
    out = set() if out is None else out
    if isinstance(node, dict):
        for k, v in node.items():
            p = f"{prefix}.{k}" if prefix else k
            out.add(p)
            key_paths(v, p, out)
    elif isinstance(node, list):
        for v in node:
            key_paths(v, prefix, out)
    return out
