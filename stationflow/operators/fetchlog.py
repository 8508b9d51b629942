"""Reports over the request log: failures, run metrics, the empty-run guard,
error trends, schema drift, key resolution and unresolved keys.

Error text is kept as its class only (``HTTPError 404``, ``Timeout``); the
request URL, which can carry credentials, is never stored or reported.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from stationflow.functions import parse_iso_ntz
from stationflow.schemas import REPLY, field_paths
from stationflow.sources.replies import (
    corrupt_reason,
    parse_fetch_bodies,
    parse_json_reply,
    quarantined_replies,
    successful,
)

KNOWN_REPLY_PATHS = tuple(field_paths(REPLY))

# Code here runs in Python workers; ship it with the task so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EmptyExtractionError(RuntimeError):
    """A run's extraction returned no successful reply."""


def distinct_requests(fetch_log: DataFrame, *extra: Column) -> DataFrame:
    """The log with exact repeated rows counted once.

    Rows are compared on their columns with the body replaced by its SHA-256
    digest, so the shuffle carries a fixed 64 characters per row instead of
    whole reply bodies; two different bodies with one digest are not a
    practical concern. ``extra`` columns computed from the body come along.
    """
    digest = F.sha2(F.col("body"), 256).alias("body_sha256")
    cols = ["run_id", "request_key", "status", "error", "extracted_at"]
    return fetch_log.select(*cols, digest, F.col("body").isNotNull().alias("has_body"), *extra).dropDuplicates(
        [*cols, "body_sha256"]
    )


def _ok_digest() -> Column:
    return (F.col("status") == 200) & F.col("error").isNull() & F.col("has_body")


def failed(fetch_log: DataFrame) -> Column:
    return F.col("error").isNotNull() | F.col("status").isNull() | (F.col("status") != 200)


def fetch_failures(fetch_log: DataFrame) -> DataFrame:
    """Distinct failed requests with status and error class."""
    # Failures are a small share of requests: filter before de-duplicating.
    return fetch_log.filter(failed(fetch_log)).distinct().select(
        "run_id", "request_key", "status", "error", "extracted_at"
    )


def fetch_run_metrics(fetch_log: DataFrame) -> DataFrame:
    """Per run: requests, successes, failures, distinct keys, timeouts, all-failed flag."""
    ok = _ok_digest()
    return (
        distinct_requests(fetch_log)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(ok).alias("succeeded"),
            F.count_distinct("request_key").alias("keys"),
            F.count_if(F.col("status").isNull()).alias("timeouts"),
        )
        .select(
            "run_id",
            "requests",
            "succeeded",
            (F.col("requests") - F.col("succeeded")).alias("failed"),
            "keys",
            "timeouts",
            (F.col("succeeded") == 0).alias("all_failed"),
        )
    )


def runs_without_success(fetch_log: DataFrame) -> DataFrame:
    """Runs none of whose requests succeeded, with their distinct request count."""
    return (
        distinct_requests(fetch_log)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(_ok_digest()).alias("_ok"))
        .filter(F.col("_ok") == 0)
        .select("run_id", "requests")
    )


def require_success(batch: DataFrame) -> None:
    """Raise before any write when a live run's extraction has no successful reply."""
    if batch.filter(successful(batch)).limit(1).count() == 0:
        raise EmptyExtractionError("extraction returned no successful reply; nothing written")


def error_class_trend(fetch_log: DataFrame) -> DataFrame:
    """Failed requests per day and error class, with distinct keys affected."""
    return (
        distinct_requests(fetch_log.filter(failed(fetch_log)))
        .groupBy(F.to_date(parse_iso_ntz(F.col("extracted_at"))).alias("day"), "error")
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("request_key").alias("keys"))
    )


@F.pandas_udf(ArrayType(StringType()))
def json_field_paths(bodies: pd.Series) -> pd.Series:
    """Distinct dotted key paths of each JSON text (array elements under the array's name)."""

    def walk(node, prefix, out):
        if isinstance(node, dict):
            for key, value in node.items():
                path = f"{prefix}.{key}" if prefix else key
                out.add(path)
                walk(value, path, out)
        elif isinstance(node, list):
            for item in node:
                walk(item, prefix, out)

    def paths(text):
        if text is None:
            return None
        try:
            doc = json.loads(text)
        except ValueError:
            return None
        found: set[str] = set()
        walk(doc, "", found)
        return sorted(found)

    return bodies.map(paths)


def schema_drift_fields(fetch_log: DataFrame, known: tuple[str, ...] = KNOWN_REPLY_PATHS) -> DataFrame:
    """Field paths in successful replies that the declared reply schema does not know.

    Each body is walked once in an Arrow-batched helper; counting and the
    first run are a partial aggregation per path.
    """
    bodies = fetch_log.filter(successful(fetch_log)).select(
        "run_id", F.explode(json_field_paths(F.col("body"))).alias("field_path")
    )
    return (
        bodies.filter(~F.col("field_path").isin(*known))
        .groupBy("field_path")
        .agg(F.count(F.lit(1)).alias("replies"), F.min("run_id").alias("first_run"))
    )


def corrupt_replies(fetch_log: DataFrame) -> DataFrame:
    """Successful requests whose body cannot be read into the reply schema."""
    return quarantined_replies(fetch_log)


def request_key_resolution(fetch_log: DataFrame) -> DataFrame:
    """Which stations each request key resolved to, with reply counts."""
    good = parse_fetch_bodies(fetch_log).filter(F.col("reason").isNull())
    reply = F.col("_reply")
    flat = distinct_requests(
        good, reply["id"].alias("station_id"), reply["name"].alias("name"), reply["sys"]["country"].alias("country")
    )
    return (
        flat.groupBy("request_key", "station_id", "name", "country")
        .agg(F.count(F.lit(1)).alias("replies"))
    )


def unresolved_request_keys(stations: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Enabled stations whose request key never got a usable reply.

    Per key the log is reduced in one aggregation to attempts, usable replies
    and the latest attempt's error; the station registry is then joined on
    the key.
    """
    parsed = parse_json_reply(F.col("body"))
    usable = successful(fetch_log) & corrupt_reason(F.col("body"), parsed).isNull()
    log = distinct_requests(fetch_log, usable.alias("_usable"))
    per_key = log.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("_usable")).alias("usable"),
        F.max_by("error", "extracted_at").alias("last_error"),
    )
    enabled = stations.filter(F.col("enabled")).select("station_id", "request_key")
    return (
        enabled.join(per_key, "request_key", "left")
        .filter(F.coalesce(F.col("usable"), F.lit(0)) == 0)
        .select(
            "station_id",
            "request_key",
            F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
            "last_error",
        )
    )


def silent_stations(stations: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Per enabled station: its last usable reply and the hours since then up to
    the last fetch in the log (null when it never had a usable reply).

    Usable replies are reduced per request key in one aggregation; the log's
    end time is a single value, read once and used as a literal.
    """
    ts = parse_iso_ntz(F.col("extracted_at"))
    end = fetch_log.select(F.max(ts)).first()[0]
    parsed = parse_json_reply(F.col("body"))
    usable = successful(fetch_log) & corrupt_reason(F.col("body"), parsed).isNull()
    last = fetch_log.filter(usable).groupBy("request_key").agg(F.max(ts).alias("last_usable_at"))
    enabled = stations.filter(F.col("enabled")).select("station_id", "request_key")
    if end is None:
        hours = F.lit(None).cast("double")
    else:
        hours = F.timestamp_diff("MICROSECOND", F.col("last_usable_at"), F.lit(end)).cast("double") / F.lit(3.6e9)
    return enabled.join(last, "request_key", "left").select(
        "station_id", "request_key", "last_usable_at", hours.alias("hours_silent")
    )
