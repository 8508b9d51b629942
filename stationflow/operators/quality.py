"""Data-quality checks and key constraints.

The three pre-load checks share one aggregation so a batch is scanned once;
failures are reported as rows, and ``require_checks`` turns them into an
error before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.schemas import FLAT_COLUMNS

CHECKS = ("not_empty", "temp_not_null", "humidity_range")
HUMIDITY_RANGE = (0, 100)

# Stored column limits: two-place decimals below 10000 in absolute value
# (NUMERIC(6,2)) and VARCHAR lengths in characters.
DECIMAL_COLUMNS = ("temp_c", "feels_like", "wind_speed", "heat_index")
DECIMAL_LIMIT = 10000.0
VARCHAR_LIMITS = (
    ("city", 100),
    ("weather_desc", 100),
    ("weather_main", 50),
    ("country", 10),
    ("wind_category", 20),
)

# Flat columns that must be present; wind_deg and visibility are optional.
REQUIRED_FLAT = tuple(c for c in FLAT_COLUMNS if c not in ("wind_deg", "visibility"))


class QualityCheckError(RuntimeError):
    """A pre-load check failed; nothing was written."""


class KeyConflictError(RuntimeError):
    """Batch keys already exist in the target table; nothing was written."""


class StoredTypeError(RuntimeError):
    """Values do not fit the stored column types; nothing was written."""


def _check_totals() -> list[Column]:
    h = F.col("humidity")
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("temp_c").isNull()).alias("null_temp"),
        F.count_if(h.isNull() | ~h.between(*HUMIDITY_RANGE)).alias("bad_humidity"),
    ]


def quality_report(readings: DataFrame) -> DataFrame:
    """Exactly three rows (check, failures, passed, rows) from one aggregation."""
    totals = readings.agg(*_check_totals())
    return totals.selectExpr(
        "stack(3, 'not_empty', CAST(IF(n = 0, 1, 0) AS BIGINT), "
        "'temp_not_null', null_temp, 'humidity_range', bad_humidity) AS (check, failures)",
        "n AS rows",
    ).select("check", "failures", (F.col("failures") == 0).alias("passed"), "rows")


def checks_by_run(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id``, its number of clean ``readings`` and the failures of each check, for every
    run in ``runs(run_id)``, also those without readings."""
    totals = readings.groupBy(F.col("run_id").alias("_run")).agg(*_check_totals())
    n, nothing = F.coalesce("n", F.lit(0)), F.lit(0).cast("long")
    joined = runs.select("run_id").distinct().join(totals, F.col("run_id").eqNullSafe(F.col("_run")), "left")
    return joined.select(
        "run_id",
        n.alias("readings"),
        F.when(n == 0, 1).otherwise(0).cast("long").alias("not_empty"),
        F.coalesce("null_temp", nothing).alias("temp_not_null"),
        F.coalesce("bad_humidity", nothing).alias("humidity_range"),
    )


def failed_checks(readings: DataFrame) -> list[str]:
    """Names of failing checks (one small action returning at most three rows)."""
    return [r["check"] for r in quality_report(readings).filter(~F.col("passed")).collect()]


def require_checks(readings: DataFrame) -> None:
    failed = failed_checks(readings)
    if failed:
        raise QualityCheckError(f"pre-load checks failed: {', '.join(failed)}")


def unfit_values(
    decimals: Sequence[str] = DECIMAL_COLUMNS, lengths: Sequence[tuple[str, int]] = VARCHAR_LIMITS
) -> Column:
    """A row's values that do not fit the stored types, as structs of ``column_name``
    and ``problem``: 'overflow', 'not_a_number' or 'too_long'. Nulls always fit."""
    checks = []
    for c in decimals:
        v = F.col(c)
        problem = F.when(F.isnan(v), F.lit("not_a_number")).when(
            F.abs(v) >= F.lit(DECIMAL_LIMIT), F.lit("overflow")
        )
        checks.append(F.struct(F.lit(c).alias("column_name"), problem.alias("problem")))
    for c, limit in lengths:
        problem = F.when(F.char_length(F.col(c)) > limit, F.lit("too_long"))
        checks.append(F.struct(F.lit(c).alias("column_name"), problem.alias("problem")))
    return F.filter(F.array(*checks), lambda x: x["problem"].isNotNull())


def conform_problems(readings: DataFrame, key: Sequence[str] = ("city", "extracted_at")) -> DataFrame:
    """One row per (reading, column) whose value does not fit the stored type."""
    return (
        readings.select(*key, F.explode(unfit_values()).alias("_p"))
        .select(*key, "_p.column_name", "_p.problem")
    )


def require_conforming(readings: DataFrame) -> None:
    bad = conform_problems(readings).limit(1).count()
    if bad:
        raise StoredTypeError("batch holds values that do not fit the stored column types")


def held_back_runs(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Each of ``runs`` with ``held_back``: the checks that its clean readings fail
    ('stored_types' for values that do not fit), or null if it may be loaded."""
    unfit = F.count_if(F.size(unfit_values()) > 0).alias("unfit")
    totals = readings.groupBy(F.col("run_id").alias("_run")).agg(*_check_totals(), unfit)
    failures = [F.col("n").isNull(), F.col("null_temp") > 0, F.col("bad_humidity") > 0, F.col("unfit") > 0]
    names = [F.when(failed, F.lit(name)) for name, failed in zip((*CHECKS, "stored_types"), failures)]
    joined = runs.join(totals, runs["run_id"].eqNullSafe(totals["_run"]), "left")
    return joined.select("run_id", F.nullif(F.concat_ws(", ", *names), F.lit("")).alias("held_back"))


def key_violations(batch: DataFrame, stored: DataFrame, key: Sequence[str] = ("city", "extracted_at")) -> DataFrame:
    """Keys repeated within the batch or already stored.

    ``batch`` holds complete rows with parsed times. ``versions`` counts
    distinct rows of a key ignoring run_id. Keys compare exactly; null times
    are equal (group-by and the null-safe join treat them as one value).
    """
    key = list(key)
    others = [c for c in batch.columns if c not in key and c != "run_id"]
    per_key = batch.groupBy(*key).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_distinct(F.struct(*others)).alias("versions"),
    )
    # Only stored rows whose key is in the batch are counted: a semi-join
    # first, so the stored table is never aggregated as a whole.
    batch_keys = per_key.select(*[F.col(k).alias(f"_b_{k}") for k in key])
    hit = None
    for k in key:
        c = stored[k].eqNullSafe(batch_keys[f"_b_{k}"])
        hit = c if hit is None else hit & c
    stored_keys = (
        stored.select(*key).join(batch_keys, hit, "left_semi").groupBy(*key).agg(F.count(F.lit(1)).alias("stored_rows"))
    )
    s = stored_keys.select(*[F.col(k).alias(f"_s_{k}") for k in key], "stored_rows")
    cond = None
    for k in key:
        c = per_key[k].eqNullSafe(s[f"_s_{k}"])
        cond = c if cond is None else cond & c
    joined = per_key.join(s, cond, "left").withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)))
    return joined.filter((F.col("batch_rows") > 1) | (F.col("stored_rows") > 0)).select(
        *key, "batch_rows", "stored_rows", "versions"
    )


def summary_key_conflicts(summary: DataFrame) -> DataFrame:
    """City names with summary rows for more than one country on one day.

    The country list of one (city, day) is bounded by how many countries share
    the name, so collecting it per group is safe.
    """
    ordered = F.sort_array(F.collect_list(F.struct(F.col("country").isNull().alias("_null"), "country")))
    return (
        summary.groupBy("city", "ingested_date")
        .agg(F.count(F.lit(1)).alias("n_countries"), ordered.alias("_c"))
        .filter(F.col("n_countries") > 1)
        .select("city", "ingested_date", "n_countries", F.transform("_c", lambda x: x["country"]).alias("countries"))
    )


def missing_fields(flat: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows lacking a required flat column, with the list of what is missing."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FLAT])
    listed = F.filter(names, lambda x: x.isNotNull())
    return (
        flat.select("run_id", id_col, "extracted_at", listed.alias("missing_fields"))
        .filter(F.size("missing_fields") > 0)
    )


def reconcile_summaries(fresh: DataFrame, stored: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Every disagreement between a freshly computed summary and a stored one.

    Rows are matched on (city, country, ingested_date) with nulls equal:
    'missing' is a fresh group with no stored row, 'orphan' a stored row with
    no fresh group, 'differs' a match where any measure differs (null versus a
    value differs). Both sides are summaries, so the full outer join moves one
    row per group, not readings.
    """
    key = ["city", "country", "ingested_date"]
    f = fresh.select(*[F.col(k).alias(f"_f_{k}") for k in key], *[F.col(m).alias(f"_f_{m}") for m in measures]).withColumn(
        "_fresh", F.lit(True)
    )
    s = stored.select("id", *key, *[F.col(m).alias(f"_s_{m}") for m in measures])
    cond = None
    for k in key:
        c = f[f"_f_{k}"].eqNullSafe(s[k])
        cond = c if cond is None else cond & c
    joined = f.join(s, cond, "full_outer")
    differs = None
    for m in measures:
        c = ~F.col(f"_f_{m}").eqNullSafe(F.col(f"_s_{m}"))
        differs = c if differs is None else differs | c
    status = (
        F.when(F.col("id").isNull(), F.lit("missing"))
        .when(F.col("_fresh").isNull(), F.lit("orphan"))
        .when(differs, F.lit("differs"))
    )
    out = joined.select(
        *[F.when(F.col("_fresh").isNull(), F.col(k)).otherwise(F.col(f"_f_{k}")).alias(k) for k in key],
        status.alias("status"),
        F.col("id").alias("stored_id"),
    )
    return out.filter(F.col("status").isNotNull())


class MissingFieldsError(RuntimeError):
    """Replies lack required fields; nothing was written."""


def enforce_required_fields(flat: DataFrame, mode: str = "keep", quarantine: str | None = None) -> DataFrame:
    """Apply a policy to flat rows lacking required fields.

    ``keep`` passes every row on (missing values stay null and cleaning drops
    what it must); ``quarantine`` writes the incomplete rows, with the list of
    missing fields, to ``quarantine`` and returns the rest; ``raise`` stops
    with an error when any row is incomplete.
    """
    if mode == "keep":
        return flat
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FLAT])
    tagged = flat.withColumn("missing_fields", F.filter(names, lambda x: x.isNotNull()))
    incomplete = F.size("missing_fields") > 0
    if mode == "raise":
        if tagged.filter(incomplete).limit(1).count():
            raise MissingFieldsError("replies lack required fields; see missing_fields for details")
        return flat
    if mode == "quarantine":
        if not quarantine:
            raise ValueError("quarantine mode needs a quarantine path")
        tagged.filter(incomplete).write.mode("append").parquet(quarantine)
        return tagged.filter(~incomplete).drop("missing_fields")
    raise ValueError(f"mode must be 'keep', 'quarantine' or 'raise', not {mode!r}")
