"""Jobs over replies: the nested observations, the request log and the raw
JSON-array archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import parse_iso_ntz
from stationflow.operators import fetchlog, quality, timeline
from stationflow.operators import observations as obs
from stationflow.plans import sqlparts as q
from stationflow.sinks.workspace import fresh_folder
from stationflow.sources import replies
from stationflow.sources.tables import read_table


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log")


# -- nested observations -------------------------------------------------------

def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested replies projected into run_id and the twelve flat columns."""
    return replies.flatten_observations(_observations(spark, data_dir))


FLATTEN_PAYLOADS_SQL = """
SELECT run_id, name AS city, sys.country AS country, main.temp AS temp_c, main.feels_like AS feels_like,
       main.humidity AS humidity, main.pressure AS pressure, wind.speed AS wind_speed, wind.deg AS wind_deg,
       weather[1].main AS weather_main, weather[1].description AS weather_desc, visibility,
       _extracted_at AS extracted_at
FROM observations
"""


def primary_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reply's first listed condition and the number listed."""
    return obs.primary_condition(_observations(spark, data_dir))


PRIMARY_CONDITION_SQL = """
SELECT id, _extracted_at AS extracted_at, CAST(len(weather) AS INT) AS n_conditions,
       weather[1].main AS weather_main, weather[1].description AS weather_desc
FROM observations
"""


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies lacking required flat fields, listing which are missing."""
    flat = replies.flatten_observations(_observations(spark, data_dir), keep=("run_id", "id"))
    return quality.missing_fields(flat)


MISSING_FIELDS_SQL = """
WITH f AS (
    SELECT run_id, id, name AS city, sys.country AS country, main.temp AS temp_c,
           main.feels_like AS feels_like, main.humidity AS humidity, main.pressure AS pressure,
           wind.speed AS wind_speed, weather[1].main AS weather_main,
           weather[1].description AS weather_desc, _extracted_at AS extracted_at
    FROM observations
), m AS (
    SELECT run_id, id, extracted_at, list_filter([
        CASE WHEN city IS NULL THEN 'city' END, CASE WHEN country IS NULL THEN 'country' END,
        CASE WHEN temp_c IS NULL THEN 'temp_c' END, CASE WHEN feels_like IS NULL THEN 'feels_like' END,
        CASE WHEN humidity IS NULL THEN 'humidity' END, CASE WHEN pressure IS NULL THEN 'pressure' END,
        CASE WHEN wind_speed IS NULL THEN 'wind_speed' END, CASE WHEN weather_main IS NULL THEN 'weather_main' END,
        CASE WHEN weather_desc IS NULL THEN 'weather_desc' END, CASE WHEN extracted_at IS NULL THEN 'extracted_at' END
    ], lambda x: x IS NOT NULL) AS missing_fields
    FROM f
)
SELECT * FROM m WHERE len(missing_fields) > 0
"""


def repeated_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies archived more than once, and whether the copies agree."""
    return obs.repeated_replies(_observations(spark, data_dir))


REPEATED_REPLIES_SQL = """
SELECT id, _extracted_at AS extracted_at, count(*) AS copies,
       count(DISTINCT (coord, weather, base, main, visibility, wind, clouds, dt, sys, timezone, name, cod)) = 1
           AS identical,
       count(DISTINCT run_id) AS runs
FROM observations GROUP BY id, _extracted_at HAVING count(*) > 1
"""


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station with its most recently reported attributes."""
    return obs.station_dimension(_observations(spark, data_dir))


STATION_DIMENSION_SQL = f"""
WITH s AS (
    SELECT id, name, sys.country AS country, coord.lat AS lat, coord.lon AS lon, timezone AS utc_offset_s,
           {q.parse_time('_extracted_at')} AS last_seen
    FROM observations WHERE id IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_seen DESC NULLS LAST, name DESC NULLS LAST,
        country DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, utc_offset_s DESC NULLS LAST) AS rn
    FROM s
)
SELECT id, name, country, lat, lon, utc_offset_s, last_seen FROM r WHERE rn = 1
"""


def stale_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that returned the same observation time as the station's previous poll."""
    return timeline.stale_observations(_observations(spark, data_dir))


STALE_OBSERVATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM observations),
p AS (
    SELECT id, {q.parse_time('_extracted_at')} AS extracted_at, dt FROM d
), s AS (
    SELECT id, extracted_at, dt,
           lag(dt) OVER (PARTITION BY id ORDER BY extracted_at) AS prev_dt,
           lag(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS previous_extracted_at
    FROM p WHERE id IS NOT NULL AND extracted_at IS NOT NULL
)
SELECT id, extracted_at, dt, previous_extracted_at FROM s WHERE dt = prev_dt
"""


def station_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods over a day in which a station (by service id) returned no reply.

    City names repeat across stations, so gaps are tracked per station id;
    replies without an id or a parsable fetch time are left out.
    """
    o = _observations(spark, data_dir)
    polls = o.select("id", parse_iso_ntz(F.col("_extracted_at")).alias("extracted_at")).filter(F.col("id").isNotNull())
    return timeline.poll_gaps(polls, entity=("id",))


STATION_POLL_GAPS_SQL = f"""
WITH p AS (
    SELECT id, {q.parse_time('_extracted_at')} AS t FROM observations WHERE id IS NOT NULL
), s AS (
    SELECT id, lag(t) OVER (PARTITION BY id ORDER BY t) AS gap_start, t AS gap_end FROM p WHERE t IS NOT NULL
)
SELECT id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 3600000000.0 AS gap_hours
FROM s WHERE gap_end - gap_start > INTERVAL 24 HOURS
"""


# -- request log ---------------------------------------------------------------

def parse_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful reply bodies parsed into flat observations; corrupt ones are
    quarantined in a fresh folder under the shared checkpoint folder."""
    quarantine = f"{fresh_folder(spark, 'parse-quarantine')}/replies"
    return replies.parse_with_quarantine(_fetch_log(spark, data_dir), quarantine)


def corrupt_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful requests whose body cannot be read into the reply schema, with the reason."""
    return fetchlog.corrupt_replies(_fetch_log(spark, data_dir))


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests per run with status and error class."""
    return fetchlog.fetch_failures(_fetch_log(spark, data_dir))


FETCH_FAILURES_SQL = """
SELECT run_id, request_key, status, error, extracted_at
FROM (SELECT DISTINCT * FROM fetch_log)
WHERE error IS NOT NULL OR status IS NULL OR status <> 200
"""


def fetch_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: requests, successes, failures, distinct keys and timeouts."""
    return fetchlog.fetch_run_metrics(_fetch_log(spark, data_dir))


FETCH_RUN_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM fetch_log),
m AS (
    SELECT run_id, count(*) AS requests,
           count(*) FILTER (WHERE status = 200 AND error IS NULL AND body IS NOT NULL) AS succeeded,
           count(DISTINCT request_key) AS keys, count(*) FILTER (WHERE status IS NULL) AS timeouts
    FROM d GROUP BY run_id
)
SELECT run_id, requests, succeeded, requests - succeeded AS failed, keys, timeouts, succeeded = 0 AS all_failed
FROM m
"""


def empty_extraction_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose extraction returned no successful reply (they would stop)."""
    return fetchlog.runs_without_success(_fetch_log(spark, data_dir))


EMPTY_EXTRACTION_GUARD_SQL = """
SELECT run_id, count(*) AS requests FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY run_id
HAVING count(*) FILTER (WHERE status = 200 AND error IS NULL AND body IS NOT NULL) = 0
"""


def error_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests per day and error class, with distinct keys."""
    return fetchlog.error_class_trend(_fetch_log(spark, data_dir))


ERROR_CLASS_TREND_SQL = f"""
SELECT CAST({q.parse_time('extracted_at')} AS DATE) AS day, error, count(*) AS failures,
       count(DISTINCT request_key) AS keys
FROM (SELECT DISTINCT * FROM fetch_log)
WHERE error IS NOT NULL OR status IS NULL OR status <> 200
GROUP BY ALL
"""


def schema_drift_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply fields the declared schema does not know, with counts and first run."""
    return fetchlog.schema_drift_fields(_fetch_log(spark, data_dir))


def request_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stations each configured request key resolved to."""
    return fetchlog.request_key_resolution(_fetch_log(spark, data_dir))


def unresolved_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled request keys that never received a usable reply."""
    return fetchlog.unresolved_request_keys(read_table(spark, data_dir, "stations"), _fetch_log(spark, data_dir))


def silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since each enabled station's last usable reply, up to the end of the log."""
    return fetchlog.silent_stations(read_table(spark, data_dir, "stations"), _fetch_log(spark, data_dir))


# -- raw JSON-array archive files ---------------------------------------------

def archive_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archived file: readable or not, records, corrupt and usable records."""
    return replies.archive_file_stats(read_table(spark, data_dir, "archive_files"))


def replay_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived JSON-array files read into flat observations, bad records isolated
    and quarantined in a fresh folder under the shared checkpoint folder."""
    quarantine = f"{fresh_folder(spark, 'replay-quarantine')}/files"
    return replies.replay_with_quarantine(read_table(spark, data_dir, "archive_files"), quarantine)
