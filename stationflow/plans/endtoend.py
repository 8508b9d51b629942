"""From request results to typed readings and summaries, in place, with one command.

    python -m stationflow.plans.endtoend load REPLIES HOME
    python -m stationflow.plans.endtoend fetch KEYS HOME --url URL

``load`` takes a request log (Parquet) with any number of runs. ``fetch`` asks
the service once for every key of a station table and takes the answers as one
run; the service's key comes from the environment variable WEATHER_API_KEY.

All that a caller keeps lies under HOME: ``archive`` and its ``mirror``,
``staged`` flat rows, ``quarantine`` with corrupt replies, ``runs`` (each run
taken in, and why it was held back), and the tables ``readings`` and ``summary``.
Every step leaves out what is already complete, and ``runs`` is written last, so
a stopped command can simply be run again.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stationflow.operators import cleaning
from stationflow.operators.fetchlog import require_success
from stationflow.operators.quality import held_back_runs
from stationflow.operators.summaries import daily_summary
from stationflow.sinks import archive, typed
from stationflow.sinks.ids import reading_id, summary_id
from stationflow.sinks.tables import computed_once, day_filter, table_exists, touched_days
from stationflow.sinks.workspace import fresh_folder, shared_root
from stationflow.sources.fetch import HttpTransport, fetch_by_key, run_stamp
from stationflow.sources.replies import flat_outcomes
from stationflow.sources.tables import read_table

RUNS = StructType([StructField("run_id", StringType(), True), StructField("held_back", StringType(), True)])


def runs_taken_in(spark: SparkSession, home: str) -> DataFrame:
    """Every run taken in so far; ``held_back`` says why nothing of it was loaded."""
    if not table_exists(spark, f"{home}/runs", RUNS):
        return spark.createDataFrame([], RUNS)
    return spark.read.schema(RUNS).parquet(f"{home}/runs")


def take_in(replies: DataFrame, home: str) -> DataFrame:
    """Take the runs of a request log into the tables under ``home``; returns the summary table.

    The result is that of loading one run after the other in ascending order: a
    key keeps the reading of the first run that holds it and passes its checks.
    Runs taken in before are left out.
    """
    spark = replies.sparkSession
    shared_root(spark)
    archive.archive_missing_runs(spark, replies, f"{home}/archive")
    archived = archive.read_archive(spark, f"{home}/archive")
    archive.archive_missing_runs(spark, archived, f"{home}/mirror")

    # The session's catalog knows the tables by names of this call; their data stays under home.
    names = {t: f"{t}_{uuid.uuid4().hex}" for t in ("readings", "summary")}
    typed.READINGS.create(spark, names["readings"], f"{home}/readings")
    typed.SUMMARY.create(spark, names["summary"], f"{home}/summary")
    new = archive.without_runs(archived, runs_taken_in(spark, home))
    if new.isEmpty():
        return spark.table(names["summary"])

    # reading the archive and parsing its bodies is most of the work, so three writers share it
    with computed_once(flat_outcomes(new)) as parsed:
        corrupt = parsed.filter(F.col("reason").isNotNull()).select("run_id", "request_key", "extracted_at", "reason")
        archive.write_missing_runs(corrupt, f"{home}/quarantine")
        flat = parsed.filter(F.col("reason").isNull()).drop("request_key", "reason")
        archive.stage_runs(spark, flat, f"{home}/staged")
        cleaned = cleaning.clean_each_run(flat).checkpoint()
    runs = held_back_runs(cleaned, new.select("run_id").distinct()).checkpoint()
    passed = archive.without_runs(cleaned, runs.filter(F.col("held_back").isNotNull()))
    readings = cleaning.keep_one_per_key(passed).withColumn("id", reading_id())
    days = touched_days(readings)
    typed.READINGS.append_new(readings, names["readings"], days)
    table = spark.table(names["readings"]).filter(day_filter(days))
    doubles = table.withColumns({c: F.col(c).cast("double") for c in typed.READINGS.decimals})
    typed.SUMMARY.replace_days(daily_summary(doubles).withColumn("id", summary_id()), names["summary"], f"{home}/summary")
    runs.coalesce(1).write.mode("append").parquet(f"{home}/runs")  # one row per run
    return spark.table(names["summary"])


def fetch_run(spark: SparkSession, keys: DataFrame, transport, home: str, run_id: str) -> DataFrame:
    """Ask the service once for every key and take the answers in as the run ``run_id``.

    A run that is archived already is not fetched again. Nothing is written
    when no request succeeds.
    """
    shared_root(spark)
    if archive.existing_runs(spark, f"{home}/archive", [run_id]):
        return take_in(archive.read_archive(spark, f"{home}/archive"), home)
    fetched = fetch_by_key(keys, transport, run_id).checkpoint()
    require_success(fetched)
    return take_in(fetched, home)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take every run of the request log into new tables; returns the summary table."""
    return take_in(read_table(spark, data_dir, "fetch_log"), fresh_folder(spark, "home"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["load", "fetch"])
    parser.add_argument("source", help="request log (load) or station table with request_key and enabled (fetch), as Parquet")
    parser.add_argument("home", help="folder that holds the archive and the tables")
    parser.add_argument("--url", help="address of the service's current-conditions endpoint")
    args = parser.parse_args(argv)
    if args.command == "fetch" and not args.url:
        parser.error("fetch needs --url")
    spark = SparkSession.builder.appName(f"stationflow {args.command}").getOrCreate()
    source = spark.read.parquet(args.source)
    if args.command == "load":
        take_in(source, args.home)
    else:
        transport = HttpTransport(args.url, os.environ["WEATHER_API_KEY"])
        fetch_run(spark, source.filter("enabled"), transport, args.home, run_stamp(dt.datetime.now(dt.timezone.utc)))
    runs_taken_in(spark, args.home).filter(F.col("held_back").isNotNull()).show(truncate=False)


if __name__ == "__main__":
    main()
