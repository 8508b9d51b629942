"""Run one job from the command line and write its result.

    python -m stationflow readings.daily_summary /data/weather /out/daily_summary

JOB names a function in ``stationflow.plans`` as ``module.function``; it is
called with the session and the tables folder, and its result is written as
Parquet to OUTPUT (which must not exist yet). Submit it with
``spark-submit -m`` or run it where a session can be created.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module or not name:
        raise SystemExit(f"job must be module.function, got {job!r}")
    func = getattr(importlib.import_module(f"stationflow.plans.{module}"), name, None)
    if not callable(func):
        raise SystemExit(f"no job {job!r} in stationflow.plans")
    return func


def run(spark: SparkSession, job: str, tables: str, output: str, fmt: str = "parquet") -> DataFrame:
    result = resolve(job)(spark, tables)
    result.write.format(fmt).mode("errorifexists").save(output)
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stationflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under stationflow.plans, e.g. readings.daily_summary")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"stationflow {args.job}").getOrCreate()
    run(spark, args.job, args.tables, args.output, args.format)


if __name__ == "__main__":
    main()
