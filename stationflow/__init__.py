"""stationflow: weather-station observations on Apache Spark.

The package turns polled current-conditions replies into a clean readings
table and a per-location daily summary. Every stage is a lazy DataFrame
transformation or a Spark write, so the same code runs on a laptop and on a
cluster:

* ``sources``    declared schemas, reply parsing, archive scans, keyed fetch
* ``functions``  Column -> Column helpers (time parsing, rounding, measures)
* ``operators``  DataFrame -> DataFrame steps (cleaning, summaries, checks)
* ``sinks``      readings/summary tables, raw archive, mirror, JDBC export
* ``streaming``  Structured Streaming forms of the incremental jobs
* ``plans``      named jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
