"""Session settings the jobs are designed for.

The library never changes a session it is handed; these are the settings to
start one with. Adaptive execution sizes shuffle partitions from the data
(so ``shuffle.partitions`` is only an upper bound), splits skewed join
partitions and turns joins against small, measured sides into broadcasts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(
    shuffle_partitions: int = 2000,
    advisory_partition_mb: int = 128,
    max_partition_mb: int = 128,
    checkpoint_dir: str | None = None,
) -> dict[str, str]:
    """Settings for large runs; ``shuffle_partitions`` is the ceiling AQE coalesces from."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": f"{max_partition_mb}m",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def build_session(app_name: str = "stationflow", **settings: str) -> SparkSession:
    """A session with the recommended settings, overridable by keyword
    (dots in setting names written as underscores are not supported; pass a
    dict with ``**{...}``)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**recommended_settings(), **settings}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
