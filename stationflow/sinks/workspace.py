"""Where jobs keep tables, archives and stream checkpoints when no location is given.

The root is the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
read from the session, so every executor sees the same files. Only a local
session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="stationflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root (nothing is ever reused or removed)."""
    return f"{shared_root(spark)}/stationflow/{name}-{uuid.uuid4().hex[:12]}"
