"""Where jobs put the tables they write when the caller names no warehouse root."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's ``spark.checkpoint.dir``.

    Only a local-mode session without that setting falls back to a fresh
    local temporary folder, which is also installed as its checkpoint dir.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="barmart-")
    sc.setCheckpointDir(base)
    return base


def scratch_root(spark: SparkSession, prefix: str = "warehouse") -> str:
    """A new, empty warehouse root under the shared work folder."""
    return f"{shared_dir(spark)}/barmart-{prefix}-{uuid.uuid4().hex}"
