"""Intermediate tables that an operator reads more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from barmart.plans.scratch import shared_dir


def stash(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared work folder and read it back.

    The written table survives lost executors and cuts the lineage.  It stays
    in the folder named by ``spark.checkpoint.dir``, as lazy results may read
    it until the session ends.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
