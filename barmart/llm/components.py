"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm.stash import stash


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id`` (smallest id reachable) for every id in the links ``a``, ``b``.

    Each round takes the smallest label among the neighbours and then the
    label of that label, so long chains shorten by half or more.
    """
    edges = stash(links.selectExpr("a", "b").union(links.selectExpr("b AS a", "a AS b")).distinct(), "links")
    labels = stash(edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("doc_id"), F.least("a", "m").alias("component_id")), "labels")
    while True:
        known = labels.withColumnsRenamed({"doc_id": "b", "component_id": "near"})
        near = edges.join(known, "b").groupBy(F.col("a").alias("doc_id")).agg(F.min("near").alias("near"))
        best = labels.join(near, "doc_id").select("doc_id", "component_id", F.least("component_id", "near").alias("near"))
        further = labels.withColumnsRenamed({"doc_id": "near", "component_id": "far"})
        moved = stash(best.join(further, "near").select("doc_id", F.least("near", "far").alias("new"), "component_id"), "labels")
        labels = moved.select("doc_id", F.col("new").alias("component_id"))
        if moved.where("new < component_id").isEmpty():
            return labels
