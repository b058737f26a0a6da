"""Dense, ordered surrogate ids computed without a single-partition window.

``row_number()`` over a window with no ``partitionBy`` moves every row into
one task.  Instead the rows are range-partitioned and sorted by the order
columns (a distributed sort); ``monotonically_increasing_id`` then encodes
(partition, position) in sorted order.  Per-partition row counts, one row
per partition and therefore bounded by the partition count, give each
partition's offset, which is broadcast back.  The sorted rows are
checkpointed first (to the session's checkpoint directory) so that both
branches read the very same partitions, also after a lost executor; the
result does not depend on the input's partitioning because the order
columns are a total order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def materialize(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint directory when the session names one.

    Cuts the lineage so that a DataFrame used several times is computed once
    and every use sees the same rows.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame, order: Sequence[str], name: str, start) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order``.

    ``order`` must identify rows uniquely (ids would otherwise depend on how
    ties are broken).  ``start`` is a Python int or a one-row Column
    expression that can be evaluated per row (e.g. a literal).
    """
    start_col: Column = start if isinstance(start, Column) else F.lit(start)
    ordered = materialize(df.orderBy(*order)).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _LOW_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    numbered = ordered.join(F.broadcast(offsets), "_part", "inner")
    out = numbered.withColumn(name, (start_col + F.col("_off") + F.col("_pos")).cast("long"))
    return out.drop("_mid", "_part", "_pos", "_off")
