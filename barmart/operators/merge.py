"""Keyed "last write wins" merges on plain Parquet tables.

A merge is expressed as one aggregation: existing rows and incoming rows are
unioned, every row carries a comparable *pick* struct, and ``max`` of that
struct per key selects the survivor.  The struct starts with a priority
(incoming beats existing), then the caller's ordering columns, then the
values themselves, so equal orderings fall back to the greatest value tuple
with NULL lowest.  Spark runs this as a partial aggregate on the map side,
so repeated copies of a hot key collapse before the shuffle, followed by a
single shuffle on the key.  The survivor carries every value, NULLs
included: values are replaced, never merged with ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "_pick"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_last(df: DataFrame, key: Sequence[str], order: Sequence, values: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, then the greatest ``values`` tuple.

    ``order`` entries are column names or expressions; NULL sorts lowest.
    Returns ``key`` followed by ``values``.
    """
    pick = F.struct(
        *[_as_col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(v) for v in values]).alias("_v"),
    )
    # Keys end with their most selective column, a date.  Sorting compares that first, so few ties need the others.
    agg = df.select(*key, pick.alias(_PICK)).groupBy(*reversed(key)).agg(F.max(_PICK).alias(_PICK))
    return agg.select(*key, *[F.col(f"{_PICK}._v.{v}").alias(v) for v in values])


def keyed_upsert(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    order: Sequence = (),
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` on ``key``.

    Every key present in ``updates`` takes the values of its last update,
    where "last" is the greatest ``order`` tuple (then the greatest value
    tuple).  Keys only in ``existing`` keep their row unchanged.  Repeated
    updates of one key are resolved in the same aggregation, so ``updates``
    need not be deduplicated first.  ``order`` columns must exist in
    ``updates``; existing rows rank below every update.
    """
    order = [_as_col(o) for o in order]
    names = [f"_ord{i}" for i in range(len(order))]
    up = updates.select(*key, *values, F.lit(1).alias("_prio"), *[o.alias(n) for o, n in zip(order, names)])
    typed = up.schema
    ex = existing.select(
        *key, *values, F.lit(0).alias("_prio"),
        *[F.lit(None).cast(typed[n].dataType).alias(n) for n in names],
    )
    both = ex.unionByName(up)
    return pick_last(both, key, ["_prio", *names], values)


def replace_rows(existing: DataFrame, updates: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``keyed_upsert`` for tables that both hold each key once, none of them NULL.

    There is nothing to pick then: the existing rows without an update are
    kept and the updates added, so updates are shuffled as bare keys and no
    row is aggregated.
    """
    cols = [*key, *values]
    kept = existing.select(*cols).join(updates.select(*key), [*reversed(key)], "left_anti")
    return kept.unionByName(updates.select(*cols))
