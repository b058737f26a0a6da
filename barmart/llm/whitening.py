"""Whitened principal components of an embedding table.

One pass over the vectors gives their exact sums and their covariance, which
``eigenpairs`` splits into components on the driver: its size depends on the
number of dimensions only.  A second pass measures how white the result is,
and the last one projects every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm.eigenpairs import largest

_ENTRIES = 1 << 20
_MOMENTS = "n long, total array<double>, about array<double>"


def _vectors(batches) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and scaled entries of the usable vectors, in bounded groups."""
    for batch in batches:
        step = max(1, _ENTRIES * max(1, batch.num_rows) // max(1, len(batch.column(1).flatten())))
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            lists = part.column(1)
            size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            entries = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null entry becomes NaN
            row = np.repeat(np.arange(len(size)), size)
            usable = (size > 0) & (np.bincount(row, ~np.isfinite(entries), len(size)) == 0)
            if not usable.any():
                continue
            if len(np.unique(size[usable])) > 1:
                raise ValueError("the vectors differ in length")
            yield part.column(0).filter(pa.array(usable)), np.floor(1024 * entries[usable[row]].reshape(usable.sum(), -1)) + 100_000


def _join(a: tuple | None, b: tuple) -> tuple:
    """Moments of two groups together: count, sums, and products about the mean."""
    if a is None:
        return b
    if len(a[1]) != len(b[1]):
        raise ValueError("the vectors differ in length")
    apart = a[1] / a[0] - b[1] / b[0]
    return a[0] + b[0], a[1] + b[1], a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / (a[0] + b[0]))


def _one(moments: tuple | None) -> Iterator[pa.RecordBatch]:
    if moments is not None:
        n, total, about = moments
        yield pa.record_batch({"n": pa.array([n]), "total": pa.array([total.tolist()]), "about": pa.array([about.ravel().tolist()])})


def _merge(batches) -> Iterator[pa.RecordBatch]:
    found = None
    for batch in batches:
        for row in range(batch.num_rows):
            n, total, about = (batch.column(i)[row].as_py() for i in range(3))
            found = _join(found, (n, np.array(total), np.array(about).reshape(len(total), -1)))
    yield from _one(found)


def _moments(vectors: DataFrame, project=None) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Count, sums and covariance of all usable vectors, or of what ``project`` makes of them.

    Each task centres its groups before it multiplies them and returns one row;
    the rows are merged in two steps, so none gathers them all.
    """

    def run(batches):
        found = None
        for _, x in _vectors(batches):
            x = x if project is None else project(x)
            centred = x - x.mean(axis=0)
            found = _join(found, (len(x), x.sum(axis=0), centred.T @ centred))
        yield from _one(found)

    parts = vectors.mapInArrow(run, _MOMENTS).repartition(32).mapInArrow(_merge, _MOMENTS)
    row = parts.coalesce(1).mapInArrow(_merge, _MOMENTS).first()
    if row is None:
        return None
    return row.n, np.array(row.total), np.array(row.about).reshape(len(row.total), -1) / row.n


def _squares(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """The exact sum of ``(n * x - total) ** 2`` of each row; null beyond the range of a long."""
    apart = n * x.astype(np.int64) - total.astype(np.int64)
    if int(np.abs(apart).max()) ** 2 * x.shape[1] < 1 << 63:
        return pa.array((apart * apart).sum(axis=1))
    sums = (apart.astype(object) ** 2).sum(axis=1)
    return pa.array([int(s) if s < 1 << 63 else None for s in sums], pa.int64())


def whiten(embeddings: DataFrame, components: int = 8, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every usable vector on the strongest principal components, each scaled to variance 1.

    Entries are taken in steps of 1/1024.  Vectors that are null, empty or
    hold a null or non-finite entry are left out; vectors of different lengths
    are an error.  Components without variance are left out, so equal vectors,
    a single one or an empty table give no rows.  Repeated rows and null ids
    stay.  One row per vector and component:

    * ``n``: the vectors used; ``deviation``: the vector's squared distance from the mean, times n squared, exact
    * ``whitened``: its coordinate; ``explained``: the component's share of the total variance
    * ``identity_error``: the largest difference between the covariance of all coordinates and the identity
    """
    vectors = embeddings.select(F.col(id_column).alias("vec_id"), F.col(vector).alias("embedding"))
    schema = (
        f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    found = _moments(vectors)
    values, axes = largest(found[2], components) if found else (np.empty(0), None)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    n, total, covariance = found
    mean, axes, explained = total / n, axes / np.sqrt(values), values / np.trace(covariance)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ axes

    error = float(np.abs(_moments(vectors, project)[2] - np.eye(len(values))).max())

    def run(batches):
        for ids, x in _vectors(batches):
            each = pa.array(np.repeat(np.arange(len(x)), len(values)))
            yield pa.record_batch({
                "vec_id": ids.take(each),
                "component": pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), n)),
                "deviation": _squares(x, n, total).take(each),
                "whitened": pa.array(project(x).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            })

    return vectors.mapInArrow(run, schema)
