import numpy as np
import pytest

from barmart.llm.eigenpairs import Inertia, largest
from barmart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n int"


def made_up(n=700, d=20, seed=2):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, d)) * np.linspace(0.05, 0.4, d) + rng.normal(size=d)).astype(np.float32)


def table(spark, vectors, parts=5):
    return spark.createDataFrame([(i, v, 0, 1) for i, v in enumerate(vectors)], SCHEMA).repartition(parts)


def test_matches_a_dense_decomposition(spark):
    v = made_up()
    odd = [None, [], [None] * 20, [float("nan")] + [0.0] * 19, [float("inf")] * 20]  # made up to be left out
    got = whiten(table(spark, [x.tolist() for x in v] + odd)).toPandas()
    x = [[int(np.floor(1024 * float(c))) + 100_000 for c in row] for row in v]
    sums, n = [sum(c) for c in zip(*x)], len(x)
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    centred = np.array(x, dtype=float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    for k, part in got.sort_values("vec_id").groupby("component"):
        want = centred @ vectors[:, k - 1] / np.sqrt(values[k - 1])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-8
        assert part.explained.iloc[0] == pytest.approx(values[k - 1] / values.sum(), rel=1e-10)
    for i, deviation in got[got.component == 1].set_index("vec_id").deviation.items():
        assert deviation == sum((n * a - s) ** 2 for a, s in zip(x[i], sums))


def test_few_equal_or_no_vectors(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 6 + [None])).count() == 0
    line = whiten(table(spark, [[0.5, 1.0, 2.0], [0.75, 1.0, 2.0], [0.5, 1.0, 2.0]])).collect()
    assert {r.component for r in line} == {1} and sorted(round(r.whitened**2, 6) for r in line) == [0.5, 0.5, 2.0]
    with pytest.raises(Exception, match="differ in length"):
        whiten(table(spark, [[1.0], [1.0, 2.0]], 1))


def test_close_repeated_and_distant_eigenvalues():
    rng = np.random.default_rng(4)
    turn, _ = np.linalg.qr(rng.normal(size=(40, 40)))
    for spectrum in ([9e6] + [1 + i / 1e4 for i in range(39)], [3.0] * 12 + [1.0] * 28, [5.0, 4.0] + [0.0] * 38, [1 + 1e-9 * i for i in range(40)]):
        matrix = turn * np.array(spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = largest(matrix, 8)
        want = sorted(spectrum, reverse=True)[: 2 if 0.0 in spectrum else 8]
        assert np.allclose(values, want, rtol=1e-9, atol=1e-13 * max(spectrum))
        assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-7)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(spectrum))


def test_inertia_counts_eigenvalues():
    a = np.random.default_rng(5).normal(size=(30, 30))
    a = a + a.T
    values = np.linalg.eigvalsh(a)
    assert all(Inertia(a).above(s) == (values > s).sum() for s in np.linspace(-16, 16, 101))
