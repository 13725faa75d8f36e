"""Whitening against plain linear algebra on made-up vectors."""

import numpy as np
import pytest

from arenalytics.llm import whitening

RNG = np.random.default_rng(3)


def random_covariance(values):
    turned = np.linalg.qr(RNG.standard_normal((len(values), len(values))))[0]
    return turned * values @ turned.T


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e-8, 40), np.ones(12), np.array([5.0, 5, 5, 1, 1, 0, 0]), np.array([2.0]), np.linspace(1, 2, 90), np.zeros(4),
    np.array([1.0, 1 - 1e-9, 1 - 2e-9, 0.5]), np.array([1e12, 3e3, 2.0])])
@pytest.mark.parametrize("wanted", [1, 16, 70])
def test_components_are_the_leading_eigenvectors(values, wanted):
    matrix = random_covariance(values)
    found, vectors = whitening.leading_components(matrix, wanted)
    want = np.linalg.eigvalsh(matrix)[::-1]
    size = min(wanted, (want > want[0] * 1e-12).sum() if want[0] > 0 else 0)
    assert len(found) == size
    assert np.allclose(found, want[:size], rtol=1e-9, atol=1e-13 * abs(want[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-8)
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-10 * abs(want[0])


def test_inertia_counts_eigenvalues():
    for matrix in (random_covariance(RNG.standard_normal(9)), np.array([[0.0, 1], [1, 0]]), np.zeros((3, 3)), np.diag([1.0, 0, -1])):
        for shift in (-0.5, 0.0, 0.3):
            assert whitening.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix - shift * np.eye(len(matrix))) > 1e-15).sum()


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", None) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, x string, deviation string").repartition(5)


def test_whitened_vectors_equal_those_of_plain_algebra(spark):
    plain = (RNG.standard_normal((300, 6)) @ RNG.standard_normal((6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e30] + [0.0] * 5, [1.0, 2.0], [0.0] * 6]
    vectors = plain + odd + plain[:3] * 40
    docs = table(spark, vectors)
    model = whitening.fit(docs, components=4)
    rows = {r.vec_id: r for r in whitening.whiten(docs, model).collect()}
    usable = [i for i, v in enumerate(vectors) if v in plain or v == [0.0] * 6]
    assert sorted(rows) == usable

    x = {i: np.floor(64 * np.array(vectors[i], np.float64)).astype(int) + 1_000_000 for i in usable}
    distinct = np.unique(list(x.values()), axis=0)
    n, sums = len(distinct), distinct.sum(0)
    away = distinct - sums / n
    values, directions = np.linalg.eigh(away.T @ away / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert model.grid.n == n and np.allclose(model.explained, values[:4] / values.sum())
    assert model.identity_error < 1e-9
    signs = np.sign((model.scaled * directions[:, :4]).sum(0))
    for i in usable:
        assert rows[i].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert np.allclose(rows[i].whitened, (x[i] - sums / n) @ directions[:, :4] / np.sqrt(values[:4]) * signs, atol=1e-7)


def test_large_deviations_are_exact_or_null():
    grid = whitening.Grid(2 ** 33, np.array([2 ** 33 * 1_000_000, 2 ** 33 * 1_000_000 + 7]))
    rows = np.array([[1_000_000, 1_000_000], [1_000_001, 1_000_000], [10 ** 15, 0]])
    assert grid.deviations(rows) == [49, None, None]


def test_empty_table_and_equal_vectors(spark):
    assert whitening.fit(table(spark, [None, [float("nan")]])) is None
    docs = table(spark, [[1.0, 2.0]] * 3)
    model = whitening.fit(docs)
    assert model.grid.n == 1 and [r.whitened for r in whitening.whiten(docs, model).collect()] == [[]] * 3


def test_embeddings_of_a_table(spark, odd_dir):
    found = whitening.whitened_embeddings(spark, odd_dir)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    vectors = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    assert found.count() == 16 * vectors.where(whitening.complete("embedding")).count()
    assert found.first().identity_error < 1e-4
