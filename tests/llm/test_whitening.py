"""Whitening against the eigenvectors of numpy's own solver."""

import numpy as np
import pytest

from roadpulse.llm.whitening import identity_errors, leading_components, learn_whitening, whiten


@pytest.mark.parametrize("size", [1, 2, 3, 8, 60])
def test_components_of_close_and_equal_eigenvalues(size):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    for values in (rng.exponential(size=size), np.full(size, 3.0), np.repeat([5, 5 + 1e-9, 1], size)[:size] * 1.0,
                   np.r_[np.zeros(size - 1), 7]):
        matrix = turn @ np.diag(values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, components = leading_components(matrix, 8)
        k = min(size, 8)
        assert np.allclose(found, np.sort(values)[::-1][:k], atol=1e-12 * values.max())
        assert np.allclose(components @ components.T, np.eye(k), atol=1e-12)
        assert np.allclose(components @ matrix, found[:, None] * components, atol=1e-11 * values.max())
    found, components = leading_components(np.zeros((size, size)), 2)
    assert np.allclose(found, 0) and np.allclose(components @ components.T, np.eye(len(found)))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    long, short = rng.normal(size=(300, 12)) * np.arange(1, 13) + 50, rng.normal(size=(40, 3))
    short[:, 2] = short[:, 0]  # one component has no variance
    rows = [(i, v.tolist(), 7) for i, v in enumerate([*long, *short])]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None, 2.0], 1), (903, [float("nan")] * 12, 1), (904, [float("inf")] * 3, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, kind int").repartition(4)
    learned = learn_whitening(vectors, k=5)
    assert {length: (w.n, len(w.values)) for length, w in learned.items()} == {12: (300, 5), 3: (40, 2)}
    found = whiten(vectors, learned, keep=["vec_id"])
    got = {r.vec_id: r.whitened for r in found.collect()}
    assert sorted(got) == list(range(340))
    centred = long - long.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ components[:, :-6:-1] / np.sqrt(values[:-6:-1])
    have = np.array([got[i] for i in range(300)])
    assert np.allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(learned[12].explained, values[:-6:-1] / values.sum())
    assert max(identity_errors(found).values()) < 1e-10


def test_nothing_to_learn(spark):
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert learn_whitening(vectors) == {} and whiten(vectors, {}).collect() == []
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id bigint, embedding array<double>")
    learned = learn_whitening(same)
    assert len(learned[2].values) == 0 and [r.whitened for r in whiten(same, learned).collect()] == [[]] * 3
