import math

import numpy as np
import pytest

from pitwall.llm.queries import whitened_vectors
from pitwall.llm.whitening import leading, whitened


def matrices():
    rng = np.random.default_rng(1)
    x, b = rng.standard_normal((40, 50)), rng.standard_normal((6, 6))
    yield from (x.T @ x, np.eye(9) * 3, np.zeros((4, 4)), np.array([[2.0]]), np.ones((30, 30)))
    yield from (np.kron(np.eye(4), b @ b.T), np.diag([1e10, 1, 1, 1e-3]), np.diag(np.arange(20.0)))


@pytest.mark.parametrize("a", list(matrices()), ids=len)
def test_components_equal_the_library(a):
    values, vectors = leading(a, 16)
    size = max(np.abs(a).max() * len(a), 1)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:16], atol=1e-14 * size)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(a @ vectors.T, vectors.T * values, atol=1e-13 * size)


def expected(x: np.ndarray, components: int):
    """Whitened coordinates and shares of the variance by the library's solver."""
    fit = np.unique(x, axis=0)
    mean = fit.mean(0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return (x - mean) @ vectors / np.sqrt(values), values / np.trace((fit - mean).T @ (fit - mean) / len(fit))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, data_root, folder):
    rows = [r for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in r.embedding] for r in rows])
    fit = np.unique(x, axis=0)
    deviation = {r.vec_id: sum((len(fit) * int(c) - int(s)) ** 2 for c, s in zip(v, fit.sum(0)))
                 for r, v in zip(rows, x)}
    wanted, shares = expected(x, 16)
    got = whitened_vectors(spark, f"{data_root}/{folder}").collect()
    assert len(got) == 16 * len(rows) and {r.n for r in got} == {len(fit)}
    assert all(r.deviation == deviation[r.vec_id] for r in got)
    assert max(r.identity_error for r in got) < 1e-9
    own = np.zeros_like(wanted)
    place = {r.vec_id: i for i, r in enumerate(rows)}
    for r in got:
        own[place[r.vec_id], r.component - 1] = r.whitened
        assert abs(r.explained / shares[r.component - 1] - 1) < 1e-9
    assert np.allclose(np.abs(own), np.abs(wanted), atol=1e-6)
    assert np.allclose(own * np.sign(own[:1]), wanted * np.sign(wanted[:1]), atol=1e-6)


def test_odd_vectors(spark):
    rng = np.random.default_rng(0)
    three, two = rng.standard_normal((30, 3)).tolist(), rng.standard_normal((20, 2)).tolist()
    none = [None, [], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1e300, 0.0]]
    rows = [(i, v, "x") for i, v in enumerate([*three, *two, *none, three[0], two[0]])] + [(None, three[1], None)]
    frame = spark.createDataFrame(rows, "id long, embedding array<double>, whitening string")
    got = whitened(frame).collect()
    assert got[0].asDict().keys() == {"id", "embedding", "whitening", "whitening_"}
    assert sorted(r.whitening_.n for r in got) == [20] * 21 + [30] * 32
    for r in got:
        assert len(r.whitening_.whitened) == len(r.embedding) and r.whitening_.identity_error < 1e-9
        assert [r.whitening_ == o.whitening_ for o in got if o.embedding == r.embedding][0]
    equal = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "id long, embedding array<double>")
    assert [(r.whitening.n, r.whitening.deviation, r.whitening.whitened) for r in whitened(equal).collect()] == [(1, 0, [])] * 3
    assert whitened(frame.limit(0)).count() == 0
