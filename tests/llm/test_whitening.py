"""Whitened vectors against NumPy's own eigenvectors, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import whitening


def exact(x, components):
    """(whitened, shares of variance) of all rows of x, fitted to the distinct ones."""
    fit = np.unique(x, axis=0)
    mean = fit.mean(0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return (x - mean) @ vectors / np.sqrt(values), values


@pytest.mark.parametrize("spread", [np.linspace(1, 2, 40), np.geomspace(1, 1000, 40), np.append(np.full(39, 1.0), 300)])
def test_equals_numpy_with_close_wide_and_lone_variances(spark, spread):
    x = np.random.default_rng(1).normal(size=(900, 40)) * spread
    x = np.vstack((x, np.repeat(x[:1], 300, 0)))  # a vector that many rows share
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(3)
    found = sorted(whitening.whiten_embeddings(frame, ["vec_id"], components=5, offset=1000).collect())
    grid = np.floor(64 * x)
    whitened, values = exact(grid, 5)
    assert [r.row.vec_id for r in found] == list(range(1200)) and {r.n for r in found} == {900}
    ours = np.array([r.whitened for r in found])
    assert np.allclose(ours * np.sign((ours * whitened).sum(0)), whitened, atol=1e-8)
    assert np.allclose(found[0].explained, values / grid[:900].var(0).sum(), rtol=1e-9) and found[0].identity_error < 1e-9
    assert [r.deviation for r in found] == ((900 * grid - grid[:900].sum(0)).astype(int) ** 2).sum(1).tolist()


def test_unusable_equal_and_missing_vectors(spark):
    rows = [(1, [0.1, 0.2]), (2, None), (3, [0.1, None]), (4, [float("nan"), 0.0]), (5, [float("inf"), 0.0]), (6, []), (7, [1.0]), (8, [0.1, 0.2]), (9, [1e300, 0.0])]
    odd = spark.createDataFrame([(*r, "x") for r in rows], "deviation long, embedding array<double>, row string")  # columns named like results
    alike = whitening.whiten_embeddings(odd, odd.columns).collect()
    assert sorted((r.row.deviation, r.deviation, r.whitened, r.explained, r.n) for r in alike) == [(1, 0, [], [], 1), (8, 0, [], [], 1)]
    more = odd.union(spark.createDataFrame([(10, [0.5, 0.2], "x")], odd.schema))
    found = {r.row.deviation: r.whitened for r in whitening.whiten_embeddings(more, ["deviation"]).collect()}
    assert set(found) == {1, 8, 10} and all(len(v) == 1 and abs(abs(v[0]) - 1) < 1e-9 for v in found.values())
    assert whitening.whiten_embeddings(odd.where(F.col("deviation") == 2), ["row"]).count() == 0
    assert whitening.whiten_embeddings(odd.limit(0), ["row"]).count() == 0
