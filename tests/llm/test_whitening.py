"""Whitening against the eigenvectors of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from salesboard.llm import jobs
from salesboard.llm.whitening import fit_whitening, whiten


def _stored(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n long, component string").write.parquet(
        f"{folder}/embeddings.parquet")


def test_whitened_vectors_match_the_covariance(spark, scratch):
    pick = np.random.default_rng(3)
    vectors = (pick.normal(size=(400, 40)) @ np.diag(np.geomspace(3, 0.1, 40)) + 5).astype(np.float32)
    bad = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40), (904, [1.0])]
    rows = [(i % 399, v.tolist()) for i, v in enumerate(vectors)]
    _stored(spark, scratch, [(*row, 7, "x") for row in [*rows, *bad]])
    got = jobs.whitened_embeddings(spark, scratch).toPandas()

    steps = np.floor(64 * vectors.astype(float)) + 1_000_000
    centred = steps - steps.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(steps))
    values, directions = values[::-1], directions[:, ::-1]
    expected = np.abs(centred @ directions[:, :32] / np.sqrt(values[:32]))
    exact = ((len(steps) * steps.astype(int).astype(object) - steps.astype(int).sum(axis=0)) ** 2).sum(axis=1)

    assert len(got) == 400 * 32 and set(got["n"]) == {400}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    np.testing.assert_allclose(got.groupby("component")["explained"].first(), values[:32] / values.sum(), rtol=1e-9)
    for i in (1, 17, 398):
        own = got[got["vec_id"] == i].sort_values("component")
        np.testing.assert_allclose(np.abs(own["whitened"]), expected[i], atol=1e-8)
        assert set(own["deviation"]) == {exact[i]}


@pytest.mark.parametrize("rows, components", [([], 0), ([[5, 5]] * 3, 0), ([[1, 2, 3], [2, 4, 1], [3, 6, 9], [9, 9]], 2)])
def test_dimensions_without_variance_give_no_components(spark, rows, components):
    """No rows, equal rows, and a second dimension that is twice the first."""
    vectors = spark.createDataFrame(list(enumerate(rows)), "id long, steps array<long>")
    model = fit_whitening(vectors, "steps", 32)
    assert len(model.variances) == components and model.identity_error < 1e-9
    assert whiten(vectors, model, "id", "steps").count() == 3 * components


def test_deviations_beyond_64_bits_are_null(spark):
    vectors = spark.createDataFrame([(1, [0]), (2, [2 ** 40])], "id long, steps array<long>")
    got = whiten(vectors, fit_whitening(vectors, "steps", 1), "id", "steps").collect()
    assert [r.deviation for r in got] == [None, None] and {round(abs(r.whitened), 9) for r in got} == {1.0}
