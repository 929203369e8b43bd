"""Whitened components against numpy's eigenvectors, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from propwise.llm import jobs
from propwise.llm.shared import open_to_workers
from propwise.llm.singular import bidiagonal, right_vectors, squared_singular_values
from propwise.llm.whitening import fit_whitening, identity_error, whitened


def factors(matrix):
    diagonal, above, v = bidiagonal(matrix)
    values = squared_singular_values(diagonal, above)
    kept = values[values > 1e-24 * values[0]]
    return values, v @ right_vectors(diagonal, above, kept), kept


@pytest.mark.parametrize("spread", [np.logspace(0, -9, 30), np.repeat(np.arange(10.0, 0, -1), 3), 1 + np.arange(30) * 1e-10, np.r_[np.ones(20), np.zeros(10)]])
def test_singular_values_and_vectors(spread):
    """Graded, repeated, nearly equal and missing singular values."""
    rng = np.random.default_rng(3)
    left, right = (np.linalg.qr(rng.normal(size=(30, 30)))[0] for _ in range(2))
    for matrix in (np.linalg.qr(left * spread @ right, mode="r"), np.diag(spread)):
        values, vectors, kept = factors(matrix)
        expected = np.linalg.svd(matrix, compute_uv=False) ** 2
        assert np.allclose(values, expected, rtol=1e-10, atol=1e-28)
        assert np.allclose(vectors.T @ vectors, np.eye(len(kept)), atol=1e-10)
        assert np.allclose(matrix.T @ (matrix @ vectors), vectors * kept, atol=1e-12)


def test_whitening_equals_eigenvectors(spark):
    open_to_workers(spark)
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 50).astype(int) + 10**6
    x[:, 3] = 7  # a dimension without variance
    rows = spark.createDataFrame([(i, v.tolist(), "kept") for i, v in enumerate(x)], "id int, v array<long>, whitened string").repartition(7)
    model = fit_whitening(rows, "v", 20)
    got = sorted(rows.select("id", "whitened", whitened(F.col("v"), model).alias("w")).collect())
    assert model.directions.shape == (12, 11) and {r["whitened"] for r in got} == {"kept"}
    centred = x - x.mean(axis=0)
    e, v = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ v[:, :0:-1] / np.sqrt(e[:0:-1])
    assert np.allclose(np.abs([r["w"]["whitened"] for r in got]), np.abs(expected), atol=1e-8)
    assert [r["w"]["deviation"] for r in got] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(model.explained, e[:0:-1] / e.sum()) and identity_error(rows, "v", model) < 1e-9


def test_unusable_embeddings_have_no_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    good = [(i, rng.normal(size=4).tolist(), 1) for i in range(30)]
    odd = [(None, [0.5, 1.0, 2.0, 3.0], 1), (31, None, 1), (32, [], 1), (33, [1.0, None, 0.0, 0.0], 1), (34, [1.0, float("nan"), 0.0, 0.0], 1),
           (35, [float("inf"), 0.0, 0.0, 0.0], 1), (36, [1.0, 2.0], 1), good[0], (37, [3e38, 0.0, 0.0, 0.0], 1)]
    schema = "vec_id long, embedding array<float>, n int"
    for name, rows, ids in (("some", good + odd, [None, 0, *range(30), 37]), ("none", [], []), ("equal", [good[0]] * 3, [])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        got = jobs.whiten_embeddings(spark, f"{tmp_path}/{name}")
        assert sorted((r["vec_id"] for r in got.filter("component = 1").collect()), key=lambda i: -1 if i is None else i) == ids
        assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
