"""Whitening against exact arithmetic, and eigenvectors against matrices whose own are known."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from farelens.llm import whitening

SPREAD = np.linspace(3, 4, 34)


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 64),
        np.r_[np.ones(10), 1 + 1e-9 * np.arange(1, 21), SPREAD],  # agree in nine digits
        np.r_[np.full(30, 2.0), np.full(34, 5.0)],
        np.r_[np.zeros(30), SPREAD],
    ],
)
def test_eigenvectors_of_known_matrices(values):
    signs = np.array([[1]])
    for _ in range(6):
        signs = np.block([[signs, signs], [signs, -signs]])  # orthogonal columns of plus and minus one
    signs = signs[:, np.random.default_rng(0).permutation(64)]
    matrix = (signs.astype(np.longdouble) * values) @ signs.T / 64
    found, vectors = whitening.eigenvectors(matrix)
    falling = np.argsort(-values, kind="stable")
    assert np.allclose(found, values[falling], atol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(64)).max() < 1e-14
    shared = np.abs(vectors.T @ signs[:, falling]) / 8
    same = np.equal.outer(found.round(11), found.round(11))
    assert shared[~same].max(initial=0) < 1e-9


def test_whitened_embeddings(spark, odd):
    """The job's numbers by a plain calculation in double precision and whole numbers."""
    got = whitening.whiten_embeddings(spark, odd).toPandas()
    rows = pd.read_parquet(f"{odd}/embeddings.parquet")
    rows = rows[[v is not None and np.isfinite(np.array(v, dtype=float)).all() for v in rows["embedding"]]]
    x = np.floor(64 * np.stack(rows["embedding"]).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / n)
    expected = (away @ vectors / np.sqrt(values))[:, ::-1][:, :32]
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[rows["vec_id"]].to_numpy()
    assert np.allclose(wide * np.sign(wide[0]), expected * np.sign(expected[0]), atol=1e-9)
    own = got.drop_duplicates("vec_id").set_index("vec_id").loc[rows["vec_id"]]
    assert (own["deviation"].to_numpy() == ((n * x - sums) ** 2).sum(axis=1)).all() and set(got["n"]) == {n}
    assert np.allclose(got.groupby("component")["explained"].first(), (values[::-1] / values.sum())[:32])
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9


def test_odd_vectors(spark, tmp_path):
    kind = "vec_id long, embedding array<float>, x string, whitened string"

    def whiten(rows):
        folder = str(tmp_path / f"t{len(rows)}")
        spark.createDataFrame([(*r, "a", "b") for r in rows], kind).write.parquet(folder + "/embeddings.parquet")
        return whitening.whiten_embeddings(spark, folder).collect()

    nan, inf = float("nan"), float("inf")
    bad = [(1, None), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, [])]
    assert whiten([]) == [] and whiten(bad) == []
    assert whiten([*bad, (6, [1.0, 2.0]), (7, [1.0, 2.0])]) == []  # copies do not vary
    some = whiten([*bad, (6, [1.0, 2.0]), (6, [1.0, 2.0]), (None, [0.0, 0.0])])
    assert [(r["vec_id"], r["component"], r["n"]) for r in some] == [(6, 1, 3), (6, 1, 3), (None, 1, 3)]
    assert some[0]["whitened"] == some[1]["whitened"] and abs(some[0]["explained"] - 1) < 1e-12
