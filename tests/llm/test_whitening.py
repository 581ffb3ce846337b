"""Whitened components against numpy's eigenvectors."""

import numpy as np
import pytest

from ledger_audit.llm import whitening

ODD = [None, [], [None] * 5, [float("nan")] * 5, [float("inf")] * 5]


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def test_equals_eigenvectors(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(400, 5)) @ draw.normal(size=(5, 5)) * 20).astype(np.float32).tolist()
    vectors += [vectors[0]] * 150 + [[3.0, 1.0]]
    rows = whitening.whiten(table(spark, vectors + ODD), components=4).toPandas()
    x = np.floor([np.pad(v, (0, 5 - len(v))).astype(float) * 64 for v in vectors]).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov((x - 1_000_000).T, bias=True))
    wanted = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((found * wanted).sum(axis=0))
    assert found.shape == wanted.shape and np.abs(found * signs - wanted).max() < 1e-8
    assert (rows["n"] == len(x)).all() and rows["identity_error"].max() < 1e-9
    exact = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert rows.groupby("vec_id")["deviation"].first().tolist() == exact.tolist()
    assert rows["explained"][:4].tolist() == pytest.approx((values[::-1] / values.sum())[:4].tolist(), rel=1e-9)


def test_no_component_without_variance(spark):
    assert whitening.whiten(table(spark, ODD)).count() == 0
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    flat = whitening.whiten(table(spark, [[1.0, float(i), 2.0 * i] for i in range(9)])).toPandas()
    assert set(flat["component"]) == {1} and flat["explained"].iloc[0] == pytest.approx(1)


def test_rotations_keep_small_values_accurate():
    draw = np.random.default_rng(2)
    turn = np.linalg.qr(draw.normal(size=(7, 7)))[0]
    values = 10.0 ** np.arange(0, -7, -1)
    axes = whitening.orthogonal_columns(whitening.pivoted_cholesky(turn * values @ turn.T))
    assert (axes**2).sum(axis=0) == pytest.approx(values, rel=1e-8)
