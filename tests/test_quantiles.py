"""Quantiles against a brute-force sort, including the bracketing path."""

from __future__ import annotations

import math
import random

import pytest

from ledger_audit.functions.quantiles import approx_quantile, exact_quantile, grouped_exact_quantile


def brute(values, q):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    h = q * (len(xs) - 1)
    k = math.floor(h)
    if k + 1 >= len(xs):
        return xs[k]
    return xs[k] + (h - k) * (xs[k + 1] - xs[k])


@pytest.fixture(scope="module")
def values():
    rng = random.Random(7)
    vals = [round(rng.gauss(3000, 1500), 2) for _ in range(5000)]
    vals += [100.0] * 300 + [None] * 40 + [round(rng.uniform(80000, 200000), 2) for _ in range(30)]
    rng.shuffle(vals)
    return vals


@pytest.mark.parametrize("q", [0.0, 0.1, 0.5, 0.9, 0.999, 1.0])
@pytest.mark.parametrize("slice_rows", [10, 500, 1_000_000])
def test_exact_quantile_matches_sorting(spark, values, q, slice_rows):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    assert exact_quantile(df, "x", q, slice_rows=slice_rows) == brute(values, q)


def test_exact_quantile_of_equal_neighbours_is_exact(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(5.0,)], "x double")
    assert exact_quantile(df, "x", 0.5) == 0.1


def test_empty_and_single(spark):
    assert exact_quantile(spark.createDataFrame([(None,)], "x double"), "x", 0.9) is None
    assert exact_quantile(spark.createDataFrame([(3.5,)], "x double"), "x", 0.9) == 3.5


def test_grouped_quantile_matches_sorting(spark, values):
    rows = [(i % 3, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g long, x double")
    got = {r.g: r.threshold for r in grouped_exact_quantile(df, ["g"], "x", 0.9).collect()}
    for g in range(3):
        assert got[g] == brute([v for i, v in rows if i == g], 0.9)


def test_approx_quantile_is_within_its_rank_error(spark):
    rng = random.Random(11)
    vals = [rng.random() * 1000 for _ in range(200_000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(8)
    t = approx_quantile(df, "x", 0.9, 0.001)
    assert brute(vals, 0.899) <= t <= brute(vals, 0.901)


def test_approx_quantile_on_few_values_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert approx_quantile(df, "x", 0.9, 0.001) == brute(values, 0.9)


@pytest.mark.parametrize("n", [1, 2, 11, 400, 3_000, 9_999, 40_000])
def test_approx_quantile_has_one_method_at_every_size(spark, n):
    rng = random.Random(n)
    vals = [rng.choice([rng.random(), 5.0]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    assert brute(vals, 0.899) <= approx_quantile(df, "x", 0.9, 0.001) <= brute(vals, 0.901)
