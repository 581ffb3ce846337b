"""Mined negatives against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from ledger_audit.llm import hard_negatives


def expected(vectors, labels, every):
    """Every triple by comparing all rows, best first, equal scores by the smaller id."""
    whole = {i: np.floor(np.float32(v).astype(float) * 256) for i, v in enumerate(vectors) if v and labels[i] is not None and None not in v and np.isfinite(v).all()}
    whole = {i: np.pad(v, (0, 6 - len(v))).astype(np.int64).astype(object) for i, v in whole.items()}
    found = set()
    for a in (i for i in whole if i % every == 0):
        ranked = sorted((-int(v @ whole[a]), i) for i, v in whole.items() if i != a)
        for score, p in [r for r in ranked if labels[r[1]] == labels[a]][:5]:
            fits = [(s, i) for s, i in ranked if labels[i] != labels[a] and 50 * -score <= 100 * -s <= 95 * -score]
            found |= {(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(fits[:3], 1)}
    return found


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 300)
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(900, 6)) * draw.choice([0.2, 1], (900, 1))).round(2).tolist()
    vectors += [[0.5] * 6] * 250 + [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [3.0, 1.0]]
    labels = [int(x) for x in draw.integers(0, 4, len(vectors))]
    labels[40] = None
    rows = [(i, v, label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score string")
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in found} == expected(vectors, labels, 20) and len(found) > 300
    assert hard_negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0


def test_large_components_stay_exact(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(60, 6)) * 1e6).tolist()
    labels = [i % 2 for i in range(60)]
    table = spark.createDataFrame(list(zip(range(60), vectors, labels)), "vec_id long, embedding array<float>, label int")
    found = hard_negatives.mine_negatives(table, F.lit(True)).collect()
    assert {tuple(r) for r in found} == expected(vectors, labels, 1)
