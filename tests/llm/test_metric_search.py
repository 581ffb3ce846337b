"""Tree search against all inner products."""

import numpy as np

from ledger_audit.llm import metric_search


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "SHARD_VECTORS", 300)
    monkeypatch.setattr(metric_search, "PAGE", 8)
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(900, 6)) * draw.choice([0.2, 1], (900, 1))).round(2).tolist()
    vectors += [[0.5] * 6] * 250 + [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [3.0, 1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    rows = metric_search.top_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    sound = {i: np.floor(np.float32(v).astype(float) * 1024) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}
    sound = {i: np.pad(v, (0, 6 - len(v))) for i, v in sound.items()}
    wanted = set()
    for q in (i for i in sound if i % 20 == 0):
        best = sorted((-int(v @ sound[q]), i) for i, v in sound.items() if i != q)[:10]
        wanted |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in rows} == wanted and len(rows) == len(wanted)
    assert metric_search.top_neighbours(table.limit(0), table.limit(0)).count() == 0
