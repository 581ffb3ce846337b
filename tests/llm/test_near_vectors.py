"""Links and components of near vectors against all cosines."""

import numpy as np

from ledger_audit.llm import near_vectors


def compare_all(vectors):
    units = np.array(vectors, float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= near_vectors.SIMILARITY
    least = np.arange(len(units))
    for _ in least:
        least = np.array([least[row].min() for row in linked])
    return linked.sum(axis=1) - 1, least


def test_equals_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(60, 12))
    spread = draw.choice([0.02, 0.1, 0.3], (500, 1))
    vectors = (centres[draw.integers(0, 60, 500)] + draw.normal(size=(500, 12)) * spread).astype(np.float32)
    hot = (centres[0] + draw.normal(size=(200, 12)) * 0.05).astype(np.float32)
    vectors = np.concatenate([vectors, hot, np.repeat(vectors[:1] * 3, 150, axis=0)]).tolist()
    odd = [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    rows = near_vectors.near_vectors(table).toPandas().sort_values("vec_id")
    links, least = compare_all(vectors)
    found = rows["n_links"].to_numpy()
    assert rows["vec_id"].tolist() == list(range(len(vectors) + len(odd)))
    assert (found[: len(vectors)] <= links).all() and found.sum() >= 0.97 * links.sum()
    assert (rows["component_id"].to_numpy()[: len(vectors)] == least).mean() > 0.97
    assert (found[len(vectors) :] == 0).all() and (rows["component_id"] == rows["vec_id"])[len(vectors) :].all()


def test_repeated_ids_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.1])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_vectors.near_vectors(table).collect())) == [(1, 1, 1), (2, 1, 1)]
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_tables_reach_the_recall():
    signs = near_vectors.SignTables.sized(100_000, 0.9, 0.95)
    draw = np.random.default_rng(1)
    a = draw.normal(size=(400, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = draw.normal(size=(400, 64))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = 0.9 * a + np.sqrt(1 - 0.81) * b
    met = (signs.codes(a) == signs.codes(near)).any(axis=1)
    assert met.mean() > 0.9
