"""Near copies against every pair compared by hand."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledger_audit.llm import near_copies
from ledger_audit.llm.components import components


def brute_force(texts, similarity=0.8):
    sets = []
    for t in texts:
        w = (t or "").replace("\n", " ").split(" ")
        w = [x for x in w if x]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = {
        i: {j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= similarity * len(a | b)}
        for i, a in enumerate(sets)
    }
    root = {}
    for i in links:
        todo = [i]
        while todo:
            n = todo.pop()
            if n not in root:
                root[n] = i
                todo += links[n]
    return {(i, root[i], len(links[i])) for i in links}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with exact copies, edited copies, a chain of edits and odd rows."""
    draw = random.Random(11)
    fresh = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    made = [" ".join(fresh(draw.randint(1, 300))) for _ in range(60)]
    hot = fresh(150)
    for _ in range(70):
        edited = list(hot)
        edited[draw.randrange(150)] = "edit"
        made.append(" ".join(edited))
    chain = fresh(200)
    for i in range(8):
        chain[i * 20 : i * 20 + 3] = fresh(3)
        made.append("\n".join(chain))
    return [*made, *made[:9], None, "", "  ", "a b", "a b", "a\xa0b", "x " * 9000, " ".join(fresh(20_000))]


@pytest.mark.parametrize("block", [1024, 16])
def test_classes_and_links(documents, texts, block, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    docs = documents(texts, root=F.lit(1), set_id=F.lit("x"))
    got = near_copies.near_copies(docs).select("doc_id", "class_id", "n_links").collect()
    assert {tuple(r) for r in got} == brute_force(texts)
    assert len(got) == len(texts)


def test_one_of_each_class_stays(documents, texts):
    docs = documents(texts, **{"a.b": F.lit(1)})
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {root for _, root, _ in brute_force(texts)}
    assert near_copies.near_copies(documents([])).count() == 0


def test_prefix_shortens_until_recall():
    assert near_copies.prefix_depth(0.8, 0.5) == near_copies.DEEPEST
    depth = near_copies.prefix_depth(0.8, 0.999)
    assert 1 - (1 - 0.8**depth) ** near_copies.TREES >= 0.999 > 1 - (1 - 0.8 ** (depth + 1)) ** near_copies.TREES


def test_components_of_a_long_path(spark):
    order = np.random.default_rng(2).permutation(300).tolist()
    edges = [*zip(order, order[1:]), (1000, 1001), (5, 5)]
    rows = components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {tuple(r) for r in rows} == {(n, 0) for n in range(300)} | {(1000, 1000), (1001, 1000)}
