"""Mixes against a one-seat-at-a-time apportionment and the repeated resharing of excess."""

import pytest
from pyspark.sql import functions as F

from ledger_audit.llm import mixing


def reshared_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by fixing every source above its limit and sharing again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in order if s not in fixed]
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if shares[s] > most * sizes[s]]
        if not over:
            return fixed | shares
        fixed |= {s: most * sizes[s] for s in over}


@pytest.fixture(scope="module")
def corpus(documents):
    rows = [("w " * (i % 90), None, f"s{i % 3}") for i in range(600)]
    rows += [("word joined by\x0bcontrol " * 40, None, "small")] * 3 + [("x y", None, None), (None, None, "s1")]
    rows += [("long " * 30_000, None, "s2"), ("", None, "hollow")]
    return documents(rows, quota=F.lit(1), shard=F.lit("x"))


def test_targets_and_words_taken(corpus):
    mixed = mixing.mix_sources(corpus, shard_words=5_000)
    rows = mixed.collect()
    assert len(rows) == corpus.count()
    sizes = {r["source"]: r["source_size"] for r in rows}
    wanted = reshared_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == size
        assert own[0]["target"] == pytest.approx(wanted[source])
        assert abs(sum(r["taken"] for r in own) - wanted[source]) <= 40 * mixing.BLOCK_WORDS
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    again = mixing.mix_sources(corpus.repartition(5), shard_words=5_000)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in rows}


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 9999])
def test_highest_quotients_win(spark, seats):
    claims = [("a", 1000.0), ("b", 333.0), ("c", 333.0), ("d", 5.0), ("e", 0.0)]
    parties = spark.createDataFrame(claims, "name string, claim double").withColumn("seats", F.lit(seats).cast("long"))
    got = {r["name"]: r["quota"] for r in mixing.apportion(parties, [], ["name"], "claim", "seats").collect()}
    won = dict.fromkeys(got, 0)
    for _ in range(seats):
        won[min(won, key=lambda n: (-dict(claims)[n] / (2 * won[n] + 1), n))] += 1
    assert got == won


def test_drawn_documents_keep_their_columns(corpus):
    drawn = mixing.draw_documents(corpus)
    assert drawn.columns == corpus.columns
    assert drawn.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert mixing.draw_documents(corpus.limit(0)).count() == 0
