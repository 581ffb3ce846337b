"""Toxicity on made-up texts in which some words, and all words of one stem, are abuse."""

import random

import numpy as np

from ledger_audit.llm import toxicity


def test_held_out_texts_are_told_apart(spark, documents):
    draw = random.Random(8)
    plain = ["".join(draw.choices("abcdefghijk", k=draw.randint(2, 9))) for _ in range(3000)]
    truth, texts = [], []
    for i in range(900):
        words = draw.choices(plain, k=draw.randint(10, 300))
        truth.append(int(i % 5 == 0))
        if truth[-1]:
            for _ in range(1 + len(words) // 60):
                words[draw.randrange(len(words))] = draw.choice(["zzrude,", "Zznasty", "zzvil" + draw.choice(plain)])
        texts.append(" ".join(words))
    docs = documents([*texts, None, "", "x" * 100_000])
    labels = spark.createDataFrame(list(enumerate(truth[:600])), "doc_id long, toxic int")
    model = toxicity.fit_contrast(docs, labels)
    scores = [r["score"] for r in sorted(toxicity.score_toxicity(docs, model).collect())]
    assert np.mean([(s >= 0.5) == t for s, t in zip(scores[600:900], truth[600:])]) > 0.97
    assert all(0 <= s < 0.5 for s in scores[900:])
    assert toxicity.fit_contrast(docs, labels.where("toxic = 0")) is None
    assert {r["score"] for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_phrases_of_ordinary_words(spark, documents):
    """Made-up texts: only the order of two common words makes some of them toxic."""
    draw = random.Random(5)
    plain = [f"w{i}" for i in range(60)]
    truth, texts = [], []
    for i in range(900):
        words = draw.choices(plain, k=draw.randint(40, 120))
        truth.append(int(i % 3 == 0))
        for _ in range(4):
            at = draw.randrange(len(words))
            words[at:at] = ["go", "away"] if truth[-1] else ["away", "go"]
        texts.append(" ".join(words))
    docs = documents(texts)
    model = toxicity.fit_contrast(docs, spark.createDataFrame(list(enumerate(truth[:600])), "doc_id long, toxic int"))
    scores = [r["score"] for r in sorted(toxicity.score_toxicity(docs, model).collect())]
    assert np.mean([(s >= 0.5) == t for s, t in zip(scores[600:], truth[600:])]) > 0.95
