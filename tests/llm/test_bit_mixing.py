"""Bit mixing: a proper distribution, unseen words spelled better than by letter frequency, and an exact baseline."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledger_audit.llm import bit_mixing


def tokens(text):
    return bytes(text or "", "utf-8").translate(bit_mixing.LOWER).split() + [None]


def test_scores(documents):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices(["An", "the", "ré", "ou", "ing", "st"], k=draw.randint(1, 5)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 200))) for _ in range(150)]
    texts += [None, "", "a\x1cb\x85c\xa0D", "z" * 300_000, *texts[:3]]
    docs, training = documents(texts, part=F.lit(1)), F.col("doc_id") % 5 != 0
    mixer = bit_mixing.fit_mixer(docs.where(training))
    rows = sorted(bit_mixing.score_texts(docs, training, mixer).collect())
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    seen = Counter(t for i, text in enumerate(texts) if i % 5 for t in tokens(text))
    total = sum(seen.values())
    for r, text in zip(rows, texts):
        own = tokens(text)
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(seen[t] > 0 for t in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert -1e9 < r["score"] < 0
    speller = bit_mixing.Speller(mixer)
    short = [bytes([b]) for b in range(256) if b != 32]
    short += [bytes([a, b]) for a in range(97, 123) for b in range(256) if b != 32]
    assert 0.001 < np.sum(10 ** speller.spell(short)) <= 1 + 1e-9
    unseen = [t for i, text in enumerate(texts[:150]) if i % 5 == 0 for t in tokens(text)[:-1] if not seen[t]]
    letters = Counter(b for t in seen if t for b in t + b" ")
    by_letter = [sum(math.log10((letters[b] + 1) / (letters.total() + 256)) for b in t + b" ") for t in unseen]
    assert speller.spell(unseen).mean() > np.mean(by_letter) / 1.5
    codes = bit_mixing._codes(short)
    for _ in range(2):
        assert np.allclose(speller.known(short, codes), speller.spell(short))
    assert bit_mixing.score_texts(docs.limit(0), training, bit_mixing.fit_mixer(docs.limit(0))).count() == 0


def test_word_order_counts(documents):
    draw = random.Random(8)
    after = {w: draw.sample([f"w{i}" for i in range(40)], 2) for w in [f"w{i}" for i in range(40)]}

    def chain():
        words = ["w0"]
        while len(words) < 100:
            words.append(draw.choice(after[words[-1]]))
        return words

    texts = [chain() for _ in range(300)]
    shuffled = [draw.sample(t, len(t)) for t in texts[:30]]
    docs, training = documents([" ".join(t) for t in texts + shuffled]), F.col("doc_id").between(30, 299)
    rows = sorted(bit_mixing.score_texts(docs, training, bit_mixing.fit_mixer(docs.where(training))).collect())
    for ordered, mingled in zip(rows[:30], rows[300:]):
        assert math.isclose(ordered["base_score"], mingled["base_score"], rel_tol=1e-9)
        assert ordered["score"] > 0.6 * ordered["base_score"]
        assert ordered["score"] > mingled["score"] + 20
