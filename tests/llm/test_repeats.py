"""Repeated passages against a table of every string of the length."""

import random
from collections import Counter

from ledger_audit.llm import repeats


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    n = repeats.LENGTH
    seen = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for s in range(len(d) - n + 1):
            if seen[d[s : s + n]] > 1:
                gone[s : s + n] = b"\1" * n
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield i, bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans


def test_equals_all_strings(documents):
    draw = random.Random(7)
    fresh = lambda n: "".join(draw.choices("abcdefé ", k=n))
    shared = [fresh(draw.randint(330, 900)) for _ in range(6)]
    texts = [None, "", "a" * 1500, "ab" * 700, "short", fresh(399), shared[0], shared[0], shared[0][:-1] + "é"]
    for _ in range(60):
        parts = [fresh(draw.randint(0, 500))]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(shared)
            cut = draw.randint(0, 60)
            parts += [passage[cut : len(passage) - draw.randint(0, 60)], fresh(draw.randint(0, 300))]
        texts.append("".join(parts))
    rows = repeats.remove_repeats(documents(texts)).collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in rows) == list(brute_force(texts))
    assert repeats.remove_repeats(documents([])).count() == 0
    assert {r["n_removed"] for r in repeats.remove_repeats(documents(["x", None])).collect()} == {0}
