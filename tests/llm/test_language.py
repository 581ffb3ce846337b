"""Word languages: forward-backward against enumeration, and accuracy on unseen and mixed texts."""

import itertools
import random

import numpy as np
import pytest

from ledger_audit.llm import language

SYLLABLES = {"en": ["th", "ing", "er", "wh", "and"], "fr": ["eau", "é", "ou", "ç", "que"], "de": ["sch", "ü", "ung", "ei", "der"]}


def made_up_text(draw, lang, n):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def field(documents):
    draw = random.Random(4)
    rows = [(made_up_text(draw, lang, draw.randint(5, 90)), lang, "web") for lang in SYLLABLES for _ in range(150)]
    return language.fit_field(documents([*rows, (None, "en", None), ("", "fr", None), ("x", None, None)]))


def test_unseen_and_odd_texts(documents, field):
    draw = random.Random(9)
    truth = [lang for lang in SYLLABLES for _ in range(60)]
    texts = [made_up_text(draw, lang, 12) for lang in truth]
    odd = [None, "", "  ", "123 | 45 $$$", made_up_text(draw, "fr", 30_000), "th" * 50_000]
    rows = sorted(language.detect_languages(documents([*texts, *odd]), field).collect())
    assert np.mean([r["lang_pred"] == t for r, t in zip(rows, truth)]) > 0.97
    assert [r["lang_pred"] for r in rows[len(truth) :]] == ["und"] * 4 + ["fr", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_switched_text_is_labelled_by_word(field):
    draw = random.Random(2)
    words = (made_up_text(draw, "en", 30) + " " + made_up_text(draw, "de", 30)).split()
    chance = language.posteriors(field, language.emissions(field, words), np.array([60]))
    found = [field.languages[i] for i in chance.argmax(axis=1)]
    assert np.mean([f == t for f, t in zip(found, ["en"] * 30 + ["de"] * 30)]) > 0.9


def test_forward_backward_equals_enumeration(field, monkeypatch):
    monkeypatch.setattr(language, "SEGMENT", 2)
    draw = np.random.default_rng(1)
    k, counts = len(field.languages), np.array([5, 0, 1, 3])
    field = field._replace(moves=draw.normal(size=(k, k)).astype(np.float32), start=draw.normal(size=k).astype(np.float32))
    scores = draw.normal(size=(counts.sum(), k))
    got, at = language.posteriors(field, scores, counts), 0
    moves = np.zeros((k, k))
    for n in counts[counts > 0]:
        wanted, moved, every = np.zeros((n, k)), np.zeros((k, k)), 0.0
        for path in itertools.product(range(k), repeat=int(n)):
            total = field.start[path[0]] + sum(scores[at + i, s] for i, s in enumerate(path))
            total += sum(field.moves[a, b] for a, b in zip(path, path[1:]))
            wanted[range(n), path] += np.exp(total)
            np.add.at(moved, (path[:-1], path[1:]), np.exp(total))
            every += np.exp(total)
        moves += moved / every
        assert np.allclose(got[at : at + n], wanted / wanted.sum(axis=1, keepdims=True), atol=1e-4)
        at += n
    assert np.allclose(language.expected_moves(field, scores, counts), moves, atol=1e-4)


def test_no_labels_and_filter(documents, field):
    assert language.fit_field(documents([("a b", None, None)])) is None
    docs = documents([("the thing", None, None), (None, None, None), ("12", None, None)])
    assert {r["lang_pred"] for r in language.detect_languages(docs, None).collect()} == {"und"}
    left = language.drop_unreadable(docs, field)
    assert left.columns == docs.columns and [r["doc_id"] for r in left.collect()] == [0]


def test_copies_do_not_crowd_out_the_sample(documents):
    draw = random.Random(3)
    rows = [(made_up_text(draw, lang, 20), lang, "web") for lang in SYLLABLES for _ in range(500)]
    labelled = documents(rows + [("the same thing", "en", "web")] * 20_000).select("text", "lang")
    spans = language._sample(labelled, sorted(SYLLABLES), seed=5)
    assert len({(lang, *words) for lang, words in spans}) == len(spans)
    for own in SYLLABLES:
        assert sum(lang == own for lang, _ in spans) > 450
