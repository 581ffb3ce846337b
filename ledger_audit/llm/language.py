"""Language of documents, word by word, by a linear-chain conditional random field.

Words are scored for every language by character n-grams (those at a word's edge
are its affixes) and by a lexicon of word counts per language; learned transitions
tie neighbouring words. Forward-backward gives each word's language given its
whole text, so code-switched passages keep their own language, and a document's
language is the one most of its words have.

The lexicon counts every word of all labelled documents. The field's weights are
fitted on a bounded sample: about ``SAMPLE_SPANS`` passages of ``SPAN_WORDS``
words from places all over labelled documents, spliced so that languages switch.

Edge cases: a text that is null or has no letter is ``und`` with score 0, as is
every text when no label was given; tokens without letters have no say.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.staging import staged
from ledger_audit.llm.words import BASE, characters, mixed, split_words, text_slices, word_codes

UNKNOWN = "und"
SAMPLE_SPANS = 2000
SPAN_WORDS = 48
LEXICON_BITS = 15
GRAM_BITS = 15
SEGMENT = 64
SLICE_CHARS = 1_500_000


class Field(NamedTuple):
    """Fitted weights; the last axis of all but ``start`` is the language."""

    languages: list[str]
    lexicon: np.ndarray
    grams: np.ndarray
    lexicon_weight: np.ndarray
    moves: np.ndarray
    start: np.ndarray


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all 2- and 3-grams of characters of each word with its edges, and how many a word has."""
    points, lengths = characters([f" {w} " for w in words])
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))
    code, found, owner = points, [], np.repeat(np.arange(len(words)), lengths)
    owners = []
    for n in (2, 3):
        code = code[:-1] * BASE + points[n - 1 :] if len(code) else code
        inside = left[: len(code)] >= n
        found.append(mixed(code[inside] + np.uint64(n)) >> np.uint64(64 - GRAM_BITS))
        owners.append(owner[: len(code)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.bincount(owner, minlength=len(words))


def _buckets(words: list[str]) -> np.ndarray:
    return (word_codes(words) >> np.uint64(64 - LEXICON_BITS)).astype(np.int64)


def emissions(field: Field, words: list[str]) -> np.ndarray:
    """Each word's score for every language."""
    grams, counts = word_grams(words)
    sums = np.add.reduceat(field.grams[grams], np.cumsum(counts) - counts)
    return sums / np.sqrt(counts)[:, None] + field.lexicon_weight * field.lexicon[_buckets(words)]


def _chain(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Normalised forward messages along one row of words; ``first`` marks where a text begins.

    The row is cut into segments. What a segment does to any incoming message is a
    small matrix, built for all segments at once; the matrices are then chained,
    and all segments run again from their true incoming messages.
    """
    n, k = scores.shape
    size = -(-n // SEGMENT)
    padded = np.ones((size * SEGMENT, k), np.float32)
    padded[:n] = scores
    begins = np.zeros(size * SEGMENT, bool)
    begins[:n] = first
    padded, begins = padded.reshape(size, SEGMENT, k), begins.reshape(size, SEGMENT)
    effect = np.broadcast_to(np.eye(k, dtype=np.float32), (size, k, k)).copy()
    for t in range(SEGMENT):
        fresh = effect.sum(axis=2, keepdims=True) * start
        effect = np.where(begins[:, t, None, None], fresh, effect @ moves) * padded[:, t, None, :]
        effect /= effect.sum(axis=(1, 2), keepdims=True)
    entering = np.empty((size, k), np.float32)
    message = np.full(k, 1 / k, np.float32)
    for s in range(size):
        entering[s] = message
        message = message @ effect[s]
        message = message / message.sum()
    out = np.empty_like(padded)
    message = entering
    for t in range(SEGMENT):
        message = np.where(begins[:, t, None], start, message @ moves) * padded[:, t]
        message /= message.sum(axis=1, keepdims=True)
        out[:, t] = message
    return out.reshape(-1, k)[:n]


def _messages(field: Field, scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word what its text says up to it, what it says from it on, and what the word itself says."""
    likely = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32) + np.float32(1e-12)
    moves, start = np.exp(field.moves).astype(np.float32), np.exp(field.start).astype(np.float32)
    full = counts[counts > 0]
    first, last = np.zeros(len(scores), bool), np.zeros(len(scores), bool)
    last[np.cumsum(full) - 1] = True
    first[np.cumsum(full) - full] = True
    forward = _chain(likely, first, moves, start)
    backward = _chain(likely[::-1], last[::-1], moves.T.copy(), np.ones_like(start))[::-1]
    return forward, backward, likely


def posteriors(field: Field, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each word's language probabilities given its whole text."""
    forward, backward, likely = _messages(field, scores, counts)
    both = forward * backward / likely
    return both / both.sum(axis=1, keepdims=True)


def expected_moves(field: Field, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often one language is expected to follow another, within all texts together."""
    forward, backward, _ = _messages(field, scores, counts)
    full = counts[counts > 0]
    follows = np.ones(len(scores), bool)
    follows[np.cumsum(full) - full] = False
    after = np.flatnonzero(follows)
    pairs = forward[after - 1][:, :, None] * np.exp(field.moves) * backward[after][:, None, :]
    return (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _lexicon(labelled: DataFrame, languages: list[str]) -> np.ndarray:
    """Log share of each word bucket's uses that fall to a language, over all labelled texts."""
    k, size = len(languages), 1 << LEXICON_BITS
    places = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(size * k, np.int64)
        for rows, some in text_slices(batches, SLICE_CHARS):
            tokens = split_words([t.lower() for t in some])
            own = np.repeat([places[x] for x in rows.column("lang").to_pylist()], tokens.counts)
            if len(own):
                uses += np.bincount(_buckets(tokens.words)[tokens.at] * k + own.astype(np.int64), minlength=size * k)
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["place", "uses"])

    counted = labelled.select("text", "lang").mapInArrow(count, "place long, uses long")
    rows = counted.groupBy("place").agg(F.sum("uses").alias("uses")).toPandas()
    uses = np.zeros(size * k)
    uses[rows["place"].to_numpy(np.int64)] = rows["uses"].to_numpy(np.float64)
    uses = uses.reshape(size, k)
    rates = (uses + 0.5) / (uses.sum(axis=0) + 0.5 * size)
    return np.log(rates / rates.sum(axis=1, keepdims=True)).astype(np.float32)


def _sample(labelled: DataFrame, languages: list[str], seed: int) -> list[tuple[str, list[str]]]:
    """Passages from seeded places of labelled texts, about as many for each language; copies of a text count once."""
    per_language = max(1, SAMPLE_SPANS // len(languages))
    key = F.xxhash64("text")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(key).alias("n"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) / float(1 << 30)
    picked = labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < per_language)
    words = F.split("text", r"[\x20\x09-\x0D]+")
    begin = F.floor(F.pmod(F.xxhash64(F.lit(seed + 1), "text"), F.greatest(F.size(words) - SPAN_WORDS, F.lit(0)) + 1)) + 1
    spans = picked.select("lang", key.alias("key"), F.slice(words, begin.cast("int"), F.lit(SPAN_WORDS)).alias("words"))
    rows = spans.dropDuplicates(["lang", "key"]).orderBy("lang", "key").collect()
    return [(r["lang"], " ".join(r["words"]).lower().split()) for r in rows]


def fit_field(labelled: DataFrame, seed: int = 5, epochs: int = 4) -> Field | None:
    """Fits the field on ``text`` and ``lang``; rows missing either are ignored. None without labels."""
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    languages = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    if not languages:
        return None
    k, draw = len(languages), np.random.default_rng(seed)
    places = {name: i for i, name in enumerate(languages)}
    field = Field(
        languages,
        _lexicon(labelled, languages),
        np.zeros((1 << GRAM_BITS, k), np.float32),
        np.ones(k, np.float32),
        np.zeros((k, k), np.float32),
        np.full(k, -np.log(k), np.float32),
    )
    spans = [s for s in _sample(labelled, languages, seed) if s[1]]
    totals = [np.full_like(p, 1e-3) for p in (field.grams, field.lexicon_weight, field.moves, field.start)]
    for _ in range(epochs):
        order = draw.permutation(len(spans))
        for batch in np.array_split(order, max(1, len(order) // 200)):
            batch = batch[np.argsort(draw.random(len(batch)))]
            words = [w for i in batch for w in spans[i][1]]
            truth = np.repeat([places[spans[i][0]] for i in batch], [len(spans[i][1]) for i in batch])
            joined = np.array([sum(len(spans[i][1]) for i in pair) for pair in np.array_split(batch, -(-len(batch) // 3))])
            _step(field, totals, words, truth, joined)
    return field


def _step(field: Field, totals: list[np.ndarray], words: list[str], truth: np.ndarray, counts: np.ndarray) -> None:
    """One adaptive gradient step on the log-likelihood of the true languages."""
    grams, per_word = word_grams(words)
    scores = emissions(field, words)
    chance = posteriors(field, scores, counts)
    miss = np.eye(len(field.languages), dtype=np.float32)[truth] - chance
    spread = np.repeat(miss / np.sqrt(per_word)[:, None], per_word, axis=0)
    by_gram = np.stack([np.bincount(grams, spread[:, i], 1 << GRAM_BITS) for i in range(spread.shape[1])], axis=1)
    by_lexicon = (miss * field.lexicon[_buckets(words)]).sum(axis=0)
    starts = np.cumsum(counts) - counts
    inner = np.ones(len(words), bool)
    inner[starts] = False
    after = np.flatnonzero(inner)
    seen = np.zeros_like(field.moves)
    np.add.at(seen, (truth[after - 1], truth[after]), 1)
    slopes = (by_gram, by_lexicon, seen - expected_moves(field, scores, counts), miss[starts].sum(axis=0))
    for part, total, slope in zip((field.grams, field.lexicon_weight, field.moves, field.start), totals, slopes):
        slope = slope / len(words) * 100
        total += slope**2
        part += (0.3 * slope / np.sqrt(total)).astype(np.float32)


def detect_languages(docs: DataFrame, field: Field | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of the text's words in that language."""
    if field is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        names = np.array([*field.languages, UNKNOWN], dtype=object)
        for rows, some in text_slices(batches, SLICE_CHARS):
            tokens = split_words([t.lower() for t in some])
            share = np.zeros((len(some), len(field.languages)))
            if len(tokens.at):
                lettered = np.fromiter((w[0].isalpha() or any(map(str.isalpha, w)) for w in tokens.words), bool, len(tokens.words))
                chance = posteriors(field, emissions(field, tokens.words)[tokens.at], tokens.counts)
                chance = chance * lettered[tokens.at, None]
                sums = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0, dtype=np.float64)])
                ends = np.cumsum(tokens.counts)
                share = sums[ends] - sums[ends - tokens.counts]
            total = share.sum(axis=1)
            best = np.where(total > 0.5, share.argmax(axis=1), len(field.languages))
            score = np.where(total > 0.5, share.max(axis=1) / np.maximum(total, 1e-9), 0.0).clip(0, 1)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(detect, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def drop_unreadable(docs: DataFrame, field: Field | None) -> DataFrame:
    """The rows of ``docs`` in some known language, all columns unchanged."""
    dropped = staged(detect_languages(docs, field).where(F.col("lang_pred") == UNKNOWN).select("doc_id"), "no-language")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
