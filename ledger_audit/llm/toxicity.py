"""Toxicity of documents by class-conditional Kneser-Ney word models.

Two models, one of toxic and one of ordinary texts, give every word a probability
after the word before it. Each step discounts what a class has seen and passes
the rest on to the next: from the word before to none, to the word's stem (its
first letters), and there to counts that the classes share. So a phrase
of ordinary words can be toxic, a rare expression is judged by its stem, and an
unknown one hardly at all. A text's score compares the two log-likelihoods,
normalised for its length, and is calibrated to a probability.

The models are fitted on a bounded sample of labelled documents: about
``SAMPLE_DOCUMENTS`` of each class. Models of two thirds of them are calibrated on
the last third, then all are counted. Tasks count, compare and score; the driver
fetches one number for each word or phrase.

Edge cases: null and empty texts score as the base rate of texts without
evidence; without labels of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.staging import staged
from ledger_audit.llm.words import BASE, mixed, split_words, text_slices, word_codes

SAMPLE_DOCUMENTS = 6000
STEM_LETTERS = 5
DISCOUNT = 0.75
EVIDENCE = 5
SLICE_CHARS = 2_000_000
EDGES = ".,;:!?\"'()"


COUNTS = ("ordinary", "toxic", "all_ordinary", "all_toxic")
GRAMS = "size int, code long, history long, lower long, " + ", ".join(f"{c} long" for c in COUNTS)


class Contrast(NamedTuple):
    """Log-likelihood ratios of known stems, words and phrases, sorted by code, and the calibration."""

    codes: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray


class Phrases(NamedTuple):
    """Codes for every word of some texts: of its stem, itself, and itself after the word before (0: not there)."""

    codes: np.ndarray
    counts: np.ndarray


def _phrases(texts: list[str]) -> Phrases:
    tokens = split_words([t.lower() for t in texts])
    bare = [w.strip(EDGES) or w for w in tokens.words]
    stems, words = (word_codes(w)[tokens.at] for w in ([w[:STEM_LETTERS] for w in bare], bare))
    place = np.arange(len(words)) - np.repeat(np.cumsum(tokens.counts) - tokens.counts, tokens.counts)
    pairs = np.where(place > 0, mixed(words * BASE + np.roll(words, 1)), np.uint64(0))
    return Phrases(np.stack([mixed(stems + BASE), words, pairs]).view(np.int64), tokens.counts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of every word and phrase by class, in texts not kept for checks and in all, with its history and what it passes on to."""
    for rows, some in text_slices(batches, SLICE_CHARS):
        found = _phrases(some)
        toxic = np.repeat(rows.column("toxic").to_numpy() == 1, found.counts)
        fitted = np.repeat(~rows.column("check").to_numpy(zero_copy_only=False), found.counts)
        stems, words, pairs = found.codes
        # A word is drawn from its stem, a pair's second word from the first.
        for size, lower, codes, history in ((1, stems, words, stems), (2, words, pairs, np.roll(words, 1))):
            there = np.flatnonzero(codes)
            distinct, first, place = np.unique(codes[there], return_index=True, return_inverse=True)
            kinds = (~toxic & fitted, toxic & fitted, ~toxic, toxic)
            uses = [np.bincount(place, kind[there], len(distinct)).astype(np.int64) for kind in kinds]
            columns = [np.full(len(distinct), size, np.int32), distinct, history[there][first], lower[there][first], *uses]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in GRAMS.split(", ")])


CLASSES = ("ordinary", "toxic")


def _ratios(grams: DataFrame) -> DataFrame:
    """``code`` and ``ratio``, log P(toxic) - log P(ordinary), of every stem, word and phrase worth keeping.

    Each class discounts what it has seen after a history and completes it by its
    chance one level below; a class that has not seen the history takes all from there.
    A word that only one ordinary text uses is left to its stem, a phrase used once to
    its last word.
    """

    def chances(level: DataFrame, lower: dict[str, Column], factor: dict[str, Column] | None = None) -> DataFrame:
        found = []
        for c in CLASSES:
            seen = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{c}_kinds") * lower[c]
            chance = F.when(F.col(f"{c}_total") > 0, seen / F.col(f"{c}_total")).otherwise(lower[c])
            found.append((factor[c] * chance if factor else chance).alias(f"p_{c}"))
        return level.select("code", *found)

    sums = [F.sum(c).alias(f"{c}_total") for c in CLASSES] + [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in CLASSES]
    histories = staged(grams.groupBy("size", "history").agg(*sums, F.count("*").alias("spread")), "toxicity-histories")
    kept = staged(grams.where("ordinary + toxic > 1 or size = 1 and toxic > 0").join(histories, ["size", "history"]), "toxicity-phrases")

    stems = histories.where("size = 1").select(F.col("history").alias("code"), *[F.col(f"{c}_total").alias(c) for c in CLASSES], "spread")
    whole = stems.agg(*sums, F.sum("spread").alias("all")).first()
    totals = {k: F.lit(whole[k]) for k in whole.asDict()}
    shared = F.col("spread") / totals["all"]
    levels = [chances(stems.withColumns({k: v for k, v in totals.items() if k != "all"}), dict.fromkeys(CLASSES, shared))]
    for size in (1, 2):
        below = levels[-1].withColumnRenamed("code", "lower")
        level = kept.where(F.col("size") == size).join(below, "lower")
        passed = {c: F.col(f"p_{c}") for c in CLASSES}
        if size == 1:  # a word's share of its stem, times the stem's chance
            pooled = (F.col("ordinary") + F.col("toxic")) / (F.col("ordinary_total") + F.col("toxic_total"))
            levels.append(chances(level, dict.fromkeys(CLASSES, pooled), passed))
        else:
            levels.append(chances(level, passed))
    every = levels[0].unionByName(levels[1]).unionByName(levels[2])
    return every.select("code", (F.log(F.col("p_toxic") + 1e-15) - F.log(F.col("p_ordinary") + 1e-15)).cast("float").alias("ratio"))


def _fetch(ratios: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = ratios.toArrow().combine_chunks()
    codes, values = (table.column(c).to_numpy() for c in ("code", "ratio"))
    codes, first = np.unique(codes, return_index=True)
    return codes, values[first]


def fit_contrast(docs: DataFrame, labels: DataFrame, seed: int = 3) -> Contrast | None:
    """Fits the models on ``labels`` (``doc_id``, ``toxic``) of ``docs``; None unless both classes occur."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("toxic") == 1, SAMPLE_DOCUMENTS / sizes[1]).otherwise(SAMPLE_DOCUMENTS / sizes[0])
    check = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(3)) == 2
    picked = staged(labels.where(draw < rate).select("doc_id", F.col("toxic").cast("int").alias("toxic"), check.alias("check")), "toxicity-labels")
    sample = staged(docs.select("doc_id", "text").join(picked, "doc_id"), "toxicity-sample")

    counted = sample.select("text", "toxic", "check").mapInArrow(_count, GRAMS).groupBy("size", "code", "history", "lower")
    grams = staged(counted.agg(*[F.sum(c).alias(c) for c in COUNTS]), "toxicity-grams")
    part = grams.where("ordinary + toxic > 0").drop("all_ordinary", "all_toxic")
    if part.isEmpty():
        return None
    model = Contrast(*_fetch(_ratios(part)), np.zeros(EVIDENCE))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in text_slices(batches, SLICE_CHARS):
            evidence = pa.array(list(_evidence(shared.value, some)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), evidence], ["toxic", "evidence"])

    checks = sample.where("check").select("text", "toxic").orderBy("doc_id").mapInArrow(weigh, "toxic int, evidence array<double>").toPandas()
    if checks["toxic"].nunique() < 2:
        return None
    truth = checks["toxic"].to_numpy()
    weight = np.where(truth == 1, max(1, sizes[1] / SAMPLE_DOCUMENTS), max(1, sizes[0] / SAMPLE_DOCUMENTS))
    whole = grams.select("size", "code", "history", "lower", F.col("all_ordinary").alias("ordinary"), F.col("all_toxic").alias("toxic"))
    return Contrast(*_fetch(_ratios(whole)), _calibrate(np.stack(checks["evidence"]), truth, weight / weight.sum()))


def _calibrate(evidence: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, lightly regularised."""
    fitted = np.zeros(evidence.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ fitted, -30, 30)))
        slope = evidence.T @ (weight * (truth - chance)) - 1e-4 * fitted
        curve = (evidence * (weight * chance * (1 - chance))[:, None]).T @ evidence + 1e-4 * np.eye(len(fitted))
        fitted += np.linalg.solve(curve, slope)
    return fitted


def _evidence(model: Contrast, texts: list[str]) -> np.ndarray:
    """Per text: one, the words' log-likelihood ratio over the text's length, and three sums over its root.

    These are the ratios of all words, of strong words only, and what the words before
    them strongly add.
    """
    phrases = _phrases(texts)
    found = np.zeros((len(texts), EVIDENCE))
    found[:, 0] = 1
    if phrases.codes.size:
        ratios, open_words = np.zeros((3, phrases.codes.shape[1])), np.arange(phrases.codes.shape[1])
        for size, codes in enumerate(phrases.codes):  # a phrase is known only if what it passes on to is
            at = np.minimum(np.searchsorted(model.codes, codes[open_words]), len(model.codes) - 1)
            known = model.codes[at] == codes[open_words]
            open_words = open_words[known]
            ratios[size:, open_words] = model.ratios[at[known]]
        _, words, whole = ratios
        sums = np.zeros((len(words) + 1, 3))
        np.cumsum(np.stack([words, np.maximum(words - 2, 0), np.maximum(whole - words - 2, 0)], axis=1), axis=0, out=sums[1:])
        ends = np.cumsum(phrases.counts)
        total = sums[ends] - sums[ends - phrases.counts]
        length = np.maximum(phrases.counts, 1)
        found[:, 1] = total[:, 0] / length
        found[:, 2:] = total / np.sqrt(length)[:, None]
    return found


def score_toxicity(docs: DataFrame, model: Contrast | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in text_slices(batches, SLICE_CHARS):
            margin = np.clip(_evidence(shared.value, some) @ shared.value.weights, -30, 30)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(1 / (1 + np.exp(-margin)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
