"""Log-probabilities of texts by logistic mixing of bit predictors.

A text is coded word by word; a line feed is its last word. Every word of the
training texts has a binary code, the leading bits of its hash. Each of these bits
is predicted by three contexts: none, the word before, and the two words before. A
context's prediction comes from how many of the words that followed it in the
training texts agree with the code so far and have a one or a zero next. The
predictions are mixed in the logistic domain with weights chosen by a gate (how sure
the longer contexts are). Words that share a whole code are told apart by their
counts. A word that training has not seen is announced as new and spelled: its bytes,
then a space, each bit mixed from the last bytes within the word. The chances of all
continuations add up to one at most.

Followers are counted exactly, by one task per range of contexts, so no table limits
how many contexts there are. The weights are learned from all training texts, online
in every task and then averaged. A training text is scored, and learned from, as if
the word at hand had not been counted; otherwise every context would know its answer.

Edge cases: a null or empty text is just its end; very long words and texts are
scored whole; without training texts every word is new.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.code_counts import CODES_IN_A_PART, pack
from ledger_audit.llm.staging import staged
from ledger_audit.llm.words import BASE, mixed, text_slices

ORDERS = (1, 2, 4)
GATES = 25
STEPS = 8
SURE = 127
TOKENS_AT_ONCE = 50_000
SLICE_CHARS = 2_000_000
CHUNK_BYTES = 200_000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
NO_ID = -(1 << 63)


class Mixer(NamedTuple):
    """Counts of zeros and ones by context order and slot, gated weights, and the refinement table."""

    counts: np.ndarray
    weights: np.ndarray
    refined: np.ndarray


def _words(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, each word's place among them, and words per text, its end included."""
    split = [[*t.encode("utf-8", "surrogatepass").translate(LOWER).split(), b"\n"] for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    places = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    at = np.fromiter(map(places.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
    return list(places), at, counts


def _codes(words: list[bytes]) -> np.ndarray:
    if not words:
        return np.zeros(0, np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(int(lengths.sum())) - np.repeat(starts, lengths)).astype(np.uint64)
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(data * BASE + place), starts) + lengths.astype(np.uint64))


def _chunks(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of words that hold a bounded number of bytes, or one longer word."""
    ends = np.cumsum([len(w) for w in words])
    start = 0
    while start < len(words):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK_BYTES, side="right")))
        yield start, stop
        start = stop


def _slots(words: list[bytes], table_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every bit of the words: its slot in each order's table, its value, and its word."""
    coded = [w + b" " for w in words]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    data = np.frombuffer(b"".join(coded), np.uint8)
    owner = np.repeat(np.arange(len(coded)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    bits = np.unpackbits(data).reshape(-1, 8)
    node = np.ones((len(data), 8), np.uint64)
    for i in range(7):
        node[:, i + 1] = node[:, i] * np.uint64(2) + bits[:, i]
    slots = np.empty((len(ORDERS), len(data), 8), np.int64)
    context = np.zeros(len(data), np.uint64)
    order = 0
    for back in range(1, max(ORDERS) + 1):
        earlier = np.zeros(len(data), np.uint64)
        earlier[back:] = data[:-back]
        context = context * np.uint64(257) + np.where(place >= back, earlier + np.uint64(1), np.uint64(0))
        if back in ORDERS:
            slots[order] = (mixed(context)[:, None] + node * BASE) >> np.uint64(64 - table_bits)
            order += 1
    return slots.reshape(len(ORDERS), -1), bits.ravel(), np.repeat(owner, 8)


def _stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.02) / (zeros + 0.02))


def _level(seen: np.ndarray) -> np.ndarray:
    """How much a context has seen, in five steps."""
    return np.minimum(np.log2(seen + 1), 8).astype(np.uint8) // 2


class Speller:
    """A mixer with every slot's prediction worked out, and the scores of words spelled so far."""

    def __init__(self, mixer: Mixer):
        self.mixer = mixer
        self.table_bits = mixer.counts.shape[-1].bit_length() - 1
        self.stretched = [_stretch(*c).astype(np.float32) for c in mixer.counts]
        self.levels = [_level(c.sum(axis=0)) for c in mixer.counts]
        self.codes, self.scores = np.zeros(0, np.uint64), np.zeros(0)

    def spell(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of spelling each word."""
        scores = np.zeros(len(words))
        for start, stop in _chunks(words):
            slots, bits, owner = _slots(words[start:stop], self.table_bits)
            inputs = np.stack([t[s] for t, s in zip(self.stretched, slots)])
            gate = self.levels[-1][slots[-1]].astype(np.int64) * 5 + self.levels[1][slots[1]]
            chance, margin = _chances(self.mixer, inputs, gate)
            tally = self.mixer.refined
            chance = np.clip((chance + (tally[1] / tally.sum(axis=0))[_refine_cell(margin)]) / 2, 1e-6, 1 - 1e-6)
            scores[start:stop] = np.bincount(owner, np.log10(np.where(bits == 1, chance, 1 - chance)), stop - start)
        return scores

    def known(self, words: list[bytes], codes: np.ndarray) -> np.ndarray:
        """The same, spelling only words that are new to this speller."""
        at = np.searchsorted(self.codes, codes)
        new = np.flatnonzero(np.append(self.codes, np.uint64(0))[at] != codes) if len(self.codes) else np.arange(len(codes))
        if len(new):
            fresh, first = np.unique(codes[new], return_index=True)
            into = np.searchsorted(self.codes, fresh)
            self.scores = np.insert(self.scores, into, self.spell([words[i] for i in new[first]]))
            self.codes = np.insert(self.codes, into, fresh)
        return self.scores[np.searchsorted(self.codes, codes)]


def _refine_cell(margin: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(margin * 2) + 16, 0, 32).astype(np.int64)


def _chances(mixer: Mixer, inputs: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    margin = np.clip(np.einsum("ij,ij->j", mixer.weights[:, gate], inputs), -12, 12)
    return 1 / (1 + np.exp(-margin)), margin


def _new_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """The distinct words of a part's texts, each once, a slice of texts at a time."""
    spelled = np.zeros(0, np.uint64)
    for _, some in text_slices(batches, SLICE_CHARS):
        words, _, _ = _words(some)
        codes, first = np.unique(_codes(words), return_index=True)
        new = ~np.isin(codes, spelled, assume_unique=True)
        spelled = np.union1d(spelled, codes[new])
        yield [words[i] for i in first[new]]


def _count_bits(texts: DataFrame, table_bits: int) -> np.ndarray:
    """Zeros and ones after every context slot, over the distinct words of every part of all texts."""
    size, slabs = 1 << table_bits, 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(ORDERS), 2 * size))
        for words in _new_words(batches):
            for start, stop in _chunks(words):
                slots, bits, _ = _slots(words[start:stop], table_bits)
                for i, own in enumerate(slots):
                    seen[i] += np.bincount(own + size * bits.astype(np.int64), minlength=2 * size)
        if seen.any():
            pieces = seen.astype(np.float32).reshape(-1, 2 * size // slabs)
            packed = [p.tobytes() for p in pieces]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int64()), pa.array(packed, pa.binary())], ["slab", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(2 * size // slabs)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, np.float32)
        return pd.DataFrame({"slab": rows["slab"].iloc[:1], "counts": [total.astype(np.float32).tobytes()]})

    schema = "slab long, counts binary"
    found = np.zeros((len(ORDERS) * slabs, 2 * size // slabs), np.float32)
    for row in texts.mapInArrow(count, schema).groupBy("slab").applyInPandas(add, schema).collect():
        found[row["slab"]] = np.frombuffer(row["counts"], np.float32)
    return found.reshape(len(ORDERS), 2, size)


def _learn(weights: np.ndarray, inputs: np.ndarray, gate: np.ndarray, missed: np.ndarray) -> np.ndarray:
    """Moves the weights towards what was missed; returns how often each gate was open."""
    times = np.bincount(gate, minlength=GATES)
    for i, row in enumerate(inputs):
        weights[i] += 0.02 * np.bincount(gate, row * missed, GATES) / np.maximum(times, 20)
    return times


def _averaged(found: DataFrame, first: np.ndarray) -> np.ndarray:
    """Weights of all tasks, each counted by how often it opened the gate; ``first`` where none did."""
    total, times = np.zeros(first.shape), np.zeros(GATES)
    for row in found.collect():
        own = np.frombuffer(row["times"], np.float64)
        total += np.frombuffer(row["weights"], np.float64).reshape(first.shape) * own
        times += own
    return np.where(times > 0, total / np.maximum(times, 1), first)


def fit_mixer(docs: DataFrame) -> Mixer:
    """Counts how the words of ``docs`` are spelled and learns to mix the counts on all of them.

    The tables grow with the root of the text's length, as the number of distinct words does.
    """
    texts = docs.select("text")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    table_bits = max(18, 4 + math.isqrt(size).bit_length())
    first = np.full((len(ORDERS), GATES), 1 / len(ORDERS))
    shared = docs.sparkSession.sparkContext.broadcast(_count_bits(texts, table_bits))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, opened = Mixer(shared.value, first.copy(), np.zeros((2, 33))), np.zeros(GATES)
        for words in _new_words(batches):
            for start, stop in _chunks(words):
                slots, bits, _ = _slots(words[start:stop], table_bits)
                for part in np.array_split(np.arange(len(bits)), max(1, len(bits) // 4096)):
                    own = bits[part].astype(np.float64)
                    zeros, ones = (np.stack([mixer.counts[i, c][s[part]] for i, s in enumerate(slots)]) for c in (0, 1))
                    zeros, ones = np.maximum(zeros - (1 - own), 0), np.maximum(ones - own, 0)
                    inputs, seen = _stretch(zeros, ones), zeros + ones
                    gate = _level(seen[-1]).astype(np.int64) * 5 + _level(seen[1])
                    chance, margin = _chances(mixer, inputs, gate)
                    opened += _learn(mixer.weights, inputs, gate, own - chance)
                    for bit in (0, 1):
                        mixer.refined[bit] += np.bincount(_refine_cell(margin), own == bit, 33)
        if opened.any():
            row = {"weights": mixer.weights.tobytes(), "times": opened.tobytes(), "refined": mixer.refined.tobytes()}
            yield pa.RecordBatch.from_pylist([row])

    found = staged(texts.mapInArrow(learn, "weights binary, times binary, refined binary"), "spelling-weights")
    refined = np.ones((2, 33))
    for row in found.select("refined").toLocalIterator():
        refined += np.frombuffer(row["refined"], np.float64).reshape(2, 33)
    return Mixer(shared.value, _averaged(found, first), refined)


def _followers(codes: np.ndarray, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a context and the word after it.

    Returns the pairs' contexts, in order, the leading 32 bits of their words, how often
    each occurs, and for every word the places of its pairs, by one and by two words before.
    """
    follower = codes[at]
    place = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    before = [np.where(place >= back, np.roll(follower, back), np.uint64(0)) for back in (1, 2)]
    one = mixed(before[0] * BASE + np.uint64(1))
    context = np.concatenate([one, mixed(one * BASE + before[1])])
    word = np.tile((follower >> np.uint64(32)).astype(np.uint32), 2)
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    new = np.ones(len(order), bool)
    new[1:] = (context[1:] != context[:-1]) | (word[1:] != word[:-1])
    pairs = np.empty(len(order), np.int32)
    pairs[order] = np.cumsum(new) - 1
    return context[new], word[new], np.bincount(pairs, minlength=int(new.sum())), pairs


def _sign(here: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How strongly counts speak for the bit that came, in steps; for the other bit it is the negative."""
    return np.clip(np.rint(STEPS * np.log((here + 0.1) / (other + 0.1))), 1 - SURE, SURE - 1).astype(np.int8)


def _signs(
    context: np.ndarray, word: np.ndarray, total: np.ndarray, place: np.ndarray, own: np.ndarray, levels: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every asked pair (``place`` among the sorted ones) the sign of each bit of its word.

    ``own`` is taken off the count of the asked word. Also returns where no other word
    goes the other way, and the count of all words that share the code.
    """

    def sums(bits: int) -> np.ndarray:
        lead = word >> np.uint32(32 - bits) if bits else np.zeros(len(word), np.uint32)
        new = np.ones(len(word), bool)
        new[1:] = (context[1:] != context[:-1]) | (lead[1:] != lead[:-1])
        return np.add.reduceat(total, np.flatnonzero(new))[np.cumsum(new) - 1]

    above = sums(levels.start)
    signs, alone = np.empty((len(levels), len(place)), np.int8), np.empty((len(levels), len(place)), bool)
    for i, level in enumerate(levels):
        below = sums(level + 1)
        other = (above - below)[place]
        signs[i], alone[i] = _sign(np.maximum(below[place] - own, 0), other), other == 0
        above = below
    return signs, alone, above[place]


ANSWERS = "block long, part long, totals binary, leaves binary, signs binary, known long, once long, mass long"


def _answers(packed: DataFrame, levels: range, depth: int) -> DataFrame:
    """Every block's words or pairs with the signs that all blocks' counts give them, as :data:`ANSWERS`.

    Words (rows without ``tails``) also get their totals and those of their whole code.
    """

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        codes = np.frombuffer(b"".join(rows["codes"]), np.uint64)
        uses = np.frombuffer(b"".join(rows["uses"]), np.int64)
        alone_counts = rows["tails"].iloc[0] is None
        if alone_counts:
            distinct, place = np.unique(codes, return_inverse=True)
            context, word = np.zeros(len(distinct), np.uint64), (distinct >> np.uint64(32)).astype(np.uint32)
        else:
            tails = np.frombuffer(b"".join(rows["tails"]), np.uint32)
            order = np.lexsort((tails, codes))
            context, word = codes[order], tails[order]
            new = np.ones(len(order), bool)
            new[1:] = (context[1:] != context[:-1]) | (word[1:] != word[:-1])
            place = np.empty(len(order), np.int64)
            place[order] = np.cumsum(new) - 1
            context, word = context[new], word[new]
        total = np.bincount(place, uses, len(word)).astype(np.int64)
        signs, alone, leaves = _signs(context, word, total, place, (uses > 0).astype(np.int64), levels if alone_counts else range(depth))
        ends = np.cumsum(rows["codes"].map(len).to_numpy() // 8)[:-1]
        found = pd.DataFrame({"block": rows["block"], "part": rows["part"]})
        if alone_counts:
            signs[alone] = SURE
            found["totals"] = [a.tobytes() for a in np.split(total[place], ends)]
            found["leaves"] = [a.tobytes() for a in np.split(leaves, ends)]
        else:
            found["totals"] = found["leaves"] = None
        found["signs"] = [a.tobytes() for a in np.split(signs, ends, axis=1)]
        return found.assign(known=int((total > 0).sum()), once=int((total == 1).sum()), mass=int(total.sum()))

    return packed.groupBy("part").applyInPandas(answer, ANSWERS)


def score_texts(docs: DataFrame, training: Column, mixer: Mixer) -> DataFrame:
    """Scores of every document beside a unigram baseline.

    ``training`` is a condition that picks the documents whose words are
    counted. Columns: ``doc_id``, ``n_tokens`` (words and the end),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score``, ``score``
    (both log10 probabilities).
    """
    shared = docs.sparkSession.sparkContext.broadcast(mixer)
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("counted"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shallow = (size // (16 * CODES_IN_A_PART)).bit_length()
    parts = 1 << shallow
    depth = min(32, max(shallow, 8 + math.isqrt(size).bit_length()))
    names = ["block", "part", "own", "codes", "tails", "uses", "doc_ids", "counts", "places", "pairs", "scores"]
    whole = {"block", "part", "own"}
    schema = ", ".join(f"{n} {'long' if n in whole else 'binary'}" for n in names)
    arrow = pa.schema([(n, pa.int64() if n in whole else pa.binary()) for n in names])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        speller = Speller(shared.value)
        for some_rows, some in text_slices(batches, SLICE_CHARS):
            counted = some_rows.column("counted").to_numpy(zero_copy_only=False)
            ids = some_rows.column("doc_id").fill_null(NO_ID).to_numpy()
            for own in (0, 1):
                chosen = np.flatnonzero(counted == bool(own))
                if not len(chosen):
                    continue
                words, at, counts = _words([some[i] for i in chosen])
                codes, first, place = np.unique(_codes(words), return_index=True, return_inverse=True)
                at = place[at]
                context, tails, times, pairs = _followers(codes, at, counts)
                head = {
                    "block": block,
                    "part": -1,
                    "own": own,
                    "doc_ids": ids[chosen].tobytes(),
                    "counts": counts.tobytes(),
                    "places": at.astype(np.int32).tobytes(),
                    "pairs": pairs.tobytes(),
                    "scores": speller.known([words[i] for i in first], codes).tobytes(),
                }
                packed = pack(block, codes, np.bincount(at, minlength=len(codes)) * own, parts)
                after = 0
                for row in pack(block, context, times * own, 4 * parts):
                    before, after = after, after + len(row["codes"]) // 8
                    packed.append(row | {"part": parts + row["part"], "tails": tails[before:after].tobytes()})
                yield pa.RecordBatch.from_pylist([head, *packed], schema=arrow)
                block += 1

    blocks = staged(rows.mapInArrow(prepare, schema), "word-blocks")
    packed = blocks.where("part >= 0").select("block", "part", "codes", "tails", "uses")
    answers = staged(_answers(packed, range(shallow, depth), depth), "word-answers")
    return _mixed_scores(blocks.where("part < 0"), answers, shallow, depth)


def _shallow_signs(mass: np.ndarray, levels: int) -> np.ndarray:
    """Signs of the bits that all words of a part share, by whether the word counts itself, level and part."""
    signs = np.empty((2, levels, len(mass)), np.int8)
    for level in range(levels):
        below = np.repeat(mass.reshape(2 << level, -1).sum(axis=1), len(mass) >> (level + 1))
        other = np.repeat(mass.reshape(1 << level, -1).sum(axis=1), len(mass) >> level) - below
        for own in (0, 1):
            signs[own, level] = np.where(other == 0, SURE, _sign(np.maximum(below - own, 0), other))
    return signs


def _bits(row: pd.Series, depth: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """A block's words, some at a time: signs by context, bit and word, the gates, and which bits are open."""
    places, pairs = np.frombuffer(row["places"], np.int32), np.frombuffer(row["pairs"], np.int32).reshape(2, -1)
    alone, after = (np.frombuffer(row[c], np.int8).reshape(depth, -1) for c in ("signs", "pair_signs"))
    for start in range(0, len(places), TOKENS_AT_ONCE):
        some = slice(start, start + TOKENS_AT_ONCE)
        signs = np.stack([alone[:, places[some]], after[:, pairs[0, some]], after[:, pairs[1, some]]])
        level = np.minimum(np.abs(signs[1:]) // STEPS, 4).astype(np.int64)
        yield some, signs, level[1] * 5 + level[0], signs[0] != SURE


def _mixed_scores(heads: DataFrame, answers: DataFrame, shallow: int, depth: int) -> DataFrame:
    """Brings every block's words and their signs together, learns the weights and adds up the documents."""
    mass, seen, kinds, once = np.zeros(1 << shallow, np.int64), 0, 0, 0
    by_part = answers.where("totals is not null").groupBy("part").agg(*[F.max(c).alias(c) for c in ("known", "once", "mass")])
    for part in by_part.toLocalIterator():
        mass[part["part"]] = part["mass"]
        seen, kinds, once = seen + part["mass"], kinds + part["known"], once + part["once"]
    lead = _shallow_signs(mass, shallow)
    base, new = np.log10(seen + 0.1 * (kinds + 1)), (once + 1) / (seen + 2)

    def gather(head: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        words, pairs = parts[parts["totals"].notna()], parts[parts["totals"].isna()]
        signs = []
        for part, own in zip(words["part"], words["signs"]):
            deep = np.frombuffer(own, np.int8).reshape(depth - shallow, -1) if depth > shallow else np.zeros((0, 0), np.int8)
            signs.append(np.concatenate([np.repeat(lead[head["own"].iloc[0], :, part, None], deep.shape[1], axis=1), deep]))
        after = [np.frombuffer(own, np.int8).reshape(depth, -1) for own in pairs["signs"]]
        return head.assign(
            totals=[b"".join(words["totals"])],
            leaves=[b"".join(words["leaves"])],
            signs=[np.concatenate(signs, axis=1).tobytes()],
            pair_signs=[np.concatenate(after, axis=1).tobytes()],
        )

    columns = ["doc_ids", "counts", "places", "pairs", "scores"]
    schema = ", ".join(["block long, own long", *[f"{c} binary" for c in [*columns, "totals", "leaves", "signs", "pair_signs"]]])
    both = heads.select("block", "own", *columns).groupBy("block").cogroup(answers.groupBy("block"))
    found = staged(both.applyInPandas(gather, schema), "word-signs")
    first = np.zeros((3, GATES))
    first[0] = 1

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, opened = first.copy(), np.zeros(GATES)
        for frame in frames:
            for _, row in frame.iterrows():
                known = np.frombuffer(row["totals"], np.int64) > 1
                places = np.frombuffer(row["places"], np.int32)
                for some, signs, gates, unsure in _bits(row, depth):
                    unsure = unsure & known[places[some]]
                    inputs, gates = signs[:, unsure].astype(np.float32) / STEPS, gates[unsure]
                    for start in range(0, len(gates), 8192):
                        few, gate = inputs[:, start : start + 8192], gates[start : start + 8192]
                        margin = np.clip(np.einsum("ij,ij->j", weights[:, gate], few), -12, 12)
                        opened += _learn(weights, few, gate, 1 / (1 + np.exp(margin)))
        if opened.any():
            yield pd.DataFrame({"weights": [weights.tobytes()], "times": [opened.tobytes()]})

    lessons = found.where("own = 1").select("places", "pairs", "totals", "signs", "pair_signs")
    weights = _averaged(lessons.mapInPandas(learn, "weights binary, times binary"), first).astype(np.float32)

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                places, counts = np.frombuffer(row["places"], np.int32), np.frombuffer(row["counts"], np.int64)
                total, leaves = np.frombuffer(row["totals"], np.int64), np.frombuffer(row["leaves"], np.int64)
                left = total - row["own"]
                share = np.log10(np.maximum(left, 1) / np.maximum(leaves - row["own"], 1)) + np.log10(1 - new)
                likely = share[places]
                for some, signs, gates, unsure in _bits(row, depth):
                    margin = np.zeros(gates.shape, np.float32)
                    for own, sign in zip(weights, signs):
                        margin += own[gates] * sign
                    chance = np.log1p(np.exp(-np.clip(margin / STEPS, -12, 12)))
                    likely[some] -= np.where(unsure, chance, 0).sum(axis=0, dtype=np.float64) / np.log(10)
                spelled = np.log10(new) + np.frombuffer(row["scores"], np.float64)
                likely = np.where(left[places] > 0, likely, spelled[places])
                sums = np.zeros((3, len(places) + 1))
                np.cumsum(np.stack([(np.log10(total + 0.1) - base)[places], (total > 0)[places], likely]), axis=1, out=sums[:, 1:])
                stop = np.cumsum(counts)
                by_count, familiar, score = sums[:, stop] - sums[:, stop - counts]
                yield pd.DataFrame(
                    {
                        "doc_id": np.frombuffer(row["doc_ids"], np.int64),
                        "n_tokens": counts,
                        "n_known": familiar.round().astype(np.int64),
                        "train_tokens": seen,
                        "base_score": by_count,
                        "score": score,
                    }
                )

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = found.drop("block").mapInPandas(add, schema)
    return scored.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
