"""Removal of long passages that occur more than once, in any documents.

Every byte covered by a ``LENGTH``-byte string that also starts somewhere else is
removed, exactly as if all suffixes had been sorted and neighbours compared. Only
a sample of suffixes takes part, though: each string of that length is tied to an
anchor, the position inside it whose next bytes have the least hash, and equal
strings have equal anchors. A run of strings with one anchor is first compared as
a whole; only where runs share an anchor's bytes and a good many next to them without
being equal, at the ends of repeated passages, are single strings counted.

Edge cases: a null text is empty; shorter texts lose nothing; matches never cross
documents but may overlap each other; repeated ``doc_id`` values are not expected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.code_counts import CODES_IN_A_PART, PACKED, pack, totals
from ledger_audit.llm.staging import discard, id_filter, may_hold, staged, texts
from ledger_audit.llm.words import give_back_memory, mixed, text_slices

LENGTH = 400
GRAM = 32
#: A string holds at least this many bytes on one side of its anchor.
SIDE = (LENGTH - GRAM) // 2
SLICE_CHARS = 500_000
#: Characters of texts whose single strings are counted as one block.
BLOCK_CHARS = 1_500_000
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)


class Strings:
    """Codes of equally long strings at any place of some bytes."""

    def __init__(self, data: bytes):
        values = LETTERS[np.frombuffer(data, np.uint8)]
        powers = np.full(len(values) + 1, STEP)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:-1], dtype=np.uint64)])
        self.back = np.full(len(values) + 1, BACK)
        self.back[0] = 1
        np.cumprod(self.back, out=self.back)

    def codes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mixed((self.sums[starts + length] - self.sums[starts]) * self.back[starts])


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[: len(values) - width + 1], behind[width - 1 : len(values)])


def anchored_runs(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Runs of strings with one anchor: document, first and last start, the anchor's code, a digest of all bytes.

    Before the digest come the codes of the ``SIDE`` bytes before and behind the anchor, 0
    where no string of the run holds them all. Every string holds one of the two.
    """
    data = b"".join(documents)
    sizes = np.fromiter(map(len, documents), np.int64, len(documents))
    if len(data) < LENGTH:
        return (*(np.zeros(0, np.int64) for _ in range(6)), [])
    strings = Strings(data)
    grams = strings.codes(np.arange(len(data) - GRAM + 1), GRAM)
    place = np.arange(len(grams), dtype=np.uint64)
    anchors = (_least_ahead((grams >> np.uint64(32) << np.uint64(32)) | place, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = np.repeat(np.cumsum(sizes) - sizes, np.maximum(sizes - LENGTH + 1, 0))
    owner = np.repeat(np.arange(len(sizes)), np.maximum(sizes - LENGTH + 1, 0))
    starts = begin + np.arange(len(owner)) - np.searchsorted(owner, owner)
    own = anchors[starts]
    first = np.flatnonzero(np.r_[True, (np.diff(own) != 0) | (np.diff(owner) != 0)]) if len(own) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(own)][: len(first)] - 1
    low, high = starts[first], starts[last]
    at = own[first]
    behind = at + GRAM
    sides = [
        np.where(held, strings.codes(np.where(held, start, 0), SIDE).view(np.int64), 0)
        for start, held in ((at - SIDE, low <= at - SIDE), (behind, behind + SIDE <= high + LENGTH))
    ]
    view = memoryview(data)
    digests = [hashlib.blake2b(view[a : b + LENGTH], digest_size=16).digest() for a, b in zip(low.tolist(), high.tolist())]
    return owner[first], low - begin[first], high - begin[first], grams[at].view(np.int64), *sides, digests


def _runs(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in text_slices(batches, SLICE_CHARS):
            owner, *numbers, digests = anchored_runs([t.encode("utf-8", "surrogatepass") for t in some])
            columns = [rows.column("doc_id").take(pa.array(owner)), *map(pa.array, numbers), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "low", "high", "gram", "before", "behind", "whole"])

    return texts(docs).mapInArrow(find, "doc_id long, low long, high long, gram long, before long, behind long, whole binary")


def _texts_of(docs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that may be among the listed ones, few others with them, and all the rest.

    Only the first need to be shuffled to join the list.
    """
    bits = docs.sparkSession.sparkContext.broadcast(id_filter(listed.select("doc_id")))

    def part(wanted: bool) -> DataFrame:
        def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_hold(bits.value, batch.column("doc_id").fill_null(0).to_numpy()) == wanted))

        return texts(docs).mapInArrow(thin, "doc_id long, text string")

    return part(True), part(False)


def _single_strings(docs: DataFrame, open_runs: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``doc_id``, ``low``, ``high``: starts of strings of the given runs that occur in two of them or more.

    Also returns the staged tables that these rows are read from.
    """
    per_document = open_runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("runs"))
    per_document = staged(per_document, "open-runs")
    parts = 1 + (open_runs.agg(F.sum(F.col("high") - F.col("low") + 1)).first()[0] or 0) // CODES_IN_A_PART

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows, some in text_slices(batches, BLOCK_CHARS):
            codes, spans = [], []
            for doc_id, text, runs in zip(rows.column("doc_id").to_pylist(), some, rows.column("runs").to_pylist()):
                own = np.concatenate([np.arange(r["low"], r["high"] + 1) for r in runs])
                codes.append(Strings(text.encode("utf-8", "surrogatepass")).codes(own, LENGTH))
                spans += [(doc_id, r["low"], r["high"]) for r in runs]
            distinct, place, uses = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
            head = {"block": block, "part": -1, "runs": np.array(spans, np.int64).tobytes(), "places": place.astype(np.int32).tobytes()}
            yield pa.RecordBatch.from_pylist([head, *pack(block, distinct, uses, parts)], schema=arrow)
            block += 1

    schema = f"{PACKED}, runs binary, places binary"
    arrow = pa.schema([(n, pa.int64() if n in ("block", "part") else pa.binary()) for n in [c.split()[0] for c in schema.split(", ")]])
    wanted = _texts_of(docs, per_document)[0].join(per_document, "doc_id")
    blocks = staged(wanted.mapInArrow(prepare, schema), "string-blocks")

    def spans(head: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        row = head.iloc[0]
        total = np.frombuffer(b"".join(parts.sort_values("part")["totals"]), np.int64)
        again = total[np.frombuffer(row["places"], np.int32)] > 1
        doc_ids, low, high = np.frombuffer(row["runs"], np.int64).reshape(-1, 3).T
        sizes = high - low + 1
        start = (np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes))[again]
        owner = np.repeat(doc_ids, sizes)[again]
        breaks = np.flatnonzero((np.diff(owner) != 0) | (np.diff(start) != 1)) + 1
        first, last = np.r_[0, breaks][: len(owner)], np.r_[breaks, len(owner)][: len(owner)] - 1
        give_back_memory()
        return pd.DataFrame({"doc_id": owner[first], "low": start[first], "high": start[last]})

    heads = blocks.where("part < 0").select("block", "runs", "places")
    counted = totals(blocks.where("part >= 0").select("block", "part", "codes", "uses"))
    found = heads.groupBy("block").cogroup(counted.groupBy("block")).applyInPandas(spans, "doc_id long, low long, high long")
    return found, [per_document, blocks]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages.

    Columns: ``doc_id``, ``kept`` (the bytes left), ``n_bytes`` (before),
    ``n_removed``, ``n_spans`` (removed runs).
    """
    every = staged(_runs(docs), "anchored-runs")
    again = every.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    runs = staged(every.join(again, "gram"), "shared-runs")  # the others repeat nothing
    discard(every)
    kinds = runs.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "low", "high", "before", "behind")).alias("one"))
    kinds = staged(kinds, "run-kinds")
    sides = F.array(*[F.struct(F.lit(c).alias("side"), F.col(f"one.{c}").alias("code")) for c in ("before", "behind")])
    beside = kinds.select("gram", "one.doc_id", "one.low", "one.high", F.explode(sides).alias("beside")).where("beside.code <> 0")
    unlike = beside.groupBy("gram", "beside").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram", "beside")
    open_runs = staged(beside.join(unlike, ["gram", "beside"]).select("doc_id", "low", "high").distinct(), "unlike-runs")
    equal = runs.join(kinds.where("n > 1").select("gram", "whole"), ["gram", "whole"]).select("doc_id", "low", "high")
    single, used = _single_strings(docs, open_runs)
    found = equal.unionByName(single)
    spans = staged(found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("spans")), "repeats")
    for table in (runs, kinds, open_runs, *used):
        discard(table)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in text_slices(batches, SLICE_CHARS):
            kept, sizes, removed, counts = [], [], [], []
            for text, spans in zip(some, rows.column("spans").to_pylist()):
                data, end, parts, n = text.encode("utf-8", "surrogatepass"), 0, [], 0
                for span in spans or []:
                    if span["low"] > end or not n:
                        parts.append(data[end : span["low"]])
                        n += 1
                    end = max(end, span["high"] + LENGTH)
                kept.append(b"".join([*parts, data[end:]]))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                counts.append(n)
            columns = [rows.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, counts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    listed, others = _texts_of(docs, spans)
    whole = others.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return listed.join(spans, "doc_id", "left").select(*whole.columns).unionByName(whole).mapInArrow(cut, schema)
