"""Near copies by word-shingle similarity, found with MinHash signatures.

Every distinct shingle set gets a signature of minimum hashes, dealt to several
trees, and sets meet where they share a tree's first hashes. How many of them is
settled once for all sets: as many as leave two sets at the similarity wanted the
chance wanted to meet in some tree. Prefixes are not shortened match by match. Sets
that meet, directly or over others, form a candidate group; inside a group every
pair is compared exactly on the shingles themselves. Groups are cut into blocks,
and blocks are compared pair by pair in tasks of their own, so a huge group is
spread out and no pair is ever a row.

Edge cases: rows with the same shingles (so also exact copies) are one set; a
text of fewer words than a shingle is one shingle of all its words; texts without
words are alike to nothing. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.components import components
from ledger_audit.llm.staging import id_filter, may_hold, staged, texts
from ledger_audit.llm.words import MIX, shingles, split_words, text_slices, word_codes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 24
DEEPEST = 8
RECALL = 0.999
BLOCK = 1024
TASK_SETS = 2000
SLICE_CHARS = 2_000_000


def prefix_depth(similarity: float, recall: float, trees: int = TREES, deepest: int = DEEPEST) -> int:
    """The longest prefix at which sets of this similarity still meet in some tree often enough."""
    depth = deepest
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def tree_keys(sets: list[np.ndarray], depth: int, trees: int = TREES) -> np.ndarray:
    """For each set, the code of its ``depth`` first minimum hashes in every tree."""
    draw = np.random.default_rng(20_011)
    factors = draw.integers(1, 1 << 32, (trees * depth, 1), dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, (trees * depth, 1), dtype=np.uint32)
    place = np.arange(1, depth + 1, dtype=np.uint64) * MIX
    keys = np.empty((len(sets), trees), np.uint64)
    for row, codes in enumerate(sets):
        high, low = (codes >> np.uint64(32)).astype(np.uint32), codes.astype(np.uint32)
        least = np.full(trees * depth, np.iinfo(np.uint32).max, np.uint32)
        for i in range(0, len(codes), 1024):
            part = high[i : i + 1024] * factors
            part ^= low[i : i + 1024] + shifts
            part *= np.uint32(0x85EBCA6B)
            np.minimum(least, part.min(axis=1), out=least)
        by_tree = (least.reshape(trees, depth).astype(np.uint64) + np.uint64(1)) * place
        keys[row] = (by_tree ^ (by_tree >> np.uint64(29))).sum(axis=1) * MIX + np.arange(trees, dtype=np.uint64)
    return keys


def _sets(words: int, texts: list[str]) -> list[np.ndarray]:
    tokens = split_words(texts)
    return shingles(word_codes(tokens.words)[tokens.at], tokens.counts, words)


def _signatures(docs: DataFrame, words: int, depth: int) -> DataFrame:
    """``doc_id``, ``set_key`` (a digest of the shingle set) and ``prefixes`` (one code per tree)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in text_slices(batches, SLICE_CHARS):
            sets = _sets(words, some)
            full = np.array([len(s) > 0 for s in sets])
            keys = tree_keys([s for s in sets if len(s)], depth).view(np.int64)
            digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
            ends = np.concatenate(([0], np.cumsum(full))).astype(np.int32) * TREES
            columns = [rows.column("doc_id"), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, keys.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_key", "prefixes"])

    return texts(docs).mapInArrow(sign, "doc_id long, set_key binary, prefixes array<long>")


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest index each row of a symmetric link matrix reaches."""
    root = np.arange(len(linked), dtype=np.int32)
    while True:
        reach = np.where(linked, root[None, :], np.int32(len(root))).min(axis=1, initial=len(root))
        lower = np.minimum(root, reach)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    codes, places = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(places, minlength=len(codes)) > 1
    column = np.cumsum(common) - 1
    keep = common[places]
    owner, places = owner[keep], column[places[keep]]
    order = np.argsort(places, kind="stable")
    owner, places = owner[order], places[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(places, (start, start + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], places[a:b] - start] = 1
        shared += has @ has.T
    return shared


def _compare(similarity: float):
    """Exact links inside the groups of one task: per set, linked documents and a root to join."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        across = rows["low"].iloc[0] != rows["high"].iloc[0]
        for _, group in rows.drop_duplicates("set_id").groupby("root", sort=False):
            ids = group["set_id"].to_numpy()
            order = np.argsort(ids)
            ids, blocks = ids[order], group["block"].to_numpy()[order]
            copies = group["copies"].to_numpy()[order]
            sets = [np.frombuffer(s, np.uint64) for s in group["codes"].iloc[order]]
            sizes = np.array([len(s) for s in sets], np.float32)
            shared = _shared(sets)
            linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
            np.fill_diagonal(linked, False)
            if across:
                linked &= blocks[:, None] != blocks[None, :]
            found.append(pd.DataFrame({"u": ids, "v": ids[_roots(linked)], "links": [int(copies[row].sum()) for row in linked]}))
        return pd.concat(found)

    return compare


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, words: int = SHINGLE_WORDS, recall: float = RECALL) -> DataFrame:
    """One row per document: its class and how many documents it is linked to.

    Columns: ``doc_id``; ``class_id``, the smallest ``doc_id`` reached over links;
    ``n_links``, the other documents whose shingle sets are at least
    ``similarity`` alike; ``set_id``, the smallest ``doc_id`` with the same set.
    """
    signed = staged(_signatures(docs, words, prefix_depth(similarity, recall)), "signatures")
    sets = staged(
        signed.where("set_key is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")
        ),
        "shingle-sets",
    )
    leaves = sets.select("set_id", F.explode("prefixes").alias("prefix"))
    branches = leaves.groupBy("prefix").agg(F.min("set_id").alias("v"), F.count("*").alias("n")).where("n > 1")
    candidates = components(leaves.join(branches, "prefix").select(F.col("set_id").alias("u"), "v"))
    candidates = staged(candidates.join(sets.select("set_id", "copies"), F.col("node") == F.col("set_id")), "candidates")

    blocks = candidates.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    tasks = 1 + candidates.count() // TASK_SETS
    placed = candidates.join(blocks, "root").select(
        "set_id", "root", "copies", "blocks", F.pmod(F.xxhash64("set_id"), "blocks").alias("block")
    )

    bits = docs.sparkSession.sparkContext.broadcast(id_filter(placed.select("set_id")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(pa.array(may_hold(bits.value, batch.column("set_id").to_numpy())))
            for rows, some in text_slices(iter([wanted]), SLICE_CHARS):
                codes = pa.array([s.tobytes() for s in _sets(words, some)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("set_id"), codes], ["set_id", "codes"])

    named = texts(docs.where("doc_id is not null")).withColumnRenamed("doc_id", "set_id")
    coded = named.mapInArrow(encode, "set_id long, codes binary").join(placed, "set_id")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    paired = coded.select("*", other).select(
        "*",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(tasks))).alias("task"),
    )
    compared = staged(
        paired.groupBy("blocks", "task", "low", "high").applyInPandas(_compare(similarity), "u long, v long, links long"),
        "links",
    )
    classes = components(compared)
    links = compared.groupBy("u").agg(F.sum("links").alias("links"))
    named = (
        sets.select("set_key", "set_id", "copies")
        .join(links, F.col("set_id") == F.col("u"), "left")
        .join(classes, F.col("set_id") == F.col("node"), "left")
        .select(
            "set_key",
            "set_id",
            F.coalesce("root", "set_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return signed.join(named, "set_key", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("set_id", "doc_id").alias("set_id"),
    )


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that name their class, all columns unchanged: one document of each class."""
    dropped = staged(near_copies(docs, **options).where("doc_id <> class_id").select("doc_id"), "dropped-near-copies")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
