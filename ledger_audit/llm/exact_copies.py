"""Exact duplicate removal over an extendible-hash index kept on shared files.

The index holds one entry per distinct text, filed by the leading bits of the
text's 64-bit hash. A directory maps those bits to buckets: it doubles while a
bucket is overfull, and buckets that need fewer bits stay shared. Each bucket is
written by the task that owns its key range. Texts whose hashes collide form a
chain; rows are matched within a chain by their bytes, never by hash alone.

Edge cases: a null text is the empty text; rows without ``doc_id`` can be copies
but are never the row that stays while a numbered copy exists; rows repeating
both ``doc_id`` and text stay or go together; an empty table gives an empty
result. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.staging import staged, texts

BUCKET_CAPACITY = 20_000
KEY_BITS = 63


def _leading_bits(depth) -> F.Column:
    """The first ``depth`` of a key's 63 usable bits."""
    return F.expr(f"shiftrightunsigned(key << 1, 64 - {depth})") if depth else F.lit(0).cast("long")


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """The directory over distinct ``keys``: ``slot``, ``bucket``, ``depth``; and its bit count.

    ``bucket`` numbers a bit prefix of any length uniquely (a leading one, then
    the prefix), so buckets of different depth never share a number.
    """
    total = keys.count()
    depth = max(0, math.ceil(math.log2(max(1, total) / capacity)))
    while True:
        slots = keys.groupBy(_leading_bits(depth).alias("slot")).agg(F.count("*").alias("entries"))
        fullest = slots.agg(F.max("entries")).first()[0] or 0
        if fullest <= capacity or depth == KEY_BITS:
            break
        depth += 1
    prefixes = slots.select(
        "slot", "entries", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")
    ).withColumn("bucket", F.expr(f"(1L << depth) + (slot >> ({depth} - depth))"))
    loads = prefixes.groupBy("bucket").agg(F.sum("entries").alias("load"))
    fits = prefixes.join(loads, "bucket").where((F.col("load") <= capacity) | (F.col("depth") == depth))
    directory = fits.groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("home"))
    return directory.select("slot", "home.bucket", "home.depth"), depth


def text_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, DataFrame]:
    """The index of distinct texts, and the key of every row.

    Index: ``bucket``, ``key``, ``text_sha256``, ``keep_id`` (largest ``doc_id``
    of the text) and ``group_size``. Keys: ``doc_id``, ``key``, ``text_sha256``.
    """
    rows = texts(docs).withColumn("key", F.xxhash64("text"))
    keys = staged(rows.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text-keys")
    counts = keys.groupBy("key").agg(F.count("*").alias("n"))
    repeated = staged(counts.where("n > 1").select("key"), "repeated-keys")
    chains = (
        rows.join(repeated, "key", "left_semi")
        .groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    single = keys.join(repeated, "key", "left_anti").select(
        "key", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    entries = staged(chains.unionByName(single), "text-entries")
    directory, depth = bucket_directory(entries.select("key"), capacity)
    filed = entries.withColumn("slot", _leading_bits(depth)).join(directory, "slot").drop("slot", "depth")
    index = staged(filed.repartition("bucket"), "text-index", partition_by=("bucket",))
    return index, keys


def mark_copies(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per document: which row of its text stays, and whether this is it.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``,
    ``bucket`` (of the index entry).
    """
    index, keys = text_index(docs, capacity)
    return keys.join(index, ["key", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "bucket",
    )


def drop_copies(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged."""
    dropped = mark_copies(docs, capacity).where(~F.col("kept")).select("doc_id")
    dropped = staged(dropped, "dropped-copies")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
