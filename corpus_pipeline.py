"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, sf_dir)`` that works on all rows the
stage before it kept. Stages write Parquet, so a run can be taken up again from
the last one that finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.llm import exact_copies, language, mixing, near_copies, packing, word_pieces
from ledger_audit.llm.jobs import held_out, tokenizer_path
from ledger_audit.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in no known language (null, or without a letter)."""
    return language.drop_unreadable(docs, language.fit_field(docs.where(~held_out(4, 2))))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the latest document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources come near their target weights."""
    return mixing.draw_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in windows of 2048.

    A row carries up to a window of ids, so the session's Arrow batches are made
    shorter to keep them within a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return packing.pack_pieces(word_pieces.token_pieces(docs, tokenizer_path(), packing.WINDOW))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
