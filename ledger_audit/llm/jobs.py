"""Corpus jobs over a folder of Parquet tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm import (
    bit_mixing,
    exact_copies,
    language,
    metric_search,
    mixing,
    near_copies,
    near_vectors,
    packing,
    quality,
    repeats,
    toxicity,
    whitening,
    word_pieces,
)
from ledger_audit.llm import hard_negatives as negatives


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the row of its text that stays (largest ``doc_id``) and the group's size."""
    marked = exact_copies.mark_copies(_table(spark, tables_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the weighted mix takes from every document."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def tokenizer_path() -> str:
    """The lower-casing BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 2048 tokens.

    The session's Arrow batches are made shorter, so that workers hold fewer whole texts at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    pieces = word_pieces.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_path(), packing.WINDOW)
    return packing.pack_pieces(pieces.drop("ids"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links at a similarity of 0.8."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: its number's checksum falls in one of ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    found = language.detect_languages(docs, language.fit_field(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_contrast(docs, _table(spark, tables_dir, "labels").where(~held_out(5, 0)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the texts labelled good, and whether it is kept."""
    good = _table(spark, tables_dir, "labels").where("quality = 1")
    return quality.judge_quality(_table(spark, tables_dir, "documents"), good)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return metric_search.top_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every text is, beside a unigram baseline, learned from nine tenths of the documents."""
    docs = _table(spark, tables_dir, "documents")
    training = ~held_out(10, 0)
    scored = bit_mixing.score_texts(docs, training, bit_mixing.fit_mixer(docs.where(training)))
    return scored.withColumn("held_out", held_out(10, 0))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without passages of 400 bytes or more that occur elsewhere."""
    cleaned = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near vectors of other labels for every fiftieth embedding; a seventh of the labels is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, tables_dir, "embeddings").withColumn("label", moved)
    return negatives.mine_negatives(vectors, F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 32 leading components of all, scaled to variance one."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every embedding at a cosine of 0.9, and which one of each component is kept."""
    found = near_vectors.near_vectors(_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
