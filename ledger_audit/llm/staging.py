"""Intermediate tables written to the shared working folder and read back.

A table written once cuts the lineage of what follows: an executor lost later
costs one task's reread, not a recomputation from the source.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.session import scratch_path


#: Folders this process wrote, by their unique names.
_WRITTEN: dict[str, str] = {}


def staged(df: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written as Parquet under the shared working folder and read back."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    _WRITTEN[path.rsplit("/", 1)[-1]] = path
    schema = df.select([c for c in df.columns if c not in partition_by] + list(partition_by)).schema
    return spark.read.schema(schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Deletes the files of a table from :func:`staged` that nothing will read any more."""
    jvm, hadoop = table.sparkSession.sparkContext._jvm, table.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for name in {file.rsplit("/", 2)[-2] for file in table.inputFiles()} & _WRITTEN.keys():
        path = jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(name))
        path.getFileSystem(hadoop).delete(path, True)


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row, a null text read as the empty text."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def own_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, bound to it, so that a join adds no ambiguity."""
    return [df[f"`{c}`"] for c in df.columns]


FILTER_BITS = 23


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit map of fixed size (1 MB) over the first column, an integer one, modulo the map's bits.

    It thins out rows before a join whose other side is a part of the ids:
    :func:`may_hold` passes every listed id and few others.
    """
    bit = F.pmod(F.col(ids.columns[0]), F.lit(1 << FILTER_BITS))
    words = ids.select(bit.alias("bit")).selectExpr("bit >> 6 AS word", "1L << int(bit & 63) AS mask")
    rows = words.groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[rows["word"].to_numpy(np.int64)] = rows["mask"].to_numpy(np.int64)
    return bits


def may_hold(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id may be among those the bit map was made of."""
    bit = ids % (len(bits) * 64)
    return (bits[bit >> 6] >> (bit & 63)) & 1 == 1
