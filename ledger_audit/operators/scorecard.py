"""Where bad data comes from: exports and their findings traced back to the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.columns import FLAG_COLUMNS

FLAGS = tuple(FLAG_COLUMNS.values())


def source_system_scorecard(manifest: DataFrame, delivered: DataFrame, rejects: DataFrame, annotated: DataFrame) -> DataFrame:
    """Files and findings per source system, one row each; unlisted files share the row of the null system.

    ``manifest`` lists ``file_id`` and ``source_system``, ``delivered`` the ``file_id``
    of every file with lines, ``rejects`` the files not loaded and ``annotated`` the
    loaded records with their rule flags. Findings are counted per file first, so a
    system that holds most records is no task of its own.
    """
    listed = manifest.groupBy("file_id").agg(F.first("source_system").alias("source_system"))
    arrived = delivered.select("file_id").distinct().withColumn("arrived", F.lit(True))
    refused = rejects.select("file_id").distinct().withColumn("refused", F.lit(True))
    counts = {
        "n_records": F.count(F.lit(1)),
        **{flag.replace("is_", "n_", 1): F.count_if(F.col(flag)) for flag in FLAGS},
        "n_flagged": F.count_if(F.greatest(*FLAGS)),
    }
    records = annotated.groupBy("file_id").agg(*[count.alias(name) for name, count in counts.items()])
    files = listed.join(arrived, "file_id", "full").join(refused, "file_id", "left").join(records, "file_id", "left")
    return files.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("arrived").isNull()).alias("n_undelivered"),
        F.count_if(F.col("arrived") & F.col("refused")).alias("n_rejected"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
    )
