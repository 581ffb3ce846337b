"""Incremental loading of newly listed CSV exports into a ledger table.

State lives in a folder of Parquet tables beside the target:

``plan``
    Every listed file once, with the batch it belongs to. New files get new
    batch numbers after the largest planned one, in ``exported_at`` order then
    ``file_id``: the new files are range-partitioned in that order into runs
    of about ``files_per_batch`` files and each run is a batch. A planned batch never changes, so a batch that was cut off is
    redone with exactly the same files.
``done``
    One row per finished batch, written after the batch's rows.
``rejects``
    Rejected files of each batch, as in the export loader.
``missing``
    Files that were listed but not delivered when a run looked for them. An entry
    is void once its file is in the plan (see :func:`files_not_loaded`).
``ledger``
    The loaded records with their file's ``exported_at``, partitioned by batch.

A batch overwrites only its own partition (dynamic partition overwrite), so
redoing it after a stop cannot load a file twice, and batches run in order
until none is left, so no file is skipped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.session import checkpoint_root, path_exists, scratch_path
from ledger_audit.sources.ledger_exports import load_exports

FILES_PER_BATCH = 100
LEDGER_SCHEMA = (
    "file_id long, line_no long, invoice_id long, vendor string, amount double, "
    "date string, description string, exported_at timestamp, batch long"
)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _extend_plan(spark: SparkSession, manifest: DataFrame, state: str, files_per_batch: int) -> DataFrame:
    plan_path = f"{state}/plan"
    plan = _read_or_empty(spark, plan_path, "file_id long, exported_at timestamp, batch long")
    listed = manifest.groupBy("file_id").agg(F.min("exported_at").alias("exported_at"))
    new = listed.join(plan.select("file_id"), "file_id", "left_anti")
    start = plan.agg(F.max("batch")).first()[0]
    start = -1 if start is None else int(start)
    count = new.count()
    if count == 0:
        return plan
    # Range partitions of the new files in (exported_at, file_id) order are
    # consecutive runs of about files_per_batch files; each becomes a batch.
    runs = max(1, math.ceil(count / files_per_batch))
    ordered = new.repartitionByRange(runs, "exported_at", "file_id")
    added = ordered.select(
        "file_id",
        "exported_at",
        (F.lit(start + 1) + F.spark_partition_id()).cast("long").alias("batch"),
    )
    added.write.mode("append").parquet(plan_path)
    return spark.read.parquet(plan_path)


def ingest_new_exports(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    state: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    max_batches: int | None = None,
) -> DataFrame:
    """Load every listed and delivered file not yet loaded; return the ledger.

    All pending files are parsed in one pass. A listed file without lines stays
    open until it is delivered.

    ``lines`` are the export lines (``file_id``, ``line_no``, ``line``),
    ``manifest`` the listed files (``file_id``, ``exported_at``). Files with
    lines that are not listed are not loaded. ``max_batches`` stops the run
    early, as a stop would; the next call resumes where it ended.
    """
    delivered = manifest.join(lines.select("file_id").distinct(), "file_id", "left_semi")
    plan = _extend_plan(spark, delivered, state, files_per_batch)
    done = _read_or_empty(spark, f"{state}/done", "batch long")
    known = _read_or_empty(spark, f"{state}/missing", "file_id long")
    missing = manifest.select("file_id").distinct().join(delivered, "file_id", "left_anti").join(known, "file_id", "left_anti")
    missing.write.mode("append").parquet(f"{state}/missing")
    todo = plan.select("batch").distinct().join(done, "batch", "left_anti")
    pending = sorted(r.batch for r in todo.collect())
    if max_batches is not None:
        pending = pending[:max_batches]
    if pending:
        checkpoint_root(spark)
        files = plan.where(F.col("batch").isin(pending))
        loaded = load_exports(lines.join(files, "file_id", "left_semi"), stage=True)
        for rows, name in ((loaded.records.join(files, "file_id"), "ledger"), (loaded.rejects.join(files, "file_id"), "rejects")):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{state}/{name}")
        spark.createDataFrame([(b,) for b in pending], "batch long").write.mode("append").parquet(f"{state}/done")
    return _read_or_empty(spark, f"{state}/ledger", LEDGER_SCHEMA).select(
        "file_id", "line_no", "invoice_id", "vendor", "amount", "date", "description", "exported_at"
    )


def files_not_loaded(spark: SparkSession, state: str) -> DataFrame:
    """Every file that the runs so far could not load: ``file_id``, ``reason`` and first bad ``line_no``."""
    rejects = _read_or_empty(spark, f"{state}/rejects", "file_id long, reason string, line_no long").select("file_id", "reason", "line_no")
    plan = _read_or_empty(spark, f"{state}/plan", "file_id long").select("file_id")
    missing = _read_or_empty(spark, f"{state}/missing", "file_id long").join(plan, "file_id", "left_anti")
    return rejects.unionByName(missing.withColumns({"reason": F.lit("missing"), "line_no": F.lit(None).cast("long")}))


def ingest_ledger_folder(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Ingest every listed export of a ledger folder into the ledger under ``state``."""
    lines = spark.read.parquet(f"{tables}/ledger_lines.parquet")
    manifest = spark.read.parquet(f"{tables}/ledger_files.parquet")
    return ingest_new_exports(spark, lines, manifest, state or scratch_path(spark, "ingest"))
