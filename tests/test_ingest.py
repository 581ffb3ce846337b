"""Incremental ingest: stop after one batch, resume, end with every file once."""

from __future__ import annotations

import os

from ledger_audit.plans.ingest import ingest_new_exports
from ledger_audit.sources.ledger_exports import load_exports
from tests.conftest import data_dir, same_bag


def test_resume_loads_each_file_once(spark, scratch):
    tables = data_dir("sf0.01")
    lines = spark.read.parquet(f"{tables}/ledger_lines.parquet")
    manifest = spark.read.parquet(f"{tables}/ledger_files.parquet")
    state = os.path.join(scratch, "ingest-state")
    first = ingest_new_exports(spark, lines, manifest, state, files_per_batch=2, max_batches=1)
    partial = first.count()
    final = ingest_new_exports(spark, lines, manifest, state, files_per_batch=2)
    again = ingest_new_exports(spark, lines, manifest, state, files_per_batch=2)
    listed = manifest.select("file_id").distinct()
    want = load_exports(lines.join(listed, "file_id", "left_semi"), manifest).records
    exported = manifest.dropDuplicates(["file_id"]).select("file_id", "exported_at")
    want = want.join(exported, "file_id")
    key = ["file_id", "line_no"]
    assert 0 < partial < final.count()
    assert final.count() == want.count() == again.count()
    assert final.select(*key).distinct().count() == final.count()
    cols = final.columns
    assert same_bag(final.collect(), want.select(*cols).collect())
