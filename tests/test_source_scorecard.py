"""Exports and findings per source system, and what audits and ingests leave on record."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from ledger_audit.plans import audit, ingest
from ledger_audit.sources.ledger_exports import HEADER
from tests.conftest import data_dir


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def test_scorecard_adds_up(spark):
    tables = data_dir("odd")
    card = audit.source_system_scorecard(spark, tables).toPandas()
    loaded = audit.load_ledger(spark, tables)
    found = audit.audit_from_csv_exports(spark, tables)
    assert card.n_records.sum() == loaded.records.count()
    rules = ["n_duplicate", "n_anomaly", "n_missing", "n_high_frequency", "n_amount_deviation"]
    assert card[rules].to_numpy().sum() == found.count()
    assert card.n_flagged.sum() == found.select("file_id", "line_no").distinct().count()
    reasons = {r[0]: r[1] for r in loaded.rejects.groupBy(F.col("reason") == "missing").count().collect()}
    assert card.n_undelivered.sum() == reasons.get(True, 0) and card.n_rejected.sum() == reasons.get(False, 0)
    lines, manifest = (spark.read.parquet(f"{tables}/{t}.parquet").select("file_id") for t in ("ledger_lines", "ledger_files"))
    assert card.n_files.sum() == lines.union(manifest).distinct().count()
    assert card.source_system.is_unique


def test_malformed_dates_are_recorded(spark, scratch):
    # made-up invoices, two with a day that does not exist
    rows = [(1, "A", 1.0, "2025-02-30", "x"), (2, "B", 2.0, "2025-02-30", "y"), (3, "B", 2.0, "2025-02-03", None)]
    table = spark.createDataFrame(rows, "invoice_id long, vendor string, amount double, date string, description string")
    out = fresh(scratch, "dates")
    try:
        audit.run_audit(table, out)
        raise AssertionError("the run did not stop")
    except audit.MalformedDateError as stopped:
        assert "2025-02-30" in str(stopped)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/malformed_dates").collect()] == [("2025-02-30", 2)]
    assert not os.path.exists(f"{out}/amount_trend") and not os.path.exists(f"{out}/vendor_date_density")
    report = spark.read.option("header", "true").csv(f"{out}/{audit.REPORT_FILE}")
    assert report.columns[-1] == "risk_type" and report.count() > 0


def test_missing_files_are_recorded_until_they_arrive(spark, scratch):
    manifest = spark.createDataFrame([(1,), (2,), (3,)], "file_id long").withColumn("exported_at", F.current_timestamp())
    state = fresh(scratch, "missing")

    def run(files):
        rows = [(f, n, line) for f in files for n, line in enumerate([HEADER, f"{f},A,{files[f]},2025-01-01,x"], 1)]
        ingest.ingest_new_exports(spark, spark.createDataFrame(rows, "file_id long, line_no long, line string"), manifest, state)
        return sorted(tuple(r) for r in ingest.files_not_loaded(spark, state).collect())

    assert run({1: "1.0"}) == [(2, "missing", None), (3, "missing", None)]
    assert run({1: "1.0", 2: "ten"}) == [(2, "bad_amount", 2), (3, "missing", None)]
    assert run({1: "1.0", 2: "ten", 3: "3"}) == [(2, "bad_amount", 2)]
