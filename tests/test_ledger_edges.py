"""Edges of loading, ingesting and auditing: odd CSV fields, late files, tables that change."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledger_audit import operators as ops
from ledger_audit.plans.ingest import ingest_new_exports
from ledger_audit.sources.invoices import validate_invoices
from ledger_audit.sources.ledger_exports import HEADER, load_exports

INVOICES = "invoice_id long, vendor string, amount double, date string, description string"


def export_lines(spark, files):
    rows = [(f, n, line) for f, lines in files.items() for n, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


def test_odd_fields_and_unclosed_quotes(spark):
    doubled = '""' * 50_000
    files = {
        1: [",Acme,10.5,2025-01-01,x"],
        2: [f'7,"{"a" * 100_000}",1,2025-01-01,"{doubled}"'],
        3: ['8,Acme,1,2025-01-01,"never closed', "9,Acme,1,2025-01-01,x"],
        4: ['"",Acme,,2025-01-01,'],
    }
    loaded = load_exports(export_lines(spark, files))
    rows = {r["file_id"]: r for r in loaded.records.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["invoice_id"] is None and rows[1]["vendor"] == "Acme" and rows[1]["amount"] == 10.5
    assert len(rows[2]["vendor"]) == 100_000 and rows[2]["description"] == '"' * 50_000
    assert rows[4]["amount"] is None
    assert rows[3]["description"] == "never closed\n9,Acme,1,2025-01-01,x"
    assert loaded.rejects.isEmpty()


def test_late_delivery_and_rejected_runs(spark, scratch):
    manifest = spark.createDataFrame([(1,), (2,), (3,)], "file_id long").withColumn("exported_at", F.current_timestamp())
    state = os.path.join(scratch, f"late-{uuid.uuid4().hex}")
    bad = {3: ["1,Acme,ten,2025-01-01,x"]}
    assert ingest_new_exports(spark, export_lines(spark, bad), manifest, state).count() == 0
    good = {1: ["1,Acme,1,2025-01-01,x"]}
    assert ingest_new_exports(spark, export_lines(spark, bad | good), manifest, state).count() == 1
    late = {2: ["2,Acme,1,2025-01-01,x"]}
    assert ingest_new_exports(spark, export_lines(spark, bad | good | late), manifest, state).count() == 2


def test_findings_follow_a_table_that_changes(spark, scratch):
    path = os.path.join(scratch, f"ledger-{uuid.uuid4().hex}")
    row = [(1, "Acme", 5.0, "2025-01-01", "x")]
    spark.createDataFrame(row, INVOICES).coalesce(1).write.parquet(path)
    assert ops.flag_duplicates(spark.read.parquet(path)).count() == 0
    assert ops.risk_report(spark.read.parquet(path)).where("risk_type like 'Dup%'").count() == 0
    spark.createDataFrame([(2, *row[0][1:])], INVOICES).coalesce(1).toPandas().to_parquet(f"{path}/part-added.parquet")
    assert ops.flag_duplicates(spark.read.parquet(path)).count() == 2
    assert ops.risk_report(spark.read.parquet(path)).where("risk_type like 'Dup%'").count() == 2


def test_column_names_and_types(spark):
    table = spark.createDataFrame([(1, "Acme", 5.0, "2025-01-01", "x"), (2, "ACME", 5.0, "2025-01-01", "x")], INVOICES)
    assert ops.risk_report(table.withColumn("cost.center", F.lit(1))).count() >= 0
    axis = ops.vendor_axis(table)
    assert sorted(map(tuple, axis.collect())) == [("ACME", 0), ("Acme", 1)]
    assert ops.vendor_date_matrix(table, axis).first()["counts"] == [1, 1]
    for name, kind in (("date", "date"), ("amount", "bigint")):
        with pytest.raises(ValueError, match=name):
            validate_invoices(table.withColumn(name, F.col(name).cast(kind)))
