"""Fault seeding: reproducible draws, planted rows caught by the rules."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledger_audit import operators as ops
from ledger_audit.functions.draws import uniform_draw
from tests.conftest import data_dir, same_bag


@pytest.fixture(scope="module")
def invoices(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/invoices.parquet")


def test_draw_matches_md5_definition(spark):
    df = spark.createDataFrame([(1,), (12345,), (7000000003,)], "invoice_id long")
    got = [r.u for r in df.select(uniform_draw(42, "amount", "invoice_id").alias("u")).collect()]
    for (i,), u in zip([(1,), (12345,), (7000000003,)], got):
        want = int(hashlib.md5(f"42:amount:{i}".encode()).hexdigest()[:8], 16) / 2**32
        assert u == want


def test_missing_injection_ignores_partitioning(invoices):
    a = ops.inject_missing(invoices.repartition(1)).collect()
    b = ops.inject_missing(invoices.repartition(9)).collect()
    assert same_bag(a, b)


def test_duplicates_are_new_numbers_and_flagged(invoices):
    out = ops.inject_duplicates(invoices)
    top = invoices.agg(F.max("invoice_id")).first()[0]
    new = out.where(F.col("invoice_id") > top)
    assert new.count() == 150
    assert sorted(r.invoice_id for r in new.collect()) == list(range(top + 1, top + 151))
    flagged = ops.flag_duplicates(out).join(new.select("invoice_id"), "invoice_id", "left_semi")
    assert flagged.select("invoice_id").distinct().count() == 150


def test_outliers_are_in_range(invoices):
    out = ops.inject_outliers(invoices)
    top = invoices.agg(F.max("invoice_id")).first()[0]
    amounts = [r.amount for r in out.where(F.col("invoice_id") > top).collect()]
    assert len(amounts) == 50
    assert all(80000 <= a <= 200000 and round(a, 2) == a for a in amounts)


def test_seed_faults_marks_rows_and_recall(invoices):
    seeded = ops.seed_faults(invoices)
    counts = {r.fault: r["count"] for r in seeded.groupBy("fault").count().collect()}
    assert counts["duplicate"] == 150 and counts["outlier"] == 50 and counts["missing"] > 0
    assert seeded.count() == invoices.count() + 200
    recall = {r.fault: (r.planted, r.caught, r.recall) for r in ops.fault_recall(seeded).collect()}
    assert recall["duplicate"][0] == 150 and recall["duplicate"][1] == 150
    assert recall["missing"][2] == 1.0
    assert recall["outlier"][1] == 50
