"""A third of the rows are copies of one invoice: sorts still spread the work."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledger_audit import operators as ops
from ledger_audit.operators.report import findings, sort_report
from ledger_audit.operators.rules import AuditContext

SCHEMA = "invoice_id long, vendor string, amount double, date string, description string, loaded_at timestamp"


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up ledger: 20,000 ordinary rows and 10,000 copies of one invoice
    t = dt.datetime(2025, 1, 1)
    rows = [(i, f"V{i % 97}", float(i % 1000), f"2025-01-{1 + i % 28:02d}", "x", t) for i in range(20_000)]
    rows += [(99_999, "Hot Vendor", 5000.0, "2025-01-15", "copy", t)] * 10_000
    return spark.createDataFrame(rows, SCHEMA).repartition(8)


@pytest.fixture()
def no_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def largest_share(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_report_sort_splits_copies(spark, skewed, no_coalescing):
    ctx = AuditContext(skewed)
    report = sort_report(findings(ctx.annotate(), skewed.columns))
    assert report.where(F.col("invoice_id") == 99_999).count() >= 10_000
    assert largest_share(report) < 0.5


def test_trend_sort_splits_copies(spark, skewed, no_coalescing):
    trend = ops.amount_trend(skewed, block_rows=5_000)
    assert trend.count() == 30_000
    assert largest_share(trend) < 0.5
