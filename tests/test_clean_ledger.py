"""What is left of the ledger, what is set aside, and how findings change in time."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from ledger_audit import operators as ops
from ledger_audit.plans import jobs
from tests.conftest import data_dir


def test_every_invoice_is_kept_or_set_aside(spark, scratch):
    tables, out = data_dir("odd"), os.path.join(scratch, f"clean-{uuid.uuid4().hex}")
    kept = jobs.clean_ledger(spark, tables, out)
    aside = spark.read.parquet(f"{out}/set_aside")
    numbers = lambda df: [r[0] for r in df.select("invoice_id").collect()]
    every = numbers(jobs.invoices_table(spark, tables).distinct())
    assert sorted(numbers(kept) + numbers(aside)) == sorted(set(every))
    assert ops.flag_duplicates(kept).isEmpty()
    assert ops.judge_invoices(kept).where("reason is not null").isEmpty()
    repeated = aside.where("reason = 'duplicate'")
    named = repeated.join(kept.select(F.col("invoice_id").alias("kept_invoice_id"), *[F.col(c).alias(f"k_{c}") for c in ("vendor", "amount", "date")]), "kept_invoice_id")
    same = named.where("vendor = k_vendor and amount = k_amount and date = k_date and kept_invoice_id < invoice_id")
    assert same.count() == repeated.count() > 0
    assert aside.where("reason = 'incomplete' and kept_invoice_id is not null").isEmpty()


def test_changes_follow_the_report(spark):
    tables = data_dir("sf0.001")
    ledger = jobs.invoices_table(spark, tables)
    cutoff = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    changes = ops.audit_changes(ledger, cutoff).toPandas()
    report = ops.risk_report(ledger).select("invoice_id", "risk_type").distinct().collect()
    current = changes[changes.status != "cleared"]
    assert set(zip(current.invoice_id, current.risk_type)) == {tuple(r) for r in report} and len(current) == len(report)
    late = {r[0] for r in ledger.where(F.col("loaded_at") >= F.lit(cutoff)).select("invoice_id").collect()}
    assert set(changes[changes.invoice_id.isin(late)].status) == {"new"}
    assert set(changes.status) == {"new", "open", "cleared"}
    assert not set(changes[changes.status == "cleared"].risk_type) & {"Duplicate", "Missing Data"}


def test_digits_ignore_sign_and_scale(spark):
    # made-up amounts for the test
    amounts = [0.052, -310.5, 7.0, 1e-7, 2.5e9, 0.0, None, float("nan"), float("inf")]
    table = spark.createDataFrame(list(enumerate(amounts)), "invoice_id long, amount double").withColumn("vendor", F.lit("A"))
    first = ops.vendor_digit_test(table).collect()
    assert first[0].digit_counts == [1, 1, 1, 0, 1, 0, 1, 0, 0] and first[0].n == 5
    turned = ops.vendor_digit_test(table.withColumn("amount", F.col("amount") * -10)).collect()
    assert [tuple(r) for r in turned] == [tuple(r) for r in first]


def test_months_without_invoices(spark):
    # made-up invoices for the test
    rows = [(1, "A", 0.1, "2024-01-31"), (2, "A", 0.2, "2024-01-01"), (2, "A", 0.2, "2024-01-01"), (3, "A", -5.0, "2025-01-15"), (4, "B", None, "2025-01-15")]
    spend = ops.vendor_monthly_spend(spark.createDataFrame(rows, "invoice_id long, vendor string, amount double, date string"))
    found = [tuple(r)[1:] for r in spend.orderBy("month").collect()]
    assert len(found) == 13 and found[0] == (dt.date(2024, 1, 1), 2, 0.3, None)
    assert found[1] == (dt.date(2024, 2, 1), 0, 0.0, None) and found[-1] == (dt.date(2025, 1, 1), 1, -5.0, 0.3)
