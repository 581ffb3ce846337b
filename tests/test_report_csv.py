"""Writing the report as one CSV file and reading it back."""

from __future__ import annotations

import csv
import datetime as dt
import os

from ledger_audit.plans.audit import run_audit
from ledger_audit.sources.report_csv import read_report_csv, write_report

SCHEMA = "invoice_id long, vendor string, amount double, description string, loaded_at timestamp"


def test_round_trip_keeps_values_and_order(spark, scratch):
    # made-up rows with awkward text for the test
    rows = [
        (3, " Lead space", 12345678.9, 'say "hi", ok', dt.datetime(2025, 1, 2, 3, 4, 5, 678901)),
        (1, "trail space  ", -0.1, "two\nlines", dt.datetime(2025, 1, 2, 3, 4, 5, 1)),
        (2, "Straße €", None, "", dt.datetime(2026, 7, 1)),
        (4, None, 1e-7, None, dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    ]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).orderBy("invoice_id")
    path = write_report(df, os.path.join(scratch, "report.csv"))
    assert os.path.isfile(path)
    with open(path, newline="", encoding="utf-8") as fh:
        parsed = list(csv.reader(fh))
    assert parsed[0] == ["invoice_id", "vendor", "amount", "description", "loaded_at"]
    assert [r[0] for r in parsed[1:]] == ["1", "2", "3", "4"]
    back = [tuple(r) for r in read_report_csv(spark, path, df.schema).collect()]
    want = [tuple(r) for r in df.collect()]
    want = [r if r[3] != "" else r[:3] + (None,) + r[4:] for r in want]
    assert back == want


def test_empty_report_writes_nothing(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    target = os.path.join(scratch, "empty.csv")
    assert write_report(df, target) is None
    assert not os.path.exists(target)


def test_one_file_is_read_by_many_tasks(spark, scratch):
    # made-up descriptions with newlines and quotes for the test
    words = ["plain", "two\nlines", 'a "quoted"\n\n,word', None, "x" * 9000 + "\n" + "y" * 9000, "back\\slash"]
    rows = [(i, " v", i / 7, words[i * i % 6], dt.datetime(2025, 1, 2)) for i in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).orderBy("invoice_id")
    path = write_report(df, os.path.join(scratch, "long.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        back = read_report_csv(spark, path, df.schema)
        assert back.rdd.getNumPartitions() > 20
        assert [tuple(r) for r in back.collect()] == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_an_audited_report_is_not_sorted_again(spark, scratch):
    # made-up invoices for the test
    rows = [(i, f"v{i % 3}", float(i % 7), "2025-01-02", None, dt.datetime(2025, 1, 3)) for i in range(50)]
    df = spark.createDataFrame(rows, "invoice_id long, vendor string, amount double, date string, description string, loaded_at timestamp")
    report = run_audit(df, os.path.join(scratch, "audit")).report
    assert report.count() >= 50
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
