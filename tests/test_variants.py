"""Vendor spelling variants and the double payments they hide, on made-up rows."""

from __future__ import annotations

from ledger_audit import operators as ops
from ledger_audit.operators.variants import variant_duplicate_payments, vendor_name_variants

SCHEMA = "invoice_id long, vendor string, amount double, date string, description string"

# made-up ledger rows for the test
ROWS = [
    (1, "Acme Ltd", 100.0, "2025-01-01", "x"),
    (2, " Acme Ltd", 100.0, "2025-01-01", "x"),
    (3, "ACME LTD ", 50.0, "2025-01-02", "x"),
    (4, "Acme Ltd", 50.0, "2025-01-03", "x"),
    (5, "Beta", 10.0, "2025-01-01", "x"),
    (6, "Beta", 10.0, "2025-01-01", "x"),
    (7, None, 100.0, "2025-01-01", "x"),
]


def test_variants_group_spellings(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = [(r.vendor_key, r.vendor, r.n) for r in vendor_name_variants(df).collect()]
    assert got == [("acme ltd", "Acme Ltd", 2), ("acme ltd", " Acme Ltd", 1), ("acme ltd", "ACME LTD ", 1)]


def test_hidden_double_payments_need_two_spellings(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(r.invoice_id for r in variant_duplicate_payments(df).collect())
    assert got == [1, 2]
    assert sorted(r.invoice_id for r in ops.flag_duplicates(df).collect()) == [5, 6]
