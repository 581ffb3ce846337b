"""Samples of the ledger for checks by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.columns import amount_value, require_columns
from ledger_audit.functions.numbering import running_total
from ledger_audit.operators.cleaning import once_per_invoice

CENTS = "decimal(38,0)"


def audit_sample(df: DataFrame, size: int = 100) -> DataFrame:
    """The invoices that ``size`` evenly spaced points hit when all amounts are laid end to end.

    Every cent has the same chance of being looked at, so large invoices are drawn for
    sure and small ones in proportion. Each invoice number counts once; only positive,
    finite amounts take part, in order of invoice number. ``hits`` counts an
    invoice's points. All sums are whole cents, so no point is rounded.
    """
    require_columns(df, ["invoice_id", "vendor", "amount", "date"])
    amount = amount_value(df)
    payable = df.where((amount > 0) & (amount < float("inf"))).select("invoice_id", "vendor", "amount", "date")
    cents = F.round(F.col("amount").cast("decimal(38,10)"), 2) * 100
    laid = running_total(once_per_invoice(payable).withColumn("_cents", cents.cast(CENTS)), "_cents", "invoice_id", name="_before")
    total = laid.agg(F.sum("_cents")).first()[0]
    if not total:
        return laid.select("invoice_id", "vendor", "amount", "date", F.lit(0).cast("long").alias("hits")).limit(0)

    def points(end: str) -> str:
        # Point k lies at (2k - 1) * total / (2 * size).
        return f"(cast({end} as {CENTS}) * {2 * size} + {total}) div (2 * cast({total} as {CENTS}))"

    hits = F.expr(f"{points('_before + _cents')} - {points('_before')}")
    return laid.select("invoice_id", "vendor", "amount", "date", hits.cast("long").alias("hits")).where("hits > 0")
