"""The ledger fit for totals and payment runs: every payment once, nothing incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.columns import DUPLICATE_KEYS, amount_value, any_missing, quoted, require_columns
from ledger_audit.operators.rules import BROADCAST_KEYS, checked_broadcast

INCOMPLETE = "incomplete"
REPEATED = "duplicate"


def once_per_invoice(df: DataFrame) -> DataFrame:
    """One row per ``invoice_id``; rows that share one are copies of each other."""
    require_columns(df, ["invoice_id"])
    return df.dropDuplicates(["invoice_id"])


def judge_invoices(df: DataFrame) -> DataFrame:
    """Every invoice once, with ``reason`` to set it aside and ``kept_invoice_id``; both null where it stays.

    An invoice without vendor, amount or date is ``incomplete``. A complete one is a
    ``duplicate`` when another complete invoice with a smaller number has the same
    vendor, amount and date; ``kept_invoice_id`` is the smallest such number.
    Only keys that occur more than once are joined back to the rows.
    """
    require_columns(df, ["invoice_id", *DUPLICATE_KEYS])
    invoices = once_per_invoice(df)
    complete = ~any_missing(df, DUPLICATE_KEYS)
    keys = [(amount_value(df) if c == "amount" else F.col(c)).alias(f"_k_{c}") for c in DUPLICATE_KEYS]
    first = (
        invoices.where(complete)
        .select("invoice_id", *keys)
        .groupBy(*[f"_k_{c}" for c in DUPLICATE_KEYS])
        .agg(F.min("invoice_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
    )
    match = [F.col(c) == F.col(f"_k_{c}") for c in DUPLICATE_KEYS]
    joined = invoices.join(checked_broadcast(first, BROADCAST_KEYS), match, "left")
    repeated = F.col("_first") < F.col("invoice_id")
    return joined.select(
        *[quoted(c) for c in df.columns],
        F.when(~complete, F.lit(INCOMPLETE)).when(repeated, F.lit(REPEATED)).alias("reason"),
        F.when(complete & repeated, F.col("_first")).alias("kept_invoice_id"),
    )
