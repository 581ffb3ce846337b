"""Vendor name variants and the double payments they hide.

The rules compare vendor names exactly, so the same supplier keyed as
``"Acme Ltd"``, ``" Acme Ltd"`` and ``"ACME LTD"`` is three vendors, and a
payment repeated under two spellings is not a duplicate to them. These
tables group spellings by a folded key (surrounding spaces trimmed, case
folded) to show the variants and the repeated payments behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.columns import amount_value, require_columns, quoted
from ledger_audit.operators.rules import BROADCAST_KEYS, checked_broadcast


def vendor_key(column: str = "vendor") -> Column:
    """The vendor name with surrounding spaces trimmed and case folded."""
    return F.lower(F.trim(F.col(column)))


def vendor_name_variants(df: DataFrame) -> DataFrame:
    """Every spelling of a vendor whose folded key has two or more spellings.

    Columns ``vendor_key``, ``vendor`` (the spelling) and ``n`` (its rows);
    ordered by key, then most used spelling.
    """
    require_columns(df, ["vendor"])
    spellings = (
        df.where(F.col("vendor").isNotNull())
        .groupBy(vendor_key().alias("vendor_key"), "vendor")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    shared = spellings.groupBy("vendor_key").agg(F.count(F.lit(1)).alias("_spellings")).where(
        F.col("_spellings") > 1
    )
    return (
        spellings.join(shared.select("vendor_key"), "vendor_key", "left_semi")
        .orderBy("vendor_key", F.desc("n"), "vendor")
    )


def variant_duplicate_payments(df: DataFrame) -> DataFrame:
    """Rows repeating an amount and date under another spelling of their vendor.

    A row qualifies when its (folded vendor, amount, date) key has two or more
    rows written with at least two different spellings. Amounts read NaN as
    null and null equals null, as in the duplicate rule; rows without a vendor
    are left out. Output: the input columns plus ``vendor_key``.
    """
    require_columns(df, ["vendor", "amount", "date"])
    keyed = df.where(F.col("vendor").isNotNull()).select(
        "*", vendor_key().alias("vendor_key"), amount_value(df).alias("_a_amount")
    )
    per_spelling = keyed.groupBy("vendor_key", "_a_amount", "date", "vendor").agg(F.count(F.lit(1)).alias("_n"))
    hidden = (
        per_spelling.groupBy("vendor_key", "_a_amount", "date")
        .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_spellings"))
        .where((F.col("_rows") > 1) & (F.col("_spellings") > 1))
        .select(
            F.col("vendor_key").alias("_h_key"), F.col("_a_amount").alias("_h_amount"), F.col("date").alias("_h_date")
        )
    )
    hidden = checked_broadcast(hidden, BROADCAST_KEYS)
    match = (
        (F.col("vendor_key") == F.col("_h_key"))
        & F.col("_a_amount").eqNullSafe(F.col("_h_amount"))
        & F.col("date").eqNullSafe(F.col("_h_date"))
    )
    return keyed.join(hidden, match, "left_semi").select(*[quoted(c) for c in df.columns], "vendor_key")
