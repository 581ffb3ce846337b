"""Patterns of fraud that single invoices do not show: split purchases and look-alike vendors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.columns import amount_value, require_columns
from ledger_audit.operators.cleaning import once_per_invoice
from ledger_audit.operators.stats import amount_threshold_value

EXACT = "decimal(38,10)"


def split_payments(df: DataFrame, q: float = 0.9) -> DataFrame:
    """Purchases split into invoices that each stay under the anomaly cut but together exceed it.

    The cut is the ``q`` quantile of all amounts. Invoices of one vendor, date and
    description belong together; each invoice number counts once, and only positive
    amounts up to the cut take part.
    """
    require_columns(df, ["invoice_id", "vendor", "amount", "date", "description"])
    cut = amount_threshold_value(df, q)
    if cut is None:
        cut = 0.0
    narrow = df.select("invoice_id", "vendor", "date", "description", amount_value(df).alias("amount"))
    small = once_per_invoice(narrow.where((F.col("amount") > 0) & (F.col("amount") <= cut)).dropna())
    purchases = small.groupBy("vendor", "date", "description").agg(
        F.array_sort(F.collect_list("invoice_id")).alias("invoice_ids"), F.sum(F.col("amount").cast(EXACT)).alias("total")
    )
    over = purchases.where(F.col("total") > F.lit(cut).cast(EXACT))
    return over.withColumn("total", F.round("total", 2).cast("double"))


def _without_one(text: Column) -> Column:
    """Every string that ``text`` becomes when one character is taken out."""
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substr(text, i + 1))
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), cut)).otherwise(F.array().cast("array<string>"))


def lookalike_vendors(df: DataFrame) -> DataFrame:
    """Pairs of vendor names that one or two inserted, deleted or replaced characters turn into each other.

    Names are compared in upper case without surrounding spaces. Two such names have
    a string in common that each becomes by losing at most two characters, so names
    meet on these strings only and never all with all. A name of ``n`` characters has
    about ``n * n / 2`` of them. ``n_a`` and ``n_b`` count invoice numbers.
    """
    require_columns(df, ["invoice_id", "vendor"])
    name = F.upper(F.trim("vendor"))
    names = df.select(name.alias("name"), "invoice_id").where("name <> ''").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    once = _without_one(F.col("name"))
    twice = F.flatten(F.transform(once, _without_one))
    codes = F.transform(F.concat(F.array("name"), once, twice), lambda text: F.xxhash64(text))
    met = names.select("name", "n", F.explode(F.array_distinct(codes)).alias("code"))
    left, right = (met.select("code", F.col("name").alias(f"name_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab")
    distance = F.levenshtein("name_a", "name_b", 2)
    pairs = left.join(right, "code").where(F.col("name_a") < F.col("name_b")).withColumn("distance", distance)
    return pairs.where("distance > 0").select("name_a", "name_b", "distance", "n_a", "n_b").distinct()
