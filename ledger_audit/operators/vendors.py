"""Vendor histories: monthly spend and the leading digits of amounts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.columns import amount_value, day_of, require_columns
from ledger_audit.operators.cleaning import once_per_invoice

# Exact sums of amounts in cents and below; amounts beyond 28 digits stop the query.
EXACT = "decimal(38,10)"


def vendor_monthly_spend(df: DataFrame) -> DataFrame:
    """Invoices and spend per vendor and month, beside the spend twelve months earlier.

    Each invoice number counts once; invoices without vendor, date or amount are left
    out. Every month from a vendor's first to its last is present, also those without
    invoices. ``total`` is exact to the cent; ``year_ago_total`` is null before the
    vendor's first month.
    """
    require_columns(df, ["invoice_id", "vendor", "date", "amount"])
    narrow = df.select("invoice_id", "vendor", "date", amount_value(df).alias("amount"))
    month = F.trunc(day_of(narrow), "month")
    spend = (
        once_per_invoice(narrow.dropna(subset=["vendor", "date", "amount"]))
        .groupBy("vendor", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast(EXACT)).alias("total"))
    )
    # From here on there is one row per vendor and month.
    months = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    calendar = spend.groupBy("vendor").agg(months.alias("months")).select("vendor", F.explode("months").alias("month"))
    filled = calendar.join(spend, ["vendor", "month"], "left").select(
        "vendor",
        "month",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce(F.round("total", 2).cast("double"), F.lit(0.0)).alias("total"),
    )
    year_ago = F.lag("total", 12).over(Window.partitionBy("vendor").orderBy("month"))
    return filled.withColumn("year_ago_total", year_ago)


def vendor_digit_test(df: DataFrame) -> DataFrame:
    """How far the leading digits of each vendor's amounts are from Benford's law.

    Invented amounts tend to use all leading digits alike, real ones start with 1 far
    more often than with 9. ``digit_counts`` holds the amounts that lead with 1 to 9,
    ``chi_square`` their distance from the expected counts. Each invoice number counts
    once; signs, and amounts that are missing, infinite or zero, are ignored.
    """
    require_columns(df, ["invoice_id", "vendor", "amount"])
    size = F.abs(amount_value(df))
    usable = F.col("vendor").isNotNull() & (size > 0) & (size < float("inf"))
    leading = F.regexp_extract(size.cast("string"), "[1-9]", 0).cast("int")
    invoices = once_per_invoice(df.where(usable).select("invoice_id", "vendor", leading.alias("digit")))
    counts = F.array(*[F.count_if(F.col("digit") == d) for d in range(1, 10)])
    vendors = invoices.groupBy("vendor").agg(F.count(F.lit(1)).alias("n"), counts.alias("digit_counts"))
    expected = [F.col("n") * math.log10(1 + 1 / d) for d in range(1, 10)]
    distances = [(F.get("digit_counts", F.lit(i)) - e) ** 2 / e for i, e in enumerate(expected)]
    return vendors.withColumn("chi_square", sum(distances[1:], distances[0]))
