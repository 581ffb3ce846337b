"""Statistics behind the rules: thresholds, vendor counts and vendor means.

They are public because they explain why a row was flagged. All of them are
aggregates with a map-side partial step, so the busiest vendor costs one
partial row per task, never a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.columns import amount_value, require_columns
from ledger_audit.functions.quantiles import approx_quantile, exact_quantile


def _one_value(df: DataFrame, name: str, value: float | None) -> DataFrame:
    return df.sparkSession.createDataFrame([(value,)], f"{name} double")


def vendor_stats(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per non-null vendor (within ``by``): ``n`` rows and ``mean_amount``.

    Rows with null or NaN amounts count towards ``n`` but not the mean.
    """
    require_columns(df, [*by, "vendor", "amount"])
    return (
        df.where(F.col("vendor").isNotNull())
        .groupBy(*by, "vendor")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(amount_value(df)).alias("mean_amount"),
        )
    )


def vendor_frequency(df: DataFrame) -> DataFrame:
    """Rows per vendor, largest first, then by vendor name; null vendors left out."""
    require_columns(df, ["vendor"])
    return (
        df.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("vendor"))
    )


def vendor_mean_amount(df: DataFrame) -> DataFrame:
    """Mean of the non-null amounts per non-null vendor (null when it has none)."""
    return vendor_stats(df).select("vendor", "mean_amount")


def amount_threshold_value(df: DataFrame, q: float = 0.9) -> float | None:
    """The exact interpolated ``q`` quantile of the amounts, NaN read as null."""
    require_columns(df, ["amount"])
    return exact_quantile(df, amount_value(df), q)


def amount_threshold(df: DataFrame, q: float = 0.9) -> DataFrame:
    """One row, ``threshold``: the cut above which an amount is an anomaly."""
    return _one_value(df, "threshold", amount_threshold_value(df, q))


def frequency_threshold_value(df: DataFrame, q: float = 0.9) -> float | None:
    """The exact ``q`` quantile of per-vendor row counts, one value per vendor."""
    return exact_quantile(vendor_stats(df), "n", q)


def frequency_threshold(df: DataFrame, q: float = 0.9) -> DataFrame:
    """One row, ``threshold``: the cut above which a vendor is unusually active."""
    return _one_value(df, "threshold", frequency_threshold_value(df, q))


def frequent_vendor_list(df: DataFrame, q: float = 0.9) -> DataFrame:
    """Vendors whose count is strictly above the frequency threshold.

    Columns ``vendor``, ``n`` and ``threshold``; largest count first.
    """
    counts = vendor_stats(df).select("vendor", "n")
    threshold = exact_quantile(counts, "n", q)
    if threshold is None:
        return counts.where(F.lit(False)).withColumn("threshold", F.lit(None).cast("double"))
    return (
        counts.where(F.col("n") > F.lit(threshold))
        .withColumn("threshold", F.lit(threshold).cast("double"))
        .orderBy(F.desc("n"), F.asc("vendor"))
    )


def approx_amount_threshold_value(df: DataFrame, q: float = 0.9, error: float = 0.001) -> float | None:
    """A threshold between the exact quantiles at ``q - error`` and ``q + error``."""
    require_columns(df, ["amount"])
    return approx_quantile(df, amount_value(df), q, error)


def approx_amount_threshold(df: DataFrame, q: float = 0.9, error: float = 0.001) -> DataFrame:
    """One row, ``threshold``, from a bounded quantile sketch of the amounts."""
    return _one_value(df, "threshold", approx_amount_threshold_value(df, q, error))
