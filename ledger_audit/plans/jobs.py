"""Audit jobs over a folder of ledger tables.

Each job takes a ``SparkSession`` and the folder holding the ledger's Parquet
tables (``invoices.parquet``, ``ledger_lines.parquet``, ``ledger_files.parquet``)
and returns a DataFrame. Jobs that only compute thresholds run a few small
aggregate jobs first and hand back a one-row DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit import operators as ops
from ledger_audit.functions.columns import ANOMALY, amount_above
from ledger_audit.operators import variants
from ledger_audit.operators.model import fraud_pattern_scores
from ledger_audit.operators.rules import AuditContext, settled
from ledger_audit.operators.stats import approx_amount_threshold_value
from ledger_audit.session import checkpoint_root, scratch_path
from ledger_audit.sources.invoices import validate_invoices


def invoices_table(spark: SparkSession, tables: str) -> DataFrame:
    """The raw invoice table of a ledger folder."""
    return spark.read.parquet(f"{tables}/invoices.parquet")


def read_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """The validated invoice ledger (fixed schema checked, NaN amounts as null)."""
    return validate_invoices(invoices_table(spark, tables))


def preview_invoices(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by invoice number; copies fill separate places."""
    return ops.preview(invoices_table(spark, tables), n)


def flag_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Possible double payments: rows sharing vendor, amount and date."""
    return ops.flag_duplicates(invoices_table(spark, tables))


def amount_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """The 90th percentile of amounts."""
    return ops.amount_threshold(invoices_table(spark, tables))


def flag_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with an amount strictly above the 90th percentile."""
    return ops.flag_anomalies(invoices_table(spark, tables))


def flag_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with a missing value in any column."""
    return ops.flag_missing(invoices_table(spark, tables))


def vendor_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per vendor, largest first."""
    return ops.vendor_frequency(invoices_table(spark, tables))


def frequency_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """The 90th percentile of per-vendor row counts."""
    return ops.frequency_threshold(invoices_table(spark, tables))


def flag_frequent_vendors(spark: SparkSession, tables: str) -> DataFrame:
    """All rows of unusually active vendors."""
    return ops.flag_frequent_vendors(invoices_table(spark, tables))


def vendor_mean_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Mean amount per vendor."""
    return ops.vendor_mean_amount(invoices_table(spark, tables))


def flag_amount_deviation(spark: SparkSession, tables: str) -> DataFrame:
    """Rows below 20% or above 200% of their vendor's mean amount."""
    return ops.flag_amount_deviation(invoices_table(spark, tables))


def risk_report(spark: SparkSession, tables: str) -> DataFrame:
    """The consolidated, sorted risk report."""
    return ops.risk_report(invoices_table(spark, tables))


def annotate_risk_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Every invoice row with one flag per rule."""
    return ops.annotate_risk_flags(invoices_table(spark, tables))


def amount_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """The 20-bin amount histogram."""
    return ops.amount_histogram(invoices_table(spark, tables))


def amount_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Invoices in date order with a trailing five-row mean amount."""
    return ops.amount_trend(invoices_table(spark, tables))


def risk_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count and share of findings per risk type."""
    return ops.risk_distribution(ops.risk_report(invoices_table(spark, tables)))


def vendor_date_density(spark: SparkSession, tables: str) -> DataFrame:
    """Invoices with an amount per day and vendor."""
    return ops.vendor_date_density(invoices_table(spark, tables))


def frequent_vendor_list(spark: SparkSession, tables: str) -> DataFrame:
    """The unusually active vendors with their counts and the threshold."""
    return ops.frequent_vendor_list(invoices_table(spark, tables))


def vendor_deviation_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Per vendor mean, deviation bounds and rows outside them."""
    return ops.vendor_deviation_bounds(invoices_table(spark, tables))


def invoice_risk_labels(spark: SparkSession, tables: str) -> DataFrame:
    """One row per flagged invoice number with all its labels."""
    return ops.invoice_risk_labels(ops.annotate_risk_flags(invoices_table(spark, tables)))


def vendor_risk_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per vendor scorecard of rows tripping each rule."""
    return ops.vendor_risk_summary(ops.annotate_risk_flags(invoices_table(spark, tables)))


def audit_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row overview: size, thresholds and findings per rule."""
    return ops.audit_summary(AuditContext(invoices_table(spark, tables)))


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each group of possible double payments with its invoice numbers."""
    return ops.duplicate_groups(invoices_table(spark, tables))


def monthly_risk_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Findings per invoice month and risk type."""
    ctx = AuditContext(invoices_table(spark, tables))
    return ops.monthly_risk_counts(ops.findings(ctx.annotate(), ctx.df.columns))


def approx_amount_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """An approximate 90th percentile of amounts from a bounded sketch."""
    return ops.approx_amount_threshold(invoices_table(spark, tables))


def approx_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Rows above an approximate 90th percentile of amounts."""
    df = invoices_table(spark, tables)
    t = approx_amount_threshold_value(df)
    rows = df.where(F.lit(False)) if t is None else df.where(amount_above(df, t))
    return rows.withColumn("risk_type", F.lit(ANOMALY))


def inject_missing(spark: SparkSession, tables: str) -> DataFrame:
    """The invoices with about 2% of amounts and 1% of descriptions blanked."""
    return ops.inject_missing(invoices_table(spark, tables))


def inject_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The invoices plus 150 copies under new invoice numbers."""
    return ops.inject_duplicates(invoices_table(spark, tables))


def inject_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """The invoices plus 50 invoices with extreme amounts."""
    return ops.inject_outliers(invoices_table(spark, tables))


def seed_faults(spark: SparkSession, tables: str) -> DataFrame:
    """The invoices with all three fault kinds planted and marked."""
    return ops.seed_faults(invoices_table(spark, tables))


def fault_recall(spark: SparkSession, tables: str) -> DataFrame:
    """How many planted faults the matching rules catch, per kind."""
    seeded = ops.seed_faults(invoices_table(spark, tables))
    return ops.fault_recall(_staged(seeded))


def audit_seeded_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The risk report over a copy of the ledger with planted faults."""
    seeded = _staged(ops.seed_faults(invoices_table(spark, tables))).drop("fault")
    return ops.risk_report(seeded)


def _staged(df: DataFrame) -> DataFrame:
    """Materialise a derived table once (reliable checkpoint), cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fraud_pattern_model(spark: SparkSession, tables: str) -> DataFrame:
    """Every invoice with a learned ``risk_score`` (trained on a fault-seeded copy)."""
    return fraud_pattern_scores(invoices_table(spark, tables))


def vendor_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Spellings of vendors that differ only by surrounding spaces or case."""
    return variants.vendor_name_variants(invoices_table(spark, tables))


def variant_duplicate_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Payments repeated under two spellings of one vendor, which the exact rule misses."""
    return variants.variant_duplicate_payments(invoices_table(spark, tables))


def late_load_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per vendor and load month, invoices that reached the ledger 30 or more days late."""
    return ops.late_load_report(invoices_table(spark, tables))


def audit_changes(spark: SparkSession, tables: str, cutoff: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Findings that are new, still open or cleared since the audit of the ledger as loaded before ``cutoff``."""
    return ops.audit_changes(invoices_table(spark, tables), cutoff)


def clean_ledger(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Every payment once, without incomplete invoices.

    The invoices set aside are written to ``set_aside`` under ``out_dir``, with
    the ``reason`` and, for duplicates, the ``kept_invoice_id``.
    """
    judged = settled(ops.judge_invoices(invoices_table(spark, tables)))
    out = out_dir or scratch_path(spark, "clean-ledger")
    judged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/set_aside")
    return judged.where(F.col("reason").isNull()).drop("reason", "kept_invoice_id")


def vendor_monthly_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Spend per vendor and month beside the same month a year earlier."""
    return ops.vendor_monthly_spend(invoices_table(spark, tables))


def vendor_digit_test(spark: SparkSession, tables: str) -> DataFrame:
    """Leading digits of each vendor's amounts against Benford's law."""
    return ops.vendor_digit_test(invoices_table(spark, tables))


def vendor_date_matrix(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Invoices per day as one array over all vendors, whose order is written to ``vendor_axis`` under ``out_dir``."""
    df = invoices_table(spark, tables)
    axis = f"{out_dir or scratch_path(spark, 'vendor-matrix')}/vendor_axis"
    ops.vendor_axis(df).write.mode("errorifexists").parquet(axis)
    return ops.vendor_date_matrix(df, spark.read.parquet(axis))


def audit_sample(spark: SparkSession, tables: str) -> DataFrame:
    """The invoices to check by hand, drawn in proportion to their amounts."""
    return ops.audit_sample(invoices_table(spark, tables))


def split_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases split into invoices under the anomaly cut that together exceed it."""
    return ops.split_payments(invoices_table(spark, tables))


def lookalike_vendors(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of vendor names that differ by one or two characters."""
    return ops.lookalike_vendors(invoices_table(spark, tables))
