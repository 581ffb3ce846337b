"""The consolidated risk report and the tables derived from it.

The report is the bag union of the five rules over one original table: a row
appears once per rule it trips. It is built from one annotated pass
(:meth:`AuditContext.annotate`) whose flags are exploded into labels, which
gives the same rows as the union of the five rules without scanning the
input five times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.columns import (
    DUPLICATE_KEYS,
    FLAG_COLUMNS,
    RISK_LABELS,
    amount_value,
    day_of,
    require_columns,
    quoted,
)
from ledger_audit.operators.rules import (
    BROADCAST_KEYS,
    AuditContext,
    AuditSettings,
    checked_broadcast,
    duplicate_keys,
    duplicate_match,
)
from ledger_audit.operators.stats import vendor_stats

REPORT_SORT = ("risk_type", "vendor", "amount", "date")


def _labels(flags: dict[str, str] = FLAG_COLUMNS) -> Column:
    """Array of the labels whose flag is true, in report label order."""
    return F.array_compact(
        F.array(*[F.when(F.col(flags[label]), F.lit(label)) for label in RISK_LABELS])
    )


def findings(annotated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (row, rule tripped): ``columns`` plus ``risk_type``, unsorted."""
    return annotated.select(*[quoted(c) for c in columns], F.explode(_labels()).alias("risk_type"))


def report_order(df: DataFrame, tiebreak: Sequence[str] = ("invoice_id",)) -> list[Column]:
    """Report sort keys: risk type, vendor, amount (NaN as null), date, then ``tiebreak``.

    Every key ascends with nulls last; text compares by code point.
    """
    keys = []
    for c in (*REPORT_SORT, *tiebreak):
        value = amount_value(df, c) if c == "amount" and c in df.columns else F.col(c)
        keys.append(value.asc_nulls_last())
    return keys


def sort_report(report: DataFrame, tiebreak: Sequence[str] = ("invoice_id",)) -> DataFrame:
    """Sort findings into report order (a range-partitioned distributed sort).

    Rows equal in every key are copies of one invoice; a unique row number is
    the last key, so even a very large run of copies is split across range
    partitions instead of landing in one task.
    """
    keyed = report.withColumn("_row", F.monotonically_increasing_id())
    return keyed.orderBy(*report_order(report, tiebreak), F.col("_row")).drop("_row")


def risk_report(
    df: DataFrame,
    settings: AuditSettings | None = None,
    *,
    context: AuditContext | None = None,
    tiebreak: Sequence[str] = ("invoice_id",),
) -> DataFrame:
    """All findings of the five rules, one row per finding, in report order."""
    ctx = context or AuditContext(df, settings)
    return sort_report(findings(ctx.annotate(), ctx.df.columns), tiebreak)


def late_load_report(df: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Invoices loaded ``late_after_days`` or more after the end of their invoice day.

    One row per (vendor, load month) with ``n_rows`` loaded in that month,
    ``n_late`` of them late and ``max_delay_days`` (whole days from invoice
    date to load); rows with a null vendor or date are left out.
    """
    require_columns(df, ["vendor", "date", "loaded_at"])
    day = day_of(df, "date")
    loaded = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    rows = df.where(F.col("vendor").isNotNull() & F.col("date").isNotNull())
    return (
        rows.groupBy("vendor", F.trunc(loaded, "month").alias("load_month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(loaded >= F.date_add(day, late_after_days + 1)).alias("n_late"),
            F.max(F.datediff(loaded, day)).alias("max_delay_days"),
        )
        .where(F.col("n_late") > 0)
        .orderBy(F.desc("n_late"), "vendor", "load_month")
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by invoice number (a per-task top-n, then one merge)."""
    require_columns(df, ["invoice_id"])
    return df.orderBy("invoice_id").limit(n)


def risk_distribution(report: DataFrame) -> DataFrame:
    """Count and percentage share of findings per risk type, largest first.

    The denominator is report rows, not distinct invoices; labels without
    findings are absent and ``pct`` is unrounded.
    """
    require_columns(report, ["risk_type"])
    counts = report.groupBy("risk_type").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per label, so the total is a window over a handful of rows.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("risk_type", "n", (F.lit(100.0) * F.col("n") / total).alias("pct")).orderBy(
        F.desc("n"), F.asc("risk_type")
    )


def invoice_risk_labels(annotated: DataFrame) -> DataFrame:
    """One row per flagged invoice number with all the labels it carries.

    Rows with the same ``invoice_id`` are copies, so their fields are taken
    from any one of them; ``copies`` counts the input rows of that number.
    """
    labelled = annotated.withColumn("_labels", _labels())
    return (
        labelled.where(F.size("_labels") > 0)
        .groupBy("invoice_id")
        .agg(
            F.first("vendor").alias("vendor"),
            F.first("amount").alias("amount"),
            F.first("date").alias("date"),
            F.first("description").alias("description"),
            F.first("loaded_at").alias("loaded_at"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("_labels")))).alias("risk_types"),
            F.count(F.lit(1)).alias("copies"),
        )
    )


def monthly_risk_counts(report: DataFrame) -> DataFrame:
    """Findings per invoice month (first day, null for a null date) and risk type."""
    month = F.trunc(day_of(report, "date"), "month")
    return (
        report.groupBy(month.alias("month"), "risk_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.asc_nulls_last("month"), "risk_type")
    )


def vendor_risk_summary(annotated: DataFrame) -> DataFrame:
    """Per vendor: rows, rows tripping each rule and rows tripping any rule."""
    flags = [FLAG_COLUMNS[label] for label in FLAG_COLUMNS]
    any_flag = F.greatest(*[F.col(f) for f in flags])
    return (
        annotated.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(f)).alias("n_" + f.removeprefix("is_")) for f in flags],
            F.count_if(any_flag).alias("n_flagged"),
        )
        .orderBy(F.desc("n_rows"), "vendor")
    )


def audit_summary(ctx: AuditContext) -> DataFrame:
    """One row: table size, both thresholds and findings per rule."""
    annotated = ctx.annotate()
    flags = [FLAG_COLUMNS[label] for label in FLAG_COLUMNS]
    as_int = [F.col(f).cast("long") for f in flags]
    total = as_int[0]
    for c in as_int[1:]:
        total = total + c
    return annotated.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(ctx.amount_threshold).cast("double").alias("amount_threshold"),
        F.lit(ctx.frequency_threshold).cast("double").alias("frequency_threshold"),
        *[F.count_if(F.col(f)).alias("n_" + f.removeprefix("is_")) for f in flags],
        F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("n_report_rows"),
        F.count_if(F.greatest(*[F.col(f) for f in flags])).alias("n_flagged_rows"),
    )


def duplicate_groups(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS) -> DataFrame:
    """Each group of possible double payments with its invoice numbers.

    ``excess_amount`` is the amount paid beyond the first invoice:
    ``amount * (distinct invoice numbers - 1)``. Copies of one invoice add rows
    but no excess. Only rows whose key repeats are kept (a semi-join against
    the counted key table, broadcast when small), then reduced to distinct
    (key, invoice number) pairs, so the per-group collection sees only the
    distinct numbers of real groups.
    """
    require_columns(df, [*keys, "invoice_id"])
    repeated = checked_broadcast(duplicate_keys(df, keys), BROADCAST_KEYS)
    base = df.withColumn("_a_amount", amount_value(df))
    members = base.join(repeated, duplicate_match(base, repeated, keys, ()), "left_semi")
    key_cols = [F.col("_a_amount" if k == "amount" else k).alias(k) for k in keys]
    pairs = (
        members.select(*key_cols, "invoice_id")
        .groupBy(*keys, "invoice_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    groups = pairs.groupBy(*keys).agg(
        F.sum("_rows").alias("n_rows"),
        F.array_sort(F.collect_list("invoice_id")).alias("invoice_ids"),
    )
    excess = F.col("amount") * (F.size("invoice_ids") - 1).cast("double") if "amount" in keys else F.lit(None)
    return groups.select(*keys, "n_rows", "invoice_ids", excess.cast("double").alias("excess_amount"))


def vendor_deviation_bounds(df: DataFrame, low: float = 0.2, high: float = 2.0) -> DataFrame:
    """Per vendor: mean amount, the two deviation bounds and how many rows fall outside."""
    stats = vendor_stats(df).select(F.col("vendor").alias("_v_vendor"), F.col("mean_amount"))
    amt = amount_value(df)
    rows = df.where(F.col("vendor").isNotNull()).join(stats, F.col("vendor") == F.col("_v_vendor"), "inner")
    mean = F.col("mean_amount")
    outside = (amt < F.lit(low) * mean) | (amt > F.lit(high) * mean)
    return (
        rows.groupBy("vendor")
        .agg(
            F.first("mean_amount").alias("mean_amount"),
            F.count(amt).alias("n_amounts"),
            F.count_if(F.coalesce(outside, F.lit(False))).alias("n_flagged"),
        )
        .select(
            "vendor",
            "mean_amount",
            (F.lit(low) * F.col("mean_amount")).alias("low_bound"),
            (F.lit(high) * F.col("mean_amount")).alias("high_bound"),
            "n_amounts",
            "n_flagged",
        )
    )
