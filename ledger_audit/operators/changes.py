"""What changed between the audit of an earlier ledger and the current one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.columns import require_columns
from ledger_audit.operators.report import findings
from ledger_audit.operators.rules import AuditContext, AuditSettings

NEW, OPEN, CLEARED = "new", "open", "cleared"


def audit_changes(df: DataFrame, cutoff: datetime, settings: AuditSettings | None = None) -> DataFrame:
    """Each finding of the ledger as loaded before ``cutoff`` and of the whole ledger, once, with its ``status``.

    A finding is an invoice number and a risk type. It is ``new`` when only the whole
    ledger shows it, ``cleared`` when only the earlier one did (a threshold or mean
    has moved since) and ``open`` when both do. The earlier audit takes its thresholds,
    counts, means and groups from the earlier rows alone.
    """
    require_columns(df, ["loaded_at"])

    def report(rows: DataFrame, current: bool) -> DataFrame:
        context = AuditContext(rows, settings)
        found = findings(context.annotate(), ["invoice_id", "vendor", "amount", "date"])
        return found.withColumn("_current", F.lit(current))

    both = report(df, True).unionByName(report(df.where(F.col("loaded_at") < F.lit(cutoff)), False))
    merged = both.groupBy("invoice_id", "risk_type").agg(
        F.bool_or("_current").alias("_now"),
        F.bool_and("_current").alias("_only_now"),
        F.first(F.struct("vendor", "amount", "date")).alias("_row"),
    )
    status = F.when(F.col("_only_now"), NEW).when(F.col("_now"), OPEN).otherwise(CLEARED)
    return merged.select("invoice_id", "risk_type", status.alias("status"), "_row.vendor", "_row.amount", "_row.date")
