"""Audit operators: rules, statistics, report tables, chart tables and fault seeding."""

from ledger_audit.operators.changes import audit_changes
from ledger_audit.operators.charts import (
    amount_histogram,
    amount_trend,
    vendor_axis,
    vendor_date_density,
    vendor_date_matrix,
)
from ledger_audit.operators.cleaning import judge_invoices, once_per_invoice
from ledger_audit.operators.faults import (
    fault_recall,
    inject_duplicates,
    inject_missing,
    inject_outliers,
    seed_faults,
)
from ledger_audit.operators.patterns import lookalike_vendors, split_payments
from ledger_audit.operators.report import (
    audit_summary,
    duplicate_groups,
    findings,
    invoice_risk_labels,
    late_load_report,
    monthly_risk_counts,
    preview,
    risk_distribution,
    risk_report,
    sort_report,
    vendor_deviation_bounds,
    vendor_risk_summary,
)
from ledger_audit.operators.rules import (
    AuditContext,
    AuditSettings,
    annotate_risk_flags,
    duplicate_keys,
    flag_amount_deviation,
    flag_anomalies,
    flag_duplicates,
    flag_frequent_vendors,
    flag_missing,
)
from ledger_audit.operators.sampling import audit_sample
from ledger_audit.operators.scorecard import source_system_scorecard
from ledger_audit.operators.stats import (
    amount_threshold,
    approx_amount_threshold,
    frequency_threshold,
    frequent_vendor_list,
    vendor_frequency,
    vendor_mean_amount,
    vendor_stats,
)
from ledger_audit.operators.vendors import vendor_digit_test, vendor_monthly_spend

__all__ = [
    "AuditContext",
    "AuditSettings",
    "amount_histogram",
    "amount_threshold",
    "amount_trend",
    "annotate_risk_flags",
    "approx_amount_threshold",
    "audit_changes",
    "audit_sample",
    "audit_summary",
    "duplicate_groups",
    "duplicate_keys",
    "fault_recall",
    "findings",
    "flag_amount_deviation",
    "flag_anomalies",
    "flag_duplicates",
    "flag_frequent_vendors",
    "flag_missing",
    "frequency_threshold",
    "frequent_vendor_list",
    "inject_duplicates",
    "inject_missing",
    "inject_outliers",
    "invoice_risk_labels",
    "judge_invoices",
    "late_load_report",
    "lookalike_vendors",
    "monthly_risk_counts",
    "once_per_invoice",
    "preview",
    "risk_distribution",
    "risk_report",
    "seed_faults",
    "sort_report",
    "source_system_scorecard",
    "split_payments",
    "vendor_axis",
    "vendor_date_density",
    "vendor_date_matrix",
    "vendor_deviation_bounds",
    "vendor_digit_test",
    "vendor_frequency",
    "vendor_mean_amount",
    "vendor_monthly_spend",
    "vendor_risk_summary",
    "vendor_stats",
]
