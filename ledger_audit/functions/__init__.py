"""Shared column expressions, quantiles and reproducible draws."""

from ledger_audit.functions.columns import (
    AMOUNT_DEVIATION,
    ANOMALY,
    DUPLICATE,
    DUPLICATE_KEYS,
    FLAG_COLUMNS,
    HIGH_FREQUENCY,
    INVOICE_FIELDS,
    MISSING_DATA,
    RISK_LABELS,
    amount_value,
    any_missing,
    day_of,
    require_columns,
    require_types,
)
from ledger_audit.functions.draws import uniform_draw
from ledger_audit.functions.quantiles import (
    approx_quantile,
    exact_quantile,
    grouped_exact_quantile,
)

__all__ = [
    "AMOUNT_DEVIATION",
    "ANOMALY",
    "DUPLICATE",
    "DUPLICATE_KEYS",
    "FLAG_COLUMNS",
    "HIGH_FREQUENCY",
    "INVOICE_FIELDS",
    "MISSING_DATA",
    "RISK_LABELS",
    "amount_value",
    "any_missing",
    "approx_quantile",
    "day_of",
    "exact_quantile",
    "grouped_exact_quantile",
    "require_columns",
    "require_types",
    "uniform_draw",
]
