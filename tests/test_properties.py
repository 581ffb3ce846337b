"""Properties on small random ledgers (made-up rows with nulls, NaN and repeats)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledger_audit import operators as ops

SCHEMA = "invoice_id long, vendor string, amount double, date string, description string"

row = st.tuples(
    st.sampled_from(["A", "B", "C", " A", None]),
    st.one_of(st.none(), st.just(math.nan), st.sampled_from([-50.0, 0.0, 10.0, 100.0, 100.0, 5000.0])),
    st.sampled_from(["2025-01-01", "2025-01-02", None]),
    st.sampled_from(["x", "", None]),
)
ledgers = st.lists(row, min_size=1, max_size=25)


def frame(spark, rows, parts):
    data = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


def keys(df):
    return sorted((r.invoice_id, r.risk_type) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ledgers)
def test_report_is_the_union_of_the_rules(spark, rows):
    df = frame(spark, rows, 3)
    union = (
        ops.flag_duplicates(df)
        .unionByName(ops.flag_anomalies(df))
        .unionByName(ops.flag_missing(df))
        .unionByName(ops.flag_frequent_vendors(df))
        .unionByName(ops.flag_amount_deviation(df))
    )
    assert keys(ops.risk_report(df)) == keys(union)
    assert keys(ops.risk_report(frame(spark, rows, 1))) == keys(ops.risk_report(df))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ledgers)
def test_histogram_counts_every_amount(spark, rows):
    df = frame(spark, rows, 2)
    present = sum(1 for r in rows if r[1] is not None and not math.isnan(r[1]))
    hist = ops.amount_histogram(df).collect()
    assert len(hist) == 20
    assert sum(h.n for h in hist) == present
