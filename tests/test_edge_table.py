"""The rules, report and chart tables on a 12-row ledger worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledger_audit import operators as ops
from ledger_audit.operators.rules import AuditContext

SCHEMA = "invoice_id long, vendor string, amount double, date string, description string"

EDGE_ROWS = [
    (1, "A", 100.0, "2025-01-01", "x"),
    (2, "A", 100.0, "2025-01-01", "y"),
    (3, "A", None, "2025-01-02", "x"),
    (4, "A", None, "2025-01-02", "x"),
    (5, "A", 1000.0, "2025-01-03", "x"),
    (6, "B", 10.0, "2025-01-01", "x"),
    (7, "B", 40.0, "2025-01-02", None),
    (8, "B", 100.0, "2025-01-03", "x"),
    (9, "C", -50.0, "2025-01-04", "x"),
    (10, "D", None, "2025-01-04", "x"),
    (11, "E", 0.0, None, "x"),
    (12, None, 500.0, "2025-01-05", "x"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA).repartition(3)


def ids(df):
    return sorted(r.invoice_id for r in df.select("invoice_id").collect())


def test_duplicates_flag_every_member_and_match_nulls(edge):
    assert ids(ops.flag_duplicates(edge)) == [1, 2, 3, 4]


def test_anomaly_threshold_interpolates(edge):
    assert ops.amount_threshold(edge).first().threshold == pytest.approx(600.0)
    assert ids(ops.flag_anomalies(edge)) == [5]


def test_missing_checks_every_column(edge):
    assert ids(ops.flag_missing(edge)) == [3, 4, 7, 10, 11, 12]


def test_vendor_counts_include_null_amounts_not_null_vendors(edge):
    got = [(r.vendor, r.n) for r in ops.vendor_frequency(edge).collect()]
    assert got == [("A", 5), ("B", 3), ("C", 1), ("D", 1), ("E", 1)]


def test_frequency_threshold_has_one_observation_per_vendor(edge):
    assert ops.frequency_threshold(edge).first().threshold == pytest.approx(4.2)
    assert ids(ops.flag_frequent_vendors(edge)) == [1, 2, 3, 4, 5]


def test_vendor_means_skip_null_amounts(edge):
    got = {r.vendor: r.mean_amount for r in ops.vendor_mean_amount(edge).collect()}
    assert got == {"A": 400.0, "B": 50.0, "C": -50.0, "D": None, "E": 0.0}


def test_deviation_bounds_are_strict_and_keep_negative_means(edge):
    assert ids(ops.flag_amount_deviation(edge)) == [5, 9]


def test_report_order_and_no_deduplication(edge):
    got = [r.invoice_id for r in ops.risk_report(edge).collect()]
    assert got == [5, 9, 5, 1, 2, 3, 4, 1, 2, 5, 3, 4, 3, 4, 7, 10, 11, 12]


def test_report_equals_union_of_rules(edge):
    union = (
        ops.flag_duplicates(edge)
        .unionByName(ops.flag_anomalies(edge))
        .unionByName(ops.flag_missing(edge))
        .unionByName(ops.flag_frequent_vendors(edge))
        .unionByName(ops.flag_amount_deviation(edge))
    )
    def key(r):
        return (r.invoice_id, r.risk_type)

    assert sorted(map(key, union.collect())) == sorted(map(key, ops.risk_report(edge).collect()))


def test_risk_distribution_counts_report_rows(edge):
    got = [(r.risk_type, r.n, r.pct) for r in ops.risk_distribution(ops.risk_report(edge)).collect()]
    assert [(t, n) for t, n, _ in got] == [
        ("Missing Data", 6),
        ("High Frequency", 5),
        ("Duplicate", 4),
        ("Amount Deviation", 2),
        ("Anomaly", 1),
    ]
    assert sum(p for _, _, p in got) == pytest.approx(100.0)
    assert got[0][2] == pytest.approx(100.0 * 6 / 18)


def test_histogram_puts_the_maximum_in_the_last_bin(edge):
    got = {r.bin: r.n for r in ops.amount_histogram(edge).collect()}
    expected = {b: 0 for b in range(20)} | {0: 2, 1: 2, 2: 3, 10: 1, 19: 1}
    assert got == expected


def test_trend_counts_rows_and_skips_null_amounts(edge):
    rows = ops.amount_trend(edge, block_rows=5).collect()
    assert [r.invoice_id for r in rows] == [1, 2, 6, 3, 4, 7, 5, 8, 9, 10, 12, 11]
    assert [r.trend for r in rows] == pytest.approx(
        [100, 100, 70, 70, 70, 50, 350, 380, 272.5, 272.5, 387.5, 137.5]
    )


def test_density_counts_amounts_per_observed_pair(edge):
    rows = {(str(r.date), r.vendor): r.n for r in ops.vendor_date_density(edge).collect()}
    assert len(rows) == 8
    assert rows[("2025-01-01", "A")] == 2
    assert rows[("2025-01-02", "A")] == 0
    assert rows[("2025-01-04", "D")] == 0
    assert sorted(v for k, v in rows.items() if k not in {("2025-01-01", "A"), ("2025-01-02", "A"), ("2025-01-04", "D")}) == [1] * 5


def test_matrix_is_zero_filled(edge):
    axis = ops.vendor_axis(edge)
    rows = ops.vendor_date_matrix(edge, axis).collect()
    vendors = [r.vendor for r in axis.orderBy("position").collect()]
    assert vendors == sorted(vendors) and len(rows) == 4
    cells = {(r.date, v): n for r in rows for v, n in zip(vendors, r.counts, strict=True) if n}
    assert cells == {(r.date, r.vendor): r.n for r in ops.vendor_date_density(edge).collect() if r.n}


def test_annotation_flags_sum_to_report_rows(edge):
    flags = ops.annotate_risk_flags(edge)
    total = flags.select(
        sum(F.col(c).cast("int") for c in ["is_duplicate", "is_anomaly", "is_missing", "is_high_frequency", "is_amount_deviation"]).alias("t")
    ).agg(F.sum("t")).first()[0]
    assert total == ops.risk_report(edge).count() == 18


def test_summary_row(edge):
    row = ops.audit_summary(AuditContext(edge)).first()
    assert row.n_rows == 12
    assert row.amount_threshold == pytest.approx(600.0)
    assert row.frequency_threshold == pytest.approx(4.2)
    assert (row.n_duplicate, row.n_anomaly, row.n_missing, row.n_high_frequency, row.n_amount_deviation) == (4, 1, 6, 5, 2)
    assert row.n_report_rows == 18
    assert row.n_flagged_rows == 10


def test_duplicate_groups(edge):
    got = {(r.vendor, r.amount, r.date): (r.n_rows, list(r.invoice_ids), r.excess_amount) for r in ops.duplicate_groups(edge).collect()}
    assert got == {("A", 100.0, "2025-01-01"): (2, [1, 2], 100.0), ("A", None, "2025-01-02"): (2, [3, 4], None)}


# Degenerate tables --------------------------------------------------------


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ops.risk_report(empty).count() == 0
    assert ops.risk_report(empty).columns == ["invoice_id", "vendor", "amount", "date", "description", "risk_type"]
    assert ops.amount_threshold(empty).first().threshold is None
    hist = ops.amount_histogram(empty).collect()
    assert len(hist) == 20 and hist[0].lower == 0.0 and hist[-1].upper == pytest.approx(1.0)
    assert sum(r.n for r in hist) == 0


def test_one_row(spark):
    one = spark.createDataFrame([(1, "A", 5.0, "2025-01-01", "x")], SCHEMA)
    assert ops.risk_report(one).count() == 0
    hist = ops.amount_histogram(one).collect()
    assert hist[0].lower == 4.5 and hist[-1].upper == pytest.approx(5.5)
    assert sum(r.n for r in hist) == 1


def test_constant_amounts_and_equal_vendor_counts(spark):
    rows = [(i, "AB"[i % 2], 10.0, f"2025-01-{i + 1:02d}", "x") for i in range(6)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert ops.flag_anomalies(df).count() == 0
    assert ops.flag_frequent_vendors(df).count() == 0
    assert ops.flag_amount_deviation(df).count() == 0


def test_all_null_amounts(spark):
    rows = [(i, "A", None, "2025-01-01", "x") for i in range(3)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert ops.flag_anomalies(df).count() == 0
    assert ops.vendor_mean_amount(df).first().mean_amount is None
    assert ops.flag_missing(df).count() == 3
    assert ops.flag_duplicates(df).count() == 3


def test_nan_is_read_as_null(spark, edge):
    rows = [r if r[0] != 3 else (3, "A", math.nan, "2025-01-02", "x") for r in EDGE_ROWS]
    df = spark.createDataFrame(rows, SCHEMA)
    assert ids(ops.flag_duplicates(df)) == [1, 2, 3, 4]
    assert ids(ops.flag_missing(df)) == [3, 4, 7, 10, 11, 12]
    assert ops.amount_threshold(df).first().threshold == pytest.approx(600.0)
    assert [r.invoice_id for r in ops.risk_report(df).collect()] == [5, 9, 5, 1, 2, 3, 4, 1, 2, 5, 3, 4, 3, 4, 7, 10, 11, 12]


def test_extra_column_passes_through_and_counts_as_missing(spark):
    df = spark.createDataFrame([(1, "A", 1.0, "2025-01-01", "x", None)], SCHEMA + ", note string")
    found = ops.flag_missing(df)
    assert found.columns[-2:] == ["note", "risk_type"]
    assert found.count() == 1


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([(1, "A")], "invoice_id long, vendor string")
    with pytest.raises(ValueError, match="amount, date, description"):
        AuditContext(df)


def test_wrong_type_is_named(spark):
    df = spark.createDataFrame([("1", "A", 1.0, "2025-01-01", "x")], "invoice_id string, vendor string, amount double, date string, description string")
    with pytest.raises(ValueError, match="invoice_id"):
        AuditContext(df)


def test_pairs_without_amounts_are_zero_in_the_matrix(spark):
    rows = [(1, "Acme Co.", 1.0, "2025-01-01", "x"), (2, "B.V. Two", None, "2025-01-02", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [r.counts for r in ops.vendor_date_matrix(table, ops.vendor_axis(table)).collect()] == [[1, 0], [0, 0]]
    assert ops.vendor_date_matrix(table.limit(0), ops.vendor_axis(table.limit(0))).count() == 0


def test_malformed_date_stops_the_trend(spark):
    rows = [(1, "A", 1.0, "05/03/2025", "x")]
    with pytest.raises(Exception, match="05/03/2025"):
        ops.amount_trend(spark.createDataFrame(rows, SCHEMA)).collect()


def test_results_do_not_depend_on_partitioning(edge):
    a = [tuple(r) for r in ops.risk_report(edge.repartition(1)).collect()]
    b = [tuple(r) for r in ops.risk_report(edge.repartition(7)).collect()]
    assert a == b
