"""End-to-end audit runs that write their outputs.

A run reads a ledger, applies the five rules once (one annotated pass whose
findings are stored, so the report and its summary tables do not
re-run the rules), writes the report as ordered, headed CSV parts when it has rows
and writes each chart table as Parquet under the output folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit import operators as ops
from ledger_audit.functions.columns import INVOICE_FIELDS, require_columns, valid_day
from ledger_audit.operators.report import findings, report_order, sort_report
from ledger_audit.operators.rules import AuditContext, AuditSettings, settled, stored
from ledger_audit.session import checkpoint_root, scratch_path
from ledger_audit.sources.ledger_exports import FIELDS, LedgerLoad, load_exports
from ledger_audit.sources.report_csv import read_report_csv, write_report

REPORT_FILE = "risks_report.csv"


@dataclass
class AuditRun:
    """What a run produced: the sorted report and the paths it wrote."""

    report: DataFrame
    written: dict[str, str | None] = field(default_factory=dict)


class MalformedDateError(ValueError):
    """A ledger date is not a valid ``yyyy-MM-dd`` day.

    Raised after the report and the date-free tables are written, before the
    trend and density tables; ``run`` holds what was written.
    """

    def __init__(self, message: str, run: AuditRun):
        super().__init__(message)
        self.run = run


def _write_table(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def run_audit(
    df: DataFrame,
    out_dir: str,
    *,
    settings: AuditSettings | None = None,
    tiebreak: tuple[str, ...] = ("invoice_id",),
) -> AuditRun:
    """Run all five rules on ``df`` and write the report and chart tables.

    Writes the folder ``risks_report.csv`` (only when there are findings), then the
    vendor frequency, histogram and risk mix tables, checks every date, then
    writes the trend and density tables. Malformed dates stop the run before
    these two: they are written to ``malformed_dates`` with their row counts, and
    :class:`MalformedDateError` is raised.
    """
    require_columns(df, INVOICE_FIELDS)
    checkpoint_root(df.sparkSession)
    ctx = AuditContext(df, settings)
    found = stored(findings(ctx.annotate(), ctx.df.columns), "findings")
    report = settled(sort_report(found, tiebreak))  # sorted once, for the file and for the caller
    run = AuditRun(report=report)
    run.written["report"] = write_report(report, f"{out_dir}/{REPORT_FILE}", single_file=False)
    run.written["vendor_frequency"] = _write_table(ops.vendor_frequency(df), f"{out_dir}/vendor_frequency")
    run.written["amount_histogram"] = _write_table(ops.amount_histogram(df), f"{out_dir}/amount_histogram")
    run.written["risk_distribution"] = _write_table(ops.risk_distribution(found), f"{out_dir}/risk_distribution")
    bad = df.where(F.col("date").isNotNull() & ~valid_day("date")).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    bad = settled(bad)
    if not bad.isEmpty():
        run.written["malformed_dates"] = _write_table(bad, f"{out_dir}/malformed_dates")
        examples = ", ".join(repr(r.date) for r in bad.orderBy("date").limit(3).collect())
        raise MalformedDateError(f"dates not in yyyy-MM-dd form: {examples}", run)
    run.written["amount_trend"] = _write_table(ops.amount_trend(df), f"{out_dir}/amount_trend")
    run.written["vendor_date_density"] = _write_table(
        ops.vendor_date_density(df), f"{out_dir}/vendor_date_density"
    )
    return run


def full_audit(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The whole audit of a ledger folder's invoices; returns the sorted report."""
    df = spark.read.parquet(f"{tables}/invoices.parquet")
    return run_audit(df, out_dir or scratch_path(spark, "full-audit")).report


def load_ledger(spark: SparkSession, tables: str) -> LedgerLoad:
    """Parse the ledger folder's CSV export lines against its manifest."""
    lines = spark.read.parquet(f"{tables}/ledger_lines.parquet")
    manifest = spark.read.parquet(f"{tables}/ledger_files.parquet")
    checkpoint_root(spark)
    return load_exports(lines, manifest, stage=True)


def load_ledger_exports(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Load the accepted export records as a table, recording the rejected files.

    Writes ``records`` and ``rejects`` Parquet tables under ``out_dir`` and
    returns the records table as written.
    """
    out = out_dir or scratch_path(spark, "ledger-load")
    loaded = load_ledger(spark, tables)
    _write_table(loaded.records, f"{out}/records")
    _write_table(loaded.rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/records")


def ledger_export_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Every export file that cannot be loaded, with reason and first bad line."""
    return load_ledger(spark, tables).rejects.orderBy("file_id")


def _staged_records(spark: SparkSession, tables: str) -> DataFrame:
    return load_ledger(spark, tables).records.checkpoint(eager=True)


def audit_from_csv_exports(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Read the CSV exports, audit them as one ledger and write the report.

    ``file_id`` and ``line_no`` are lineage: they do not count as missing data
    and break ties in the report order. Malformed dates stop the run after the
    report is written and are recorded (see :func:`run_audit`); the report is
    returned either way.
    """
    records = _staged_records(spark, tables)
    settings = AuditSettings(missing_columns=FIELDS)
    out = out_dir or scratch_path(spark, "csv-audit")
    try:
        run = run_audit(records, out, settings=settings, tiebreak=("file_id", "line_no"))
    except MalformedDateError as stopped:
        run = stopped.run
    return run.report


def per_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each accepted export file as its own ledger.

    Quantiles, vendor counts, vendor means and duplicate groups are taken
    within one file. Sorted by file, then report order, then line.
    """
    records = _staged_records(spark, tables)
    ctx = AuditContext(records, AuditSettings(by=("file_id",), missing_columns=FIELDS))
    found = findings(ctx.annotate(), records.columns)
    order = [F.col("file_id").asc(), *report_order(found, ("line_no",))]
    keyed = found.withColumn("_row", F.monotonically_increasing_id())
    return keyed.orderBy(*order, F.col("_row")).drop("_row")


def write_risk_report(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the invoice risk report as one headed CSV file and read it back."""
    context = AuditContext(spark.read.parquet(f"{tables}/invoices.parquet"))
    report = sort_report(settled(findings(context.annotate(), context.df.columns)))
    path = write_report(report, f"{out_dir or scratch_path(spark, 'report')}/{REPORT_FILE}")
    if path is None:
        return report.limit(0)
    return read_report_csv(spark, path, report.schema)


def source_system_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Per source system: exports delivered, rejected and loaded, and the findings in their records."""
    loaded = load_ledger(spark, tables)
    records = settled(loaded.records)
    annotated = AuditContext(records, AuditSettings(missing_columns=FIELDS)).annotate()
    manifest, lines = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("ledger_files", "ledger_lines"))
    return ops.source_system_scorecard(manifest, lines, loaded.rejects, annotated)


PURCHASE_COLUMNS = ("order_id", "supplier_id", "vendor", "amount", "date")


def purchases(lines: DataFrame, orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One transaction per order and supplier from an ERP's purchase lines, in the shape of an invoice.

    ``amount`` is the exact sum of the lines' prices, null when one of them is missing;
    vendor and date are null where the supplier or order is unknown. ``invoice_id`` is
    the order and ``description`` the supplier's number.
    """
    price = F.col("l_extendedprice").cast("double")
    sound = price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf"))
    total = F.sum(F.when(sound, price).cast("decimal(38,10)"))
    bought = lines.groupBy(F.col("l_orderkey").alias("order_id"), F.col("l_suppkey").alias("supplier_id")).agg(
        F.when(F.bool_and(sound), F.round(total, 2).cast("double")).alias("amount")
    )
    dates = orders.select(F.col("o_orderkey").alias("order_id"), F.date_format("o_orderdate", "yyyy-MM-dd").alias("date"))
    names = suppliers.select(F.col("s_suppkey").alias("supplier_id"), F.col("s_name").alias("vendor"))
    joined = bought.join(dates, "order_id", "left").join(names, "supplier_id", "left")
    return joined.select(
        *PURCHASE_COLUMNS, F.col("order_id").cast("long").alias("invoice_id"), F.col("supplier_id").cast("string").alias("description")
    )


def erp_purchase_audit(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Audit the purchases of an ERP's ``lineitem``, ``orders`` and ``supplier`` tables; returns the sorted report."""
    lines, orders, suppliers = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("lineitem", "orders", "supplier"))
    bought = settled(purchases(lines, orders, suppliers))
    settings = AuditSettings(missing_columns=PURCHASE_COLUMNS)
    run = run_audit(bought, out_dir or scratch_path(spark, "purchase-audit"), settings=settings, tiebreak=("order_id", "supplier_id"))
    return run.report.select(*PURCHASE_COLUMNS, "risk_type")
