"""Typed invoice records from the raw lines of CSV ledger exports.

Input is one row per physical line: ``file_id``, ``line_no`` (1-based) and
``line`` (the text without its newline). Each export starts with the header
``invoice_id,vendor,amount,date,description``; fields are comma-separated, a
field may be double-quoted, a quote inside one is doubled, and a quoted field
may hold commas and newlines, so one record can span several lines
(:mod:`ledger_audit.sources.csv_records` puts them together).

One trailing carriage return is dropped from each line; empty fields and null
tokens become null, quoted or not, and text is never trimmed. A file is rejected
whole when its header is wrong or any record has more than five fields, a
non-integer invoice number or a non-numeric amount.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.sources.csv_records import INTEGER, NUMBER, assemble_records, fields_of, is_blank

HEADER = "invoice_id,vendor,amount,date,description"
FIELDS = ("invoice_id", "vendor", "amount", "date", "description")

# Lines per chunk of the distributed prefix sums.
CHUNK_LINES = 8192


def parse_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per record with its five text fields and a ``_reason`` for broken ones.

    ``line_no`` is the record's first line. Blank records are left out. A file's
    first record has ``_header_ok`` instead. ``_reason`` is the first of
    ``surplus_field``, ``bad_invoice_id`` and ``bad_amount`` that applies, or null.
    """
    text = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    chunk = F.floor(F.col("line_no") / chunk_lines)
    records = assemble_records(lines.select("file_id", "line_no", chunk.alias("chunk"), text.alias("text")), "file_id", "chunk", "line_no")
    records = records.withColumnRenamed("first", "line_no").where(~is_blank(F.col("text")) | (F.col("line_no") == 1))
    typed = records.withColumn("_fields", fields_of(F.col("text"))).select(
        "file_id",
        "line_no",
        "text",
        F.size("_fields").alias("_n_fields"),
        *[F.get("_fields", F.lit(i)).alias(name) for i, name in enumerate(FIELDS)],
    )
    reason = (
        F.when(F.col("_n_fields") > len(FIELDS), F.lit("surplus_field"))
        .when(F.col("invoice_id").isNotNull() & ~F.col("invoice_id").rlike(INTEGER), F.lit("bad_invoice_id"))
        .when(
            F.col("invoice_id").isNotNull() & F.col("invoice_id").try_cast("long").isNull(),
            F.lit("bad_invoice_id"),
        )
        .when(F.col("amount").isNotNull() & ~F.col("amount").rlike(NUMBER), F.lit("bad_amount"))
    )
    return typed.select(
        "*",
        F.when(F.col("line_no") == 1, F.col("text") == F.lit(HEADER)).alias("_header_ok"),
        F.when(F.col("line_no") != 1, reason).alias("_reason"),
    )


@dataclass(frozen=True)
class LedgerLoad:
    """The accepted records of a set of exports and the files rejected."""

    records: DataFrame
    rejects: DataFrame


def load_exports(
    lines: DataFrame,
    manifest: DataFrame | None = None,
    chunk_lines: int = CHUNK_LINES,
    *,
    stage: bool = False,
) -> LedgerLoad:
    """Parse exports into typed records, rejecting any file with a broken record.

    ``records``: ``file_id``, ``line_no`` (first physical line), ``invoice_id``
    BIGINT, ``vendor``, ``amount`` DOUBLE, ``date`` (text), ``description``,
    for accepted files only. ``rejects``: ``file_id``, ``reason`` and the first
    offending ``line_no``; with a ``manifest`` (``file_id`` per listed file),
    listed files without lines are rejected as ``missing``. With ``stage`` the
    parsed records are checkpointed once (reliably, under the session's
    checkpoint folder), so reading both outputs parses the lines once.
    """
    files = lines.select("file_id").distinct()
    parsed = parse_lines(lines, chunk_lines)
    if stage:
        parsed = parsed.checkpoint(eager=True)
    header = parsed.where(F.col("line_no") == 1).select("file_id", F.col("_header_ok").alias("_ok"))
    bad_header = (
        files.join(header, "file_id", "left")
        .where(~F.coalesce(F.col("_ok"), F.lit(False)))
        .select("file_id", F.lit("bad_header").alias("reason"), F.lit(1).cast("long").alias("line_no"))
    )
    first_bad = (
        parsed.where(F.col("_reason").isNotNull())
        .groupBy("file_id")
        .agg(F.min(F.struct("line_no", "_reason")).alias("_first"))
        .select("file_id", F.col("_first._reason").alias("reason"), F.col("_first.line_no").alias("line_no"))
    )
    broken = bad_header.unionByName(first_bad.join(bad_header.select("file_id"), "file_id", "left_anti"))
    rejects = broken
    if manifest is not None:
        missing = (
            manifest.select("file_id")
            .distinct()
            .join(files, "file_id", "left_anti")
            .select("file_id", F.lit("missing").alias("reason"), F.lit(None).cast("long").alias("line_no"))
        )
        rejects = broken.unionByName(missing)
    records = (
        parsed.where(F.col("line_no") != 1)
        .join(broken.select("file_id"), "file_id", "left_anti")
        .select(
            "file_id",
            "line_no",
            F.col("invoice_id").try_cast("long").alias("invoice_id"),
            "vendor",
            F.col("amount").try_cast("double").alias("amount"),
            "date",
            "description",
        )
    )
    return LedgerLoad(records=records, rejects=rejects)
