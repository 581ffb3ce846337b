"""Transactions from a folder of headed CSV files.

Files are read as lines, in as many splits as their size asks for, also where quoted
fields hold newlines; a single large file is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.sources.csv_records import INTEGER, NUMBER, ends_inside, fields_of, is_blank, read_records

# Columns with a type of their own, and the text that it accepts; all others are text.
TYPED = {"invoice_id": ("long", INTEGER), "amount": ("double", NUMBER)}


def _stop(reason: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"{reason}: "), text)).cast("boolean")


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files at ``path``; column names come from their header.

    Empty fields and missing-value tokens become null, text is not trimmed, blank
    lines are skipped and short records padded with null. ``invoice_id`` is read as
    BIGINT and ``amount`` as DOUBLE. The query stops, whichever columns it uses, at a
    record with more fields than the header, at an invoice number or amount that
    is not a number, at a quoted field that never ends and at a file with another
    header. A path without files is an error at once.
    """
    top = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0").first()
    if top is None:
        raise ValueError(f"no header line in {path}")
    header = top["value"].removesuffix("\r")
    names = spark.range(1).select(fields_of(F.lit(header))).first()[0]

    records = read_records(spark, path).withColumn("text", F.regexp_replace("text", r"\r\z", ""))
    fields = records.withColumn("fields", fields_of(F.col("text")))
    value = {name: F.get("fields", F.lit(i)) for i, name in enumerate(names)}

    text = F.col("text")
    checked = F.when(F.col("top"), F.when(text == header, False).otherwise(_stop("file with another header", text)))
    checked = checked.when(is_blank(text), False).when(ends_inside(text), _stop("quoted field never ends", text))
    checked = checked.when(F.size("fields") > len(names), _stop("record has more fields than the header", text))
    for name, (kind, pattern) in TYPED.items():
        if name in value:
            sound = value[name].rlike(pattern) & value[name].try_cast(kind).isNotNull()
            checked = checked.when(value[name].isNotNull() & ~sound, _stop(f"{name} is not a number", text))
    # A filter is kept whatever columns are read later, so no bad record gets by.
    rows = fields.where(checked.otherwise(True))
    return rows.select(*[value[n].try_cast(TYPED[n][0] if n in TYPED else "string").alias(n) for n in names])
