"""The typed invoice ledger: the entry step of every audit job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_audit.functions.columns import (
    INVOICE_FIELDS,
    amount_value,
    require_columns,
    require_types,
)


def validate_invoices(df: DataFrame) -> DataFrame:
    """Check an invoice table and read NaN amounts as null.

    The five invoice fields must be present with usable types (an integer
    ``invoice_id``, a numeric ``amount``, text ``vendor``, ``date`` and
    ``description``); the error names every absent column, or the first
    column of the wrong type. Other columns pass through unchanged, and text
    is never trimmed, re-cased or normalised.
    """
    require_columns(df, INVOICE_FIELDS)
    require_types(df)
    for name, kinds, what in (("date", (T.StringType,), "text"), ("amount", (T.DoubleType, T.FloatType), "floating point")):
        if not isinstance(df.schema[name].dataType, kinds):
            raise ValueError(f"column {name} must be {what}, found {df.schema[name].dataType.simpleString()}")
    out = [
        amount_value(df, "amount").alias("amount") if c == "amount" else F.col(c)
        for c in df.columns
    ]
    return df.select(*out)


def read_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Scan an invoice ledger stored as Parquet and validate it."""
    return validate_invoices(spark.read.parquet(path))
