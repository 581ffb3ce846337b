"""Column names, risk labels and the small expressions every audit step shares.

Everything here is a plain Spark ``Column`` expression, so it stays inside
whole-stage code generation wherever it is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five fields an invoice ledger must carry, in report column order.
INVOICE_FIELDS = ("invoice_id", "vendor", "amount", "date", "description")

# Risk labels, one per rule, in the order they sort in the report.
AMOUNT_DEVIATION = "Amount Deviation"
ANOMALY = "Anomaly"
DUPLICATE = "Duplicate"
HIGH_FREQUENCY = "High Frequency"
MISSING_DATA = "Missing Data"
RISK_LABELS = (AMOUNT_DEVIATION, ANOMALY, DUPLICATE, HIGH_FREQUENCY, MISSING_DATA)

# The boolean flag column that carries each label on an annotated ledger.
FLAG_COLUMNS = {
    DUPLICATE: "is_duplicate",
    ANOMALY: "is_anomaly",
    MISSING_DATA: "is_missing",
    HIGH_FREQUENCY: "is_high_frequency",
    AMOUNT_DEVIATION: "is_amount_deviation",
}

# The duplicate rule's key: the same vendor, amount and date text.
DUPLICATE_KEYS = ("vendor", "amount", "date")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)
_NUMERIC = _INTEGRAL + _FRACTIONAL + (T.DecimalType,)


def require_columns(df: DataFrame, columns: Iterable[str] = INVOICE_FIELDS) -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")


def require_types(df: DataFrame) -> None:
    """Raise ``ValueError`` naming the first invoice field of the wrong type.

    ``invoice_id`` must be an integer, ``amount`` a number and the three text
    fields strings.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    expected = {
        "invoice_id": (_INTEGRAL, "an integer"),
        "amount": (_NUMERIC, "a number"),
        "vendor": ((T.StringType,), "text"),
        "date": ((T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType), "text or a date"),
        "description": ((T.StringType,), "text"),
    }
    for name, (allowed, what) in expected.items():
        if name in types and not isinstance(types[name], allowed):
            raise ValueError(
                f"column {name} must be {what}, found {types[name].simpleString()}"
            )


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_fractional(df: DataFrame, column: str) -> bool:
    """True when ``column`` holds floating point values that may be NaN."""
    return isinstance(df.schema[column].dataType, _FRACTIONAL)


def amount_value(df: DataFrame, column: str = "amount") -> Column:
    """The amount as a double with NaN read as null, the way every rule sees it."""
    c = F.col(column)
    if is_fractional(df, column):
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))
    return c.cast("double")


def amount_above(df: DataFrame, threshold: float, column: str = "amount") -> Column:
    """``amount > threshold`` with NaN read as null, in a form Parquet can push down.

    Spark orders NaN above every number, so the bare comparison is guarded
    by ``NOT isnan``; the comparison itself reaches the scan as a filter.
    """
    c = F.col(column)
    test = c > F.lit(threshold)
    if is_fractional(df, column):
        test = test & ~F.isnan(c)
    return test


def any_missing(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when any of ``columns`` (default: all) is null, or a float is NaN."""
    names = list(columns) if columns is not None else list(df.columns)
    if not names:
        return F.lit(False)
    tests = []
    for name in names:
        c = quoted(name)
        tests.append(c.isNull() | F.isnan(c) if is_fractional(df, name) else c.isNull())
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def day_of(df: DataFrame, column: str = "date") -> Column:
    """The invoice date as a ``DATE``.

    Text must be a valid ``yyyy-MM-dd`` date (strictly, see :func:`valid_day`);
    anything else stops the query with an error that quotes the offending
    text. Null stays null.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    text = c.cast("string")
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(F.concat(F.lit("invalid invoice date, expected yyyy-MM-dd: "), text)).cast(
                "date"
            )
        )
    )


def valid_day(column: str = "date") -> Column:
    """True when a text date is a valid ``yyyy-MM-dd`` day.

    The pattern is strict: no missing zero padding, surrounding spaces,
    other separators or impossible days such as 2025-02-30.
    """
    return F.try_to_date(F.col(column).cast("string"), "yyyy-MM-dd").isNotNull()
