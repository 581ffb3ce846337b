"""The five risk rules, alone or fused into one pass over the ledger.

Each rule returns the rows it flags with every input column unchanged plus a
constant ``risk_type``. A rule reads amounts with NaN as null, so a NaN amount
is missing data, never an anomaly or a deviation.

Scale notes. Rules that need a per-vendor figure join a vendor-level
aggregate back to the rows; that aggregate has one row per vendor and is
broadcast only when its counted size is under :data:`BROADCAST_VENDORS`.
The duplicate rule aggregates its key first (map-side combine), then joins
the keys that occur more than once back to the rows, null-safely; adaptive
execution splits a hot key across tasks on the row side. A window over the
key would instead put a hot vendor-amount-date group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.session import checkpoint_root, scratch_path
from ledger_audit.functions.columns import (
    AMOUNT_DEVIATION,
    ANOMALY,
    DUPLICATE,
    DUPLICATE_KEYS,
    FLAG_COLUMNS,
    amount_above,
    HIGH_FREQUENCY,
    INVOICE_FIELDS,
    MISSING_DATA,
    amount_value,
    any_missing,
    require_columns,
    require_types,
    quoted,
)
from ledger_audit.functions.quantiles import exact_quantile, grouped_exact_quantile
from ledger_audit.operators.stats import amount_threshold_value, vendor_stats

# Largest vendor table that is broadcast to the rows instead of shuffled.
BROADCAST_VENDORS = 500_000
# Largest table of repeated duplicate keys that is broadcast to the rows.
BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class AuditSettings:
    """Parameters of the five rules.

    ``by`` scopes the audit: with ``("file_id",)`` every quantile, vendor count,
    vendor mean and duplicate group is taken within one file. ``missing_columns``
    limits the missing-data rule to those columns (default: every column).
    """

    quantile: float = 0.9
    low: float = 0.2
    high: float = 2.0
    keys: tuple[str, ...] = DUPLICATE_KEYS
    by: tuple[str, ...] = ()
    missing_columns: tuple[str, ...] | None = None


class AuditContext:
    """The figures all five rules need, computed once per input table.

    Thresholds of a whole-table audit are exact scalars, so they reach the
    Parquet scan as plain literals. A scoped audit keeps one row of thresholds
    per scope group instead.
    """

    def __init__(self, df: DataFrame, settings: AuditSettings | None = None):
        self.settings = settings or AuditSettings()
        s = self.settings
        require_columns(df, [*INVOICE_FIELDS, *s.by])
        require_types(df)
        self.df = df
        self._keys: DataFrame | None = None
        self.group_thresholds: DataFrame | None = None
        if s.by:
            self.vendors = vendor_stats(df, s.by)
            self.amount_threshold = None
            self.frequency_threshold = None
            self.n_vendors = None
            amounts = grouped_exact_quantile(df, s.by, amount_value(df), s.quantile, "amount_threshold")
            counts = grouped_exact_quantile(self.vendors, s.by, "n", s.quantile, "frequency_threshold")
            self.group_thresholds = amounts.join(counts, list(s.by), "full_outer")
        else:
            # One aggregate over the vendor column (null vendor included) gives
            # the vendor table, its size and the number of amounts; it is
            # written once because every rule reads it.
            per_vendor = (
                df.groupBy("vendor")
                .agg(
                    F.count(F.lit(1)).alias("n"),
                    F.count(amount_value(df)).alias("n_amounts"),
                    F.avg(amount_value(df)).alias("mean_amount"),
                )
            )
            per_vendor = settled(per_vendor)
            sizes = per_vendor.agg(
                F.count_if(F.col("vendor").isNotNull()).alias("vendors"),
                F.sum("n_amounts").alias("amounts"),
            ).first()
            self.vendors = per_vendor.where(F.col("vendor").isNotNull()).select("vendor", "n", "mean_amount")
            self.n_vendors = int(sizes.vendors)
            amounts = int(sizes.amounts or 0)
            self.amount_threshold = exact_quantile(df, amount_value(df), s.quantile, count=amounts)
            self.frequency_threshold = exact_quantile(self.vendors, "n", s.quantile, count=self.n_vendors)

    # Per-row pieces -----------------------------------------------------

    def _vendor_side(self) -> DataFrame:
        s = self.settings
        v = self.vendors
        if s.by:
            v = v.join(self.group_thresholds.select(*s.by, "frequency_threshold"), list(s.by), "left")
            busy = F.col("n") > F.col("frequency_threshold")
        elif self.frequency_threshold is None:
            busy = F.lit(False)
        else:
            busy = F.col("n") > F.lit(self.frequency_threshold)
        side = v.select(
            *[F.col(b).alias(f"_v_{b}") for b in s.by],
            F.col("vendor").alias("_v_vendor"),
            F.coalesce(busy, F.lit(False)).alias("_v_busy"),
            F.col("mean_amount").alias("_v_mean"),
        )
        if not s.by and self.n_vendors is not None and self.n_vendors <= BROADCAST_VENDORS:
            side = F.broadcast(side)
        return side

    def duplicate_keys(self) -> DataFrame:
        """Keys (within scope) shared by two or more rows, with their row counts.

        For a whole-table audit the key table is counted once (and cached);
        under :data:`BROADCAST_KEYS` rows it is broadcast to the rows, above
        that the rows are shuffled by key and adaptive execution splits a hot
        key.
        """
        if self._keys is None:
            keys = duplicate_keys(self.df, self.settings.keys, self.settings.by)
            if not self.settings.by:
                keys = checked_broadcast(keys, BROADCAST_KEYS)
            self._keys = keys
        return self._keys

    def _dup_condition(self, left: DataFrame, right: DataFrame) -> Column:
        return duplicate_match(left, right, self.settings.keys, self.settings.by)

    def annotate(self) -> DataFrame:
        """Every input row with one never-null boolean per rule."""
        s = self.settings
        df = self.df
        cols = list(df.columns)
        base = df.withColumn("_a_amount", amount_value(df))
        vendors = self._vendor_side()
        vcond = F.col("vendor") == F.col("_v_vendor")
        for b in s.by:
            vcond = vcond & (F.col(b) == F.col(f"_v_{b}"))
        joined = base.join(vendors, vcond, "left")
        keys = self.duplicate_keys()
        joined = joined.join(keys, self._dup_condition(joined, keys), "left")
        if s.by:
            scoped = self.group_thresholds.select(*[F.col(b).alias(f"_t_{b}") for b in s.by], "amount_threshold")
            joined = joined.join(
                checked_broadcast(scoped, BROADCAST_VENDORS),
                _and_all([F.col(b) == F.col(f"_t_{b}") for b in s.by]),
                "left",
            )
            above = F.col("_a_amount") > F.col("amount_threshold")
        elif self.amount_threshold is None:
            above = F.lit(False)
        else:
            above = F.col("_a_amount") > F.lit(self.amount_threshold)
        mean = F.col("_v_mean")
        deviates = (F.col("_a_amount") < F.lit(s.low) * mean) | (F.col("_a_amount") > F.lit(s.high) * mean)
        missing_cols = list(s.missing_columns) if s.missing_columns is not None else cols
        return joined.select(
            *[quoted(c) for c in cols],
            F.col("_k_rows").isNotNull().alias(FLAG_COLUMNS[DUPLICATE]),
            F.coalesce(above, F.lit(False)).alias(FLAG_COLUMNS[ANOMALY]),
            any_missing(df, missing_cols).alias(FLAG_COLUMNS[MISSING_DATA]),
            F.coalesce(F.col("_v_busy"), F.lit(False)).alias(FLAG_COLUMNS[HIGH_FREQUENCY]),
            F.coalesce(deviates, F.lit(False)).alias(FLAG_COLUMNS[AMOUNT_DEVIATION]),
        )

    # Single rules ---------------------------------------------------------

    def _labelled(self, rows: DataFrame, label: str) -> DataFrame:
        return rows.select(*[quoted(c) for c in self.df.columns], F.lit(label).alias("risk_type"))

    def duplicates(self) -> DataFrame:
        base = self.df.withColumn("_a_amount", amount_value(self.df))
        keys = self.duplicate_keys()
        return self._labelled(base.join(keys, self._dup_condition(base, keys), "left_semi"), DUPLICATE)

    def anomalies(self) -> DataFrame:
        if self.settings.by:
            return self._from_flags(ANOMALY)
        if self.amount_threshold is None:
            return self._labelled(self.df.where(F.lit(False)), ANOMALY)
        return self._labelled(self.df.where(amount_above(self.df, self.amount_threshold)), ANOMALY)

    def missing(self) -> DataFrame:
        s = self.settings
        cols = list(s.missing_columns) if s.missing_columns is not None else list(self.df.columns)
        return self._labelled(self.df.where(any_missing(self.df, cols)), MISSING_DATA)

    def frequent_vendors(self) -> DataFrame:
        if self.settings.by:
            return self._from_flags(HIGH_FREQUENCY)
        if self.frequency_threshold is None:
            return self._labelled(self.df.where(F.lit(False)), HIGH_FREQUENCY)
        busy = self.vendors.where(F.col("n") > F.lit(self.frequency_threshold)).select("vendor")
        if self.n_vendors is not None and self.n_vendors <= BROADCAST_VENDORS:
            busy = F.broadcast(busy)
        return self._labelled(self.df.join(busy, "vendor", "left_semi"), HIGH_FREQUENCY)

    def amount_deviations(self) -> DataFrame:
        if self.settings.by:
            return self._from_flags(AMOUNT_DEVIATION)
        s = self.settings
        means = self.vendors.select(F.col("vendor").alias("_v_vendor"), F.col("mean_amount").alias("_v_mean"))
        if self.n_vendors is not None and self.n_vendors <= BROADCAST_VENDORS:
            means = F.broadcast(means)
        amt = amount_value(self.df)
        joined = self.df.join(means, F.col("vendor") == F.col("_v_vendor"), "inner")
        mean = F.col("_v_mean")
        hit = (amt < F.lit(s.low) * mean) | (amt > F.lit(s.high) * mean)
        return self._labelled(joined.where(hit), AMOUNT_DEVIATION)

    def _from_flags(self, label: str) -> DataFrame:
        return self._labelled(self.annotate().where(F.col(FLAG_COLUMNS[label])), label)


def duplicate_keys(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS, by: Sequence[str] = ()) -> DataFrame:
    """Keys (within ``by``) shared by two or more rows, with their row counts.

    Columns are the key columns prefixed ``_k_`` plus ``_k_rows``; the amount
    key is read with NaN as null.
    """
    cols = [*by, *keys]
    exprs = [(amount_value(df, c) if c == "amount" else F.col(c)).alias(f"_k_{c}") for c in cols]
    return (
        df.select(*exprs)
        .groupBy(*[f"_k_{c}" for c in cols])
        .agg(F.count(F.lit(1)).alias("_k_rows"))
        .where(F.col("_k_rows") > 1)
    )


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder.

    Unlike a cached table it is tied to this very result: a later query over the
    same path, whose files may have changed, never picks it up.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once into Parquet files under the working folder.

    These take a fraction of a checkpoint's space, which counts for tables as long as the
    ledger, and a later step reads only the columns it needs.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(df: DataFrame, limit: int) -> DataFrame:
    """``df`` written once and counted; marked for broadcast when it has at most ``limit`` rows.

    Above the limit the caller's join shuffles both sides instead.
    """
    df = settled(df)
    return F.broadcast(df) if df.count() <= limit else df


def duplicate_match(left: DataFrame, right: DataFrame, keys: Sequence[str], by: Sequence[str]) -> Column:
    """Null-safe equality of a row (with ``_a_amount``) and a duplicate key."""
    conds = []
    for c in [*by, *keys]:
        lhs = left["_a_amount"] if c == "amount" else left[c]
        conds.append(lhs.eqNullSafe(right[f"_k_{c}"]))
    return _and_all(conds)


def _and_all(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _context(df: DataFrame, settings: AuditSettings | None, **kw) -> AuditContext:
    if settings is None:
        settings = AuditSettings(**kw)
    return AuditContext(df, settings)


def flag_duplicates(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS) -> DataFrame:
    """Every row whose (vendor, amount, date) occurs on two or more rows.

    All members of a group are flagged, the first included; null equals null
    in each key column and NaN amounts count as null.
    """
    require_columns(df, [*INVOICE_FIELDS, *keys])
    base = df.withColumn("_a_amount", amount_value(df))
    found = checked_broadcast(duplicate_keys(df, keys), BROADCAST_KEYS)
    rows = base.join(found, duplicate_match(base, found, keys, ()), "left_semi")
    return rows.select(*[quoted(c) for c in df.columns], F.lit(DUPLICATE).alias("risk_type"))


def flag_anomalies(df: DataFrame, q: float = 0.9) -> DataFrame:
    """Rows whose amount is strictly above the global ``q`` quantile of amounts."""
    require_columns(df, INVOICE_FIELDS)
    threshold = amount_threshold_value(df, q)
    rows = df.where(F.lit(False)) if threshold is None else df.where(amount_above(df, threshold))
    return rows.withColumn("risk_type", F.lit(ANOMALY))


def flag_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with a null in any of ``columns`` (default: every column) or a NaN amount."""
    require_columns(df, INVOICE_FIELDS)
    return df.where(any_missing(df, columns)).withColumn("risk_type", F.lit(MISSING_DATA))


def flag_frequent_vendors(df: DataFrame, q: float = 0.9) -> DataFrame:
    """All rows of vendors whose row count is strictly above the ``q`` quantile of vendor counts."""
    return _context(df, None, quantile=q).frequent_vendors()


def flag_amount_deviation(df: DataFrame, low: float = 0.2, high: float = 2.0) -> DataFrame:
    """Rows below ``low`` times or above ``high`` times their vendor's mean amount."""
    require_columns(df, INVOICE_FIELDS)
    means = vendor_stats(df).select(F.col("vendor").alias("_v_vendor"), F.col("mean_amount").alias("_v_mean"))
    amt = amount_value(df)
    mean = F.col("_v_mean")
    joined = df.join(means, F.col("vendor") == F.col("_v_vendor"), "inner")
    hit = (amt < F.lit(low) * mean) | (amt > F.lit(high) * mean)
    return joined.where(hit).select(*[quoted(c) for c in df.columns], F.lit(AMOUNT_DEVIATION).alias("risk_type"))


def annotate_risk_flags(df: DataFrame, settings: AuditSettings | None = None) -> DataFrame:
    """The ledger with ``is_duplicate``, ``is_anomaly``, ``is_missing``,
    ``is_high_frequency`` and ``is_amount_deviation`` on every row."""
    return _context(df, settings).annotate()
