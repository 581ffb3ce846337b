"""Exact and approximate interpolated quantiles that scale past one task.

The audit's thresholds are the linear-interpolation quantile: sort the ``n``
non-null values as ``x[0..n-1]``, let ``h = q * (n - 1)`` and ``k = floor(h)``;
the quantile is ``x[k] + (h - k) * (x[k + 1] - x[k])``, or ``x[k]`` when
``k = n - 1``. The formula is evaluated in exactly that form because an
equivalent-looking one (``(1 - f) * x[k] + f * x[k + 1]``) can land one ulp
away from ``x[k]`` when the two neighbours are equal, and the rules compare
strictly against the threshold.

Spark's own ``percentile`` aggregate merges a map of every distinct value in
a single task. :func:`exact_quantile` instead narrows the search with
``percentile_approx`` brackets and counts, so only a bounded slice of the
values is ever ranked exactly, and only scalars reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A slice of at most this many values is ranked exactly in one small job.
EXACT_SLICE_ROWS = 1_000_000
# Half-width of the first rank bracket, as a fraction of the slice.
BRACKET = 0.001
# Accuracy handed to percentile_approx: rank error about slice/ACCURACY.
ACCURACY = 10_000


def interpolate(xk: float, xk1: float, h: float) -> float:
    """``x[k] + (h - k) * (x[k + 1] - x[k])`` with ``k = floor(h)``."""
    return xk + (h - math.floor(h)) * (xk1 - xk)


def _values_at_ranks(values: DataFrame, ranks: Sequence[int]) -> list[float]:
    """The values at the given 0-based ranks of ``values.x`` (ascending).

    ``values`` must be a bounded slice: its distinct values are counted and
    ranked in one window.
    """
    counted = values.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    upto = F.sum("c").over(Window.orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    counted = counted.withColumn("upto", upto)
    hit = None
    for r in ranks:
        t = (F.col("upto") - F.col("c") <= F.lit(r)) & (F.lit(r) < F.col("upto"))
        hit = t if hit is None else hit | t
    rows = counted.where(hit).select("x", (F.col("upto") - F.col("c")).alias("start"), "upto").collect()
    out = []
    for r in ranks:
        match = [row.x for row in rows if row.start <= r < row.upto]
        if not match:
            raise RuntimeError(f"rank {r} not found while selecting a quantile")
        out.append(float(match[0]))
    return out


def exact_quantile(
    df: DataFrame,
    column: Column | str,
    q: float,
    *,
    count: int | None = None,
    slice_rows: int = EXACT_SLICE_ROWS,
) -> float | None:
    """Exact interpolated ``q`` quantile of the non-null values of ``column``.

    Returns ``None`` when there is no value. Values must be numeric and free of
    NaN (see :func:`ledger_audit.functions.columns.amount_value`). Pass
    ``count``, the number of non-null values, when it is already known to save
    a pass.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError(f"quantile must be within [0, 1], got {q}")
    x = F.col(column) if isinstance(column, str) else column
    values = df.select(x.cast("double").alias("x")).where(F.col("x").isNotNull())
    n = values.count() if count is None else int(count)
    if n == 0:
        return None
    h = q * (n - 1)
    k = math.floor(h)
    ranks = [k] if k + 1 >= n else [k, k + 1]

    offset, size, bracket = 0, n, BRACKET
    while size > slice_rows:
        lo_t, hi_t = ranks[0] - offset, ranks[-1] - offset
        f_lo = max(0.0, lo_t / (size - 1) - bracket)
        f_hi = min(1.0, hi_t / (size - 1) + bracket)
        a, b = values.agg(
            F.percentile_approx("x", F.array(F.lit(f_lo), F.lit(f_hi)), ACCURACY)
        ).first()[0]
        counts = values.agg(
            F.count_if(F.col("x") < a).alias("below"),
            F.count_if(F.col("x").between(a, b)).alias("inside"),
        ).first()
        below, inside = counts.below, counts.inside
        if offset + below <= ranks[0] and ranks[-1] < offset + below + inside:
            if a == b:
                return float(a)
            if inside >= size:
                break
            values = values.where(F.col("x").between(a, b))
            offset, size = offset + below, inside
        elif f_lo == 0.0 and f_hi == 1.0:
            break
        else:
            bracket *= 4
    picked = _values_at_ranks(values, [r - offset for r in ranks])
    return interpolate(picked[0], picked[-1], h)


def grouped_exact_quantile(
    df: DataFrame, by: Sequence[str], column: Column | str, q: float, name: str = "threshold"
) -> DataFrame:
    """Exact interpolated ``q`` quantile of ``column`` within each ``by`` group.

    One row per group that has a non-null value. Each group's distinct values
    are ranked by a window partitioned by the group, so a group costs a sort of
    its distinct values, not of its rows.
    """
    x = F.col(column) if isinstance(column, str) else column
    keys = [F.col(b) for b in by]
    counted = (
        df.select(*keys, x.cast("double").alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy(*by, "x")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    upto = F.sum("c").over(
        Window.partitionBy(*by).orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("c").over(Window.partitionBy(*by))
    ranked = counted.withColumn("upto", upto).withColumn("n", total)
    h = F.lit(float(q)) * (F.col("n") - 1).cast("double")
    k = F.floor(h)
    k1 = F.least(k + 1, F.col("n") - 1)
    start = F.col("upto") - F.col("c")

    def holds(rank: Column) -> Column:
        return (start <= rank) & (rank < F.col("upto"))

    per_group = ranked.groupBy(*by).agg(
        F.max(F.when(holds(k), F.col("x"))).alias("xk"),
        F.max(F.when(holds(k1), F.col("x"))).alias("xk1"),
        F.first(h).alias("h"),
    )
    return per_group.select(
        *by,
        (F.col("xk") + (F.col("h") - F.floor("h")) * (F.col("xk1") - F.col("xk"))).alias(name),
    )


def approx_quantile(df: DataFrame, column: Column | str, q: float, error: float) -> float | None:
    """A value between the exact quantiles at ``q - error`` and ``q + error``.

    The two values that the exact quantile lies between are taken from the bounded
    sketch of ``percentile_approx``, whose ranks are off by a tenth of ``error`` at
    most, and not at all on few values, where a neighbour would be too far away.
    """
    if error <= 0:
        raise ValueError("error must be positive")
    x = F.col(column) if isinstance(column, str) else column
    accuracy = int(min(2**31 - 1, math.ceil(10.0 / error)))
    values = df.select(x.cast("double").alias("x")).where(F.col("x").isNotNull())
    n = values.count()
    if n == 0:
        return None
    h = q * (n - 1)
    # The sketch answers a fraction f with the value of rank ceil(f * n), counted from 1.
    ranks = [math.floor(h) + 1, min(math.floor(h) + 2, n)]
    found = values.agg(F.percentile_approx("x", [(r - 0.5) / n for r in ranks], accuracy)).first()[0]
    return interpolate(found[0], found[1], h)
