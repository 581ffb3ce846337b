"""The data behind the audit's charts, as tables.

The vendor activity bar chart is :func:`ledger_audit.operators.stats.vendor_frequency`;
the risk mix pie is :func:`ledger_audit.operators.report.risk_distribution`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.columns import amount_value, day_of, require_columns
from ledger_audit.functions.numbering import numbered

# Rows per block of the distributed trailing window in :func:`amount_trend`.
TREND_BLOCK_ROWS = 500_000


def amount_histogram(df: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-null amounts from minimum to maximum.

    Edge ``i`` is ``lo + i * ((hi - lo) / bins)``. Bin ``i`` holds
    ``lower <= x < upper``; the last bin also holds the maximum. With one
    distinct value the range is widened by 0.5 on each side; with no values it
    is [0, 1]. Every bin is present, empty ones with ``n = 0``.
    """
    require_columns(df, ["amount"])
    if bins < 1:
        raise ValueError("bins must be positive")
    x = amount_value(df)
    stats = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = stats.lo, stats.hi
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins

    def edge(i):
        return F.lit(lo) + i.cast("double") * F.lit(width)

    raw = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(bins)))
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")
    fixed = (
        F.when(x < edge(b), b - 1)
        .when((b < bins - 1) & (x >= edge(b + 1)), b + 1)
        .otherwise(b)
    )
    counts = (
        df.where(x.isNotNull())
        .select(fixed.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = df.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("lower"),
            edge(F.col("bin") + 1).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .orderBy("bin")
    )


def amount_trend(df: DataFrame, window: int = 5, *, block_rows: int = TREND_BLOCK_ROWS) -> DataFrame:
    """Each invoice in date order with a trailing ``window``-row mean of amounts.

    Rows are ordered by date (nulls last), then invoice number, across all
    vendors. A null amount takes a position but is left out of the mean.

    A window ordered over the whole table would run in one task. Instead the
    rows are range-sorted (so a busy day is split across tasks), each row gets
    its global position from per-partition counts, positions are cut into
    blocks of ``block_rows`` and the last ``window - 1`` rows of each block are
    copied into the next one, so the window can run per block. Blocks are
    range-partitioned, so the result comes out in order without a second
    sort. A table of at most ``block_rows`` rows is a single block and takes
    one window directly. The sorted, numbered rows are checkpointed once, so positions do
    not depend on a second evaluation of the sort.
    """
    require_columns(df, ["invoice_id", "date", "amount"])
    if window < 1:
        raise ValueError("window must be positive")
    if block_rows < window:
        raise ValueError("block_rows must be at least the window")
    narrow = df.select(
        "invoice_id",
        day_of(df, "date").alias("date"),
        F.col("amount"),
        amount_value(df).alias("_value"),
    )
    order = [F.asc_nulls_last("date"), F.asc("invoice_id")]
    if narrow.count() <= block_rows:
        # The whole table is one block: one window over at most block_rows rows.
        frame = Window.orderBy(*order).rowsBetween(-(window - 1), 0)
        return narrow.select("invoice_id", "date", "amount", F.avg("_value").over(frame).alias("trend"))
    # Copies of one invoice tie on every key; a unique row number as the last
    # key lets the range partitioner split even a huge run of copies.
    ordered = narrow.withColumn("_row", F.monotonically_increasing_id()).orderBy(*order, "_row").drop("_row")
    pid = F.spark_partition_id()
    tagged = ordered.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_idx"),
    ).checkpoint(eager=True)

    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    placed = tagged.join(F.broadcast(offsets), "_pid").select(
        "invoice_id", "date", "amount", "_value", (F.col("_start") + F.col("_idx")).alias("_pos")
    )
    b = F.lit(block_rows)
    own = placed.select("*", F.floor(F.col("_pos") / b).alias("_block"), F.lit(False).alias("_halo"))
    halo = placed.where(F.pmod(F.col("_pos"), b) >= block_rows - (window - 1)).select(
        "*", (F.floor(F.col("_pos") / b) + 1).alias("_block"), F.lit(True).alias("_halo")
    )
    frame = Window.partitionBy("_block").orderBy("_pos").rowsBetween(-(window - 1), 0)
    n_blocks = int(offsets.agg(F.max("_start")).first()[0] or 0) // block_rows + 2
    blocks = own.unionByName(halo).repartitionByRange(
        min(n_blocks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "_block"
    )
    return (
        blocks.select("*", F.avg("_value").over(frame).alias("trend"))
        .where(~F.col("_halo"))
        .select("invoice_id", "date", "amount", "trend")
    )


def vendor_date_density(df: DataFrame) -> DataFrame:
    """Non-null amounts per observed (day, vendor) pair, by date then vendor.

    Rows with a null date or vendor are dropped; a pair seen only with null
    amounts is kept with ``n = 0``. There is no calendar fill.
    """
    require_columns(df, ["vendor", "date", "amount"])
    day = day_of(df, "date")
    return (
        df.where(F.col("vendor").isNotNull() & F.col("date").isNotNull())
        .groupBy(day.alias("date"), F.col("vendor"))
        .agg(F.count(amount_value(df)).alias("n"))
        .orderBy("date", "vendor")
    )


def vendor_axis(df: DataFrame) -> DataFrame:
    """Every vendor with a dated row, in code point order, with its ``position`` from 0."""
    require_columns(df, ["vendor", "date"])
    dated = df.where(F.col("vendor").isNotNull() & F.col("date").isNotNull())
    return numbered(dated.select("vendor").distinct(), "vendor")


def vendor_date_matrix(df: DataFrame, axis: DataFrame) -> DataFrame:
    """The zero-filled day-by-vendor form of :func:`vendor_date_density`.

    One row per date, with ``counts`` holding a number for each vendor of ``axis``
    (from :func:`vendor_axis`) in its order. A date's non-zero cells meet in one task,
    which is no more than its row holds.
    """
    width = axis.count()
    cells = vendor_date_density(df).join(axis, "vendor").groupBy("date")
    cells = cells.agg(F.array_sort(F.collect_list(F.struct("position", "n"))).alias("cells"))
    zeros = lambda count: F.array_repeat(F.lit(0).cast("long"), count.cast("int"))
    before = lambda i: F.coalesce(F.get("cells", i - 1)["position"], F.lit(-1))
    filled = F.flatten(F.transform("cells", lambda cell, i: F.concat(zeros(cell["position"] - before(i) - 1), F.array(cell["n"]))))
    last = F.element_at("cells", -1)["position"]
    return cells.select("date", F.concat(filled, zeros(F.lit(width) - last - 1)).alias("counts")).orderBy("date")
