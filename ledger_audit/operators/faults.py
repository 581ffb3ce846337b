"""Plant known faults in a ledger to measure what the rules catch.

Every draw is :func:`ledger_audit.functions.draws.uniform_draw` keyed by the
invoice number, so a fault plan does not depend on partitioning or row
order. Sources for appended rows are the ``n`` distinct invoice numbers with
the smallest draw (ties by number): a bounded top-n, taken with a per-task
top-n and one small merge. New numbers continue from the largest existing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.columns import (
    ANOMALY,
    DUPLICATE,
    FLAG_COLUMNS,
    MISSING_DATA,
    amount_value,
    require_columns,
)
from ledger_audit.functions.draws import uniform_draw
from ledger_audit.operators.rules import AuditContext, AuditSettings

SEED = 42


def inject_missing(
    df: DataFrame,
    amount_rate: float = 0.02,
    description_rate: float = 0.01,
    seed: int = SEED,
) -> DataFrame:
    """Blank about ``amount_rate`` of amounts and, independently, ``description_rate``
    of descriptions. Values already null stay null."""
    require_columns(df, ["invoice_id", "amount", "description"])
    blank_amount = uniform_draw(seed, "amount", "invoice_id") < F.lit(amount_rate)
    blank_text = uniform_draw(seed, "description", "invoice_id") < F.lit(description_rate)
    out = []
    for c in df.columns:
        if c == "amount":
            out.append(F.when(blank_amount, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        elif c == "description":
            out.append(F.when(blank_text, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _sources(df: DataFrame, n: int, seed: int, purpose: str) -> DataFrame:
    """The ``n`` distinct invoice numbers with the smallest draw, with rank ``_r``."""
    ids = df.select("invoice_id").distinct().select("invoice_id", uniform_draw(seed, purpose, "invoice_id").alias("_u"))
    top = ids.orderBy("_u", "invoice_id").limit(n)
    ranked = top.withColumn("_r", F.row_number().over(Window.orderBy("_u", "invoice_id")))
    return ranked.select(F.col("invoice_id").alias("_src"), "_u", "_r")


def _one_row_per_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """One input row per source number (rows with the same number are copies)."""
    rows = df.join(F.broadcast(sources), F.col("invoice_id") == F.col("_src"), "inner")
    return rows.dropDuplicates(["_src"])


def _max_id(df: DataFrame) -> int:
    top = df.agg(F.max("invoice_id")).first()[0]
    return 0 if top is None else int(top)


def inject_duplicates(df: DataFrame, n: int = 150, seed: int = SEED) -> DataFrame:
    """Append copies of ``n`` existing invoices under new invoice numbers."""
    require_columns(df, ["invoice_id"])
    top = _max_id(df)
    copies = _one_row_per_source(df, _sources(df, n, seed, "duplicate"))
    new_rows = copies.select(
        *[
            (F.lit(top) + F.col("_r")).cast(df.schema["invoice_id"].dataType).alias(c)
            if c == "invoice_id"
            else F.col(c)
            for c in df.columns
        ]
    )
    return df.unionByName(new_rows)


def inject_outliers(
    df: DataFrame,
    n: int = 50,
    low: float = 80000.0,
    high: float = 200000.0,
    seed: int = SEED,
) -> DataFrame:
    """Append ``n`` invoices with extreme amounts drawn uniformly from [low, high).

    Each copies an existing invoice's other fields; the amount is rounded half
    up to cents.
    """
    require_columns(df, ["invoice_id", "amount"])
    top = _max_id(df)
    sources = _sources(df, n, seed, "outlier")
    copies = _one_row_per_source(df, sources)
    draw = uniform_draw(seed, "outlier_amount", F.col("_src"))
    amount = F.round(F.lit(low) + draw * F.lit(high - low), 2)
    new_rows = copies.select(
        *[
            (F.lit(top) + F.col("_r")).cast(df.schema["invoice_id"].dataType).alias(c)
            if c == "invoice_id"
            else amount.cast(df.schema[c].dataType).alias(c)
            if c == "amount"
            else F.col(c)
            for c in df.columns
        ]
    )
    return df.unionByName(new_rows)


def seed_faults(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Plant missing values, then duplicates, then outliers, marking each planted row.

    Each step takes the previous step's result as its input (so new invoice
    numbers continue from that input's largest one). ``fault`` is
    ``'missing'`` where a present value (not null, not NaN) was blanked,
    ``'duplicate'`` or ``'outlier'`` on appended rows, and null otherwise.
    """
    require_columns(df, ["invoice_id", "amount", "description"])
    blank_amount = uniform_draw(seed, "amount", "invoice_id") < F.lit(0.02)
    blank_text = uniform_draw(seed, "description", "invoice_id") < F.lit(0.01)
    blanked_present = (blank_amount & amount_value(df).isNotNull()) | (
        blank_text & F.col("description").isNotNull()
    )
    marked = df.select("*", F.when(blanked_present, F.lit("missing")).cast("string").alias("fault"))
    stage1 = inject_missing(marked, seed=seed)

    base1 = stage1.drop("fault")
    top1 = _max_id(base1)
    stage2 = inject_duplicates(base1, seed=seed)
    dups = stage2.where(F.col("invoice_id") > F.lit(top1)).withColumn("fault", F.lit("duplicate"))

    top2 = _max_id(stage2)
    stage3 = inject_outliers(stage2, seed=seed)
    outliers = stage3.where(F.col("invoice_id") > F.lit(top2)).withColumn("fault", F.lit("outlier"))
    return stage1.unionByName(dups).unionByName(outliers)


def fault_recall(seeded: DataFrame) -> DataFrame:
    """Planted and caught rows per fault kind, with ``recall = caught / planted``.

    ``seeded`` is the output of :func:`seed_faults`. The rules run on it
    without the ``fault`` column; a planted duplicate counts as caught when the
    duplicate rule flags it, a blanked value when the missing-data rule does
    and an outlier when the anomaly rule does.
    """
    require_columns(seeded, ["fault"])
    columns = tuple(c for c in seeded.columns if c != "fault")
    flags = AuditContext(seeded, AuditSettings(missing_columns=columns)).annotate()
    rule_for = {"duplicate": DUPLICATE, "missing": MISSING_DATA, "outlier": ANOMALY}
    caught = F.coalesce(
        *[
            F.when(F.col("fault") == F.lit(kind), F.col(FLAG_COLUMNS[label]))
            for kind, label in rule_for.items()
        ],
        F.lit(False),
    )
    counts = (
        flags.where(F.col("fault").isNotNull())
        .groupBy("fault")
        .agg(F.count(F.lit(1)).alias("planted"), F.count_if(caught).alias("caught"))
    )
    spark = seeded.sparkSession
    kinds = spark.createDataFrame([(k,) for k in rule_for], "fault string")
    return (
        kinds.join(F.broadcast(counts), "fault", "left")
        .select(
            "fault",
            F.coalesce(F.col("planted"), F.lit(0)).cast("long").alias("planted"),
            F.coalesce(F.col("caught"), F.lit(0)).cast("long").alias("caught"),
        )
        .withColumn(
            "recall",
            F.when(F.col("planted") > 0, F.col("caught") / F.col("planted")).cast("double"),
        )
        .orderBy("fault")
    )
