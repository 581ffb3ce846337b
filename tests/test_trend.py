"""The distributed trailing mean equals one window over the whole table."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledger_audit.operators.charts import amount_trend
from tests.conftest import data_dir


@pytest.mark.parametrize("block_rows", [5, 37, 100_000])
def test_blocks_equal_global_window(spark, block_rows):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/invoices.parquet")
    amount = F.when(F.isnan("amount"), None).otherwise(F.col("amount"))
    frame = Window.orderBy(F.asc_nulls_last(F.to_date("date")), "invoice_id").rowsBetween(-4, 0)
    want = df.select("invoice_id", F.to_date("date").alias("date"), "amount", F.avg(amount).over(frame).alias("trend"))
    got = amount_trend(df, block_rows=block_rows)
    w = [(r.invoice_id, r.trend) for r in want.collect()]
    g = [(r.invoice_id, r.trend) for r in got.collect()]
    assert [i for i, _ in g] == [i for i, _ in w]
    assert [t for _, t in g] == pytest.approx([t for _, t in w], nan_ok=True)
