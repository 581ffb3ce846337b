"""The fraud-pattern score separates planted faults on held-out invoices."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledger_audit.operators import model as model_code
from ledger_audit.operators.faults import seed_faults
from ledger_audit.operators.model import FEATURES, invoice_features, train_fraud_model
from ledger_audit.operators.rules import stored
from tests.conftest import data_dir


def test_held_out_auc(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/invoices.parquet")
    model = train_fraud_model(df)
    assert model.held_out_auc > 0.9
    scored = model.score(df)
    assert scored.count() == df.count()
    assert scored.where("risk_score < 0 or risk_score > 1 or risk_score is null").count() == 0


def test_features_keep_every_row(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/invoices.parquet")
    feats = invoice_features(df)
    assert feats.count() == df.count()
    assert all(c in feats.columns for c in FEATURES)


def test_every_fault_stands_out_on_a_larger_ledger(spark):
    df = spark.read.parquet(f"{data_dir('sf0.1')}/invoices.parquet")
    seeded = seed_faults(df, seed=7)
    scored = train_fraud_model(df).score(seeded).groupBy(F.coalesce("fault", F.lit("none")).alias("fault"))
    medians = dict(scored.agg(F.percentile_approx("risk_score", 0.5)).collect())
    assert all(medians[kind] > 10 * medians["none"] for kind in ("missing", "duplicate", "outlier"))


def test_features_are_joined_once_for_training(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(model_code, "stored", lambda df, purpose: kept.append(stored(df, purpose)) or kept[-1])
    columns = ["id AS invoice_id", "concat('v', id % 9) AS vendor", "double(id) AS amount", "'2025-01-02' AS date"]
    train_fraud_model(spark.range(3000).selectExpr(*columns, "'x' AS description", "timestamp'2025-01-03' AS loaded_at"))
    assert [df.columns for df in kept] == [["invoice_id", "label", *FEATURES]]
