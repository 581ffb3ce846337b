"""A learned fraud-pattern score for every invoice.

Labels come from fault seeding: a copy of the ledger with planted
duplicates, blanked values and extreme amounts marks which rows are
faulty, so the model learns what planted faults look like from features a
rule would also see. Every kind of fault is planted in proportion to the ledger,
so none fades from view as the ledger grows. Features are built with built-in expressions from
the same per-vendor and duplicate-key aggregates the rules use; training is
Spark ML's distributed logistic regression, and scoring is a plain
projection, so both scale with the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.columns import amount_value, require_columns, quoted
from ledger_audit.functions.draws import uniform_draw
from ledger_audit.operators.faults import inject_missing
from ledger_audit.operators.rules import duplicate_keys, stored

FEATURES = (
    "log_abs_amount",
    "amount_missing",
    "credit_note",
    "ratio_to_vendor_mean",
    "log_vendor_rows",
    "log_key_rows",
    "description_missing",
    "vendor_missing",
    "date_missing",
    "load_delay_days",
)

DUPLICATE_SHARE = 0.015
OUTLIER_SHARE = 0.005
OUTLIER_AMOUNTS = (80000.0, 200000.0)


def plant_shares(df: DataFrame, seed: int) -> DataFrame:
    """``df`` with blanked values, copied rows and extreme amounts, each a fixed share of its rows.

    ``_planted`` is 1 on blanked and appended rows, else 0. An appended row keeps
    the invoice number of its source.
    """
    require_columns(df, ["invoice_id", "amount", "description"])

    def present(rows: DataFrame) -> Column:
        return amount_value(rows).isNotNull().cast("int") + F.col("description").isNotNull().cast("int")

    blanked = inject_missing(df.withColumn("_planted", present(df)), seed=seed)
    blanked = blanked.withColumn("_planted", (present(blanked) < F.col("_planted")).cast("double"))
    marked = blanked.withColumn("_planted", F.lit(1.0))
    copies = marked.where(uniform_draw(seed, "duplicate", "invoice_id") < F.lit(DUPLICATE_SHARE))
    low, high = OUTLIER_AMOUNTS
    amount = F.round(F.lit(low) + uniform_draw(seed, "outlier_amount", "invoice_id") * F.lit(high - low), 2)
    outliers = marked.where(uniform_draw(seed, "outlier", "invoice_id") < F.lit(OUTLIER_SHARE))
    return blanked.unionByName(copies).unionByName(outliers.withColumn("amount", amount.cast(df.schema["amount"].dataType)))


def invoice_features(df: DataFrame) -> DataFrame:
    """The input rows with one numeric column per name in :data:`FEATURES`."""
    require_columns(df, ["invoice_id", "vendor", "amount", "date", "description", "loaded_at"])
    amt = amount_value(df)
    vendors = (
        df.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("_f_rows"), F.avg(amt).alias("_f_mean"))
        .withColumnRenamed("vendor", "_f_vendor")
    )
    keys = duplicate_keys(df)
    # Worked out before the joins, so that training need not shuffle the texts.
    base = df.withColumns({"_a_amount": amt, "_f_undescribed": F.col("description").isNull().cast("double")})
    joined = base.join(vendors, F.col("vendor") == F.col("_f_vendor"), "left")
    cond = (
        joined["vendor"].eqNullSafe(keys["_k_vendor"])
        & joined["_a_amount"].eqNullSafe(keys["_k_amount"])
        & joined["date"].eqNullSafe(keys["_k_date"])
    )
    joined = joined.join(keys, cond, "left")
    day = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    a = F.col("_a_amount")
    mean = F.col("_f_mean")
    features = {
        "log_abs_amount": F.log1p(F.abs(F.coalesce(a, F.lit(0.0)))),
        "amount_missing": a.isNull().cast("double"),
        "credit_note": (F.coalesce(a, F.lit(0.0)) < 0).cast("double"),
        "ratio_to_vendor_mean": F.coalesce(
            F.when(mean.isNotNull() & (F.abs(mean) > 0), a / F.abs(mean)), F.lit(1.0)
        ),
        "log_vendor_rows": F.log1p(F.coalesce(F.col("_f_rows"), F.lit(0)).cast("double")),
        "log_key_rows": F.log1p(F.coalesce(F.col("_k_rows"), F.lit(1)).cast("double")),
        "description_missing": F.col("_f_undescribed"),
        "vendor_missing": F.col("vendor").isNull().cast("double"),
        "date_missing": F.col("date").isNull().cast("double"),
        "load_delay_days": F.coalesce(
            F.datediff(F.to_date("loaded_at"), day).cast("double"), F.lit(0.0)
        ),
    }
    return joined.select(*[quoted(c) for c in df.columns], *[v.alias(k) for k, v in features.items()])


@dataclass
class FraudModel:
    """A fitted pipeline and its area under the ROC curve on held-out rows."""

    pipeline: PipelineModel
    held_out_auc: float

    def score(self, df: DataFrame) -> DataFrame:
        """The input rows plus ``risk_score``, the modelled probability of a fault."""
        scored = self.pipeline.transform(invoice_features(df))
        return scored.select(
            *[quoted(c) for c in df.columns],
            vector_to_array("probability")[1].alias("risk_score"),
        )


def train_fraud_model(df: DataFrame, *, seed: int = 42, held_out: float = 0.2) -> FraudModel:
    """Fit the score on a fault-seeded copy of ``df``; report held-out AUC.

    The split is by a hash draw of the invoice number, so copies of one
    invoice stay on the same side and the split does not depend on
    partitioning. Rows that were not planted but share vendor, amount and date
    with another row are left out: whether they are double payments is not known.
    """
    data = invoice_features(plant_shares(df, seed)).withColumnRenamed("_planted", "label")
    data = data.where((F.col("label") == 1) | (F.col("log_key_rows") <= F.log1p(F.lit(1.0))))
    # Scaling, fitting and the test all read the features; they are joined once.
    data = stored(data.select("invoice_id", "label", *FEATURES), "fraud-features")
    side = uniform_draw(seed, "model_split", "invoice_id")
    train = data.where(side >= F.lit(held_out))
    test = data.where(side < F.lit(held_out))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    ).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(pipeline.transform(test))
    return FraudModel(pipeline=pipeline, held_out_auc=float(auc))


def fraud_pattern_scores(df: DataFrame, *, seed: int = 42) -> DataFrame:
    """Train on a seeded copy of ``df``, then score every row of ``df``."""
    return train_fraud_model(df, seed=seed).score(df)
