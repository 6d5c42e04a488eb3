"""Learned scores with Spark ML: which claims need investigation, and underwriting outcomes.

Features are built with built-in column expressions and Spark ML stages
(indexers, one-hot encoders, an assembler and a logistic regression), so
training and scoring run on the executors; only the fitted coefficients live
on the driver.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inscribe.functions.parse import parse_int
from inscribe.plans.gold import summary_inputs

log = logging.getLogger(__name__)


def _category(c: "Column | str") -> Column:
    """Lower-cased text with runs of white space collapsed; NULL becomes 'unknown'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.trim(F.regexp_replace(col, r"\s+", " "))), F.lit("unknown"))


def _log_amount(c: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))


def _categorical_stages(cols: list[str]):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cols]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols],
                        handleInvalid="keep")
    return idx + [enc], [f"{c}_vec" for c in cols]


# --- investigation ------------------------------------------------------------------

def claim_features(silver) -> DataFrame:
    """Silver claims with numeric and categorical features and the label where known."""
    pol = summary_inputs(silver)["policies"].select("policy_id", "policy_type", "premium", "coverage_amount")
    claims = silver["silver_claim"].join(pol, "policy_id", "left")
    return claims.select(
        "claim_id", "policy_id", "claim_id_generated",
        F.col("investigation_required").cast("double").alias("label"),
        _log_amount("claim_amount").alias("log_amount"),
        F.col("claim_amount").isNull().cast("double").alias("amount_missing"),
        _log_amount("premium").alias("log_premium"),
        _log_amount("coverage_amount").alias("log_coverage"),
        F.try_divide(F.col("claim_amount"), F.col("coverage_amount")).alias("_ratio"),
        F.coalesce(F.year("date"), F.lit(0)).cast("double").alias("claim_year"),
        _category("status").alias("status_cat"),
        _category("policy_type").alias("policy_type_cat"),
        F.col("claim_amount").isNotNull().alias("has_amount"),
    ).withColumn("amount_to_coverage", F.coalesce(F.least(F.col("_ratio"), F.lit(10.0)), F.lit(0.0))).drop("_ratio")


def held_out(df: DataFrame) -> Column:
    """Evaluation rows: real claim ids ending in 0 or 1."""
    return (~F.col("claim_id_generated")) & F.col("claim_id").rlike("[01]$")


def train_investigation_model(features: DataFrame) -> PipelineModel:
    """Fit on labelled rows outside the held-out set."""
    cats, vecs = _categorical_stages(["status_cat", "policy_type_cat"])
    assemble = VectorAssembler(
        inputCols=["log_amount", "amount_missing", "log_premium", "log_coverage", "amount_to_coverage", "claim_year",
                   *vecs], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    train = features.filter(F.col("label").isNotNull() & ~held_out(features))
    return Pipeline(stages=[*cats, assemble, lr]).fit(train)


def score_claims(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every claim with its probability of needing investigation."""
    return model.transform(features).withColumn("probability", vector_to_array("probability")[1])


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve over held-out rows with a label and an amount."""
    rows = scored.filter(held_out(scored) & F.col("label").isNotNull() & F.col("has_amount"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(rows)


def investigation_model(silver, model_path: str) -> tuple[DataFrame, float]:
    """Train, save the model to ``model_path``, report held-out AUC and score every claim."""
    features = claim_features(silver).persist()
    model = train_investigation_model(features)
    model.write().overwrite().save(model_path)
    scored = score_claims(model, features)
    auc = held_out_auc(scored)
    log.warning("investigation model: held-out area under ROC %.4f", auc)
    return scored.select("claim_id", "policy_id", "probability"), auc


# --- underwriting approval ------------------------------------------------------------

def underwriting_features(silver) -> DataFrame:
    """Underwriting rows with customer, policy and score features; the label is the approval outcome."""
    r = summary_inputs(silver)
    cust = r["customers"].select(
        "customer_id", parse_int("credit_score").cast("double").alias("credit_score"),
        parse_int("age").cast("double").alias("age"), _category("risk_profile").alias("risk_profile_cat"))
    pol = r["policies"].select("policy_id", _category("policy_type").alias("policy_type_cat"),
                               _log_amount("premium").alias("log_premium"),
                               _log_amount("coverage_amount").alias("log_coverage"))
    uw = silver["silver_underwriting"].select(
        "customer_id", "policy_id", "risk_score", _category("approval_status").alias("approval_status"))
    return (
        uw.join(cust, "customer_id", "left").join(pol, "policy_id", "left")
        .withColumns({
            "credit_missing": F.col("credit_score").isNull().cast("double"),
            "credit_score": F.coalesce("credit_score", F.lit(0.0)),
            "age": F.coalesce("age", F.lit(0.0)),
            "log_premium": F.coalesce("log_premium", F.lit(0.0)),
            "log_coverage": F.coalesce("log_coverage", F.lit(0.0)),
            "policy_type_cat": F.coalesce("policy_type_cat", F.lit("unknown")),
            "risk_profile_cat": F.coalesce("risk_profile_cat", F.lit("unknown")),
            "_fold": F.pmod(F.xxhash64("customer_id", "policy_id"), F.lit(5)),
        })
    )


def approval_model(silver, model_path: str) -> tuple[DataFrame, float]:
    """Multinomial model of the approval outcome; held-out accuracy on one fifth of (customer, policy) pairs."""
    features = underwriting_features(silver).persist()
    label = StringIndexer(inputCol="approval_status", outputCol="label", handleInvalid="keep")
    cats, vecs = _categorical_stages(["policy_type_cat", "risk_profile_cat"])
    assemble = VectorAssembler(
        inputCols=["risk_score", "credit_score", "credit_missing", "age", "log_premium", "log_coverage", *vecs],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, family="multinomial")
    model = Pipeline(stages=[label, *cats, assemble, lr]).fit(features.filter(F.col("_fold") != 0))
    model.write().overwrite().save(model_path)
    scored = model.transform(features)
    labels = model.stages[0].labels
    acc = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy") \
        .evaluate(scored.filter(F.col("_fold") == 0))
    log.warning("approval model: held-out accuracy %.4f", acc)
    names = F.array(*[F.lit(x) for x in labels] + [F.lit("unknown")])
    out = scored.select(
        "customer_id", "policy_id", "approval_status",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_status"),
        F.array_max(vector_to_array("probability")).alias("probability"),
        (F.col("_fold") == 0).alias("held_out"))
    return out, acc
