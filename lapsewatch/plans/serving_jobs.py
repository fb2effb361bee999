"""Serving from saved outputs: one application saves them, later ones only load and score."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import models, targeting
from lapsewatch.plans.explain_jobs import repeat_explanations
from lapsewatch.plans.feature_jobs import load_features
from lapsewatch.plans.model_jobs import KEY, TREES, clv_model, repeat_model
from lapsewatch.session import path_exists, work_path
from lapsewatch.sources.schemas import CLV_MODEL_FEATURES, CUSTOMER_FEATURES, REPEAT_MODEL_FEATURES

FEATURES, REASONS, REPEAT_MODEL, CLV_MODEL = "features", "reasons", "repeat_model", "clv_model"


def save_outputs(spark: SparkSession, data_dir: str, out_dir: str, trees: int = TREES) -> None:
    """Save what serving needs under ``out_dir``: features, reasons and both models. An earlier save is an error.

    A fit is many short jobs that leave cores idle between them, so both models are fitted side by side.
    """
    load_features(spark, data_dir).write.parquet(f"{out_dir}/{FEATURES}")
    with ThreadPoolExecutor(max_workers=2) as pool:
        fits = [pool.submit(inheritable_thread_target(spark)(fit), spark, data_dir, trees) for fit in (repeat_model, clv_model)]
        repeat, spend = (fit.result().model for fit in fits)
    repeat_explanations(spark, data_dir, trees).select(KEY, "churn_reason").write.parquet(f"{out_dir}/{REASONS}")
    models.save_model(repeat, REPEAT_MODEL_FEATURES, f"{out_dir}/{REPEAT_MODEL}", spark)
    models.save_model(spend, CLV_MODEL_FEATURES, f"{out_dir}/{CLV_MODEL}", spark)


def serve_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everyone scored by the saved models, from nothing but the folder ``out_dir``.

    Nothing is fitted and no raw table is read. A missing output raises a FileNotFoundError.
    """
    for name in (FEATURES, REASONS, REPEAT_MODEL, CLV_MODEL):
        if not path_exists(spark, f"{out_dir}/{name}"):
            raise FileNotFoundError(f"{out_dir}/{name} was not saved")
    feats = spark.read.schema(CUSTOMER_FEATURES).parquet(f"{out_dir}/{FEATURES}")
    reasons = spark.read.schema(f"{KEY} string, churn_reason string").parquet(f"{out_dir}/{REASONS}")
    scored = models.score_repeat(models.load_model(spark, f"{out_dir}/{REPEAT_MODEL}")[0], feats, "repeat_purchase_proba", None)
    scored = models.score_clv(models.load_model(spark, f"{out_dir}/{CLV_MODEL}")[0], scored, "predicted_clv").join(reasons, KEY, "left")
    limits = targeting.risk_thresholds(scored, "clv_target", "repeat_purchase_proba")
    at_risk = (F.col("clv_target") >= limits.select("clv_threshold").scalar()) & (
        F.col("repeat_purchase_proba") <= limits.select("proba_threshold").scalar())
    return scored.select(KEY, "clv_target", "repeat_purchase_proba", "predicted_clv", "avg_review_score", "tenure_days",
                         "churn_reason", at_risk.alias("at_risk"))


def serve_saved_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the outputs of ``data_dir``, then serve everyone from the saved files alone."""
    out_dir = work_path(spark, "saved_outputs")
    save_outputs(spark, data_dir, out_dir)
    return serve_outputs(spark, out_dir)
