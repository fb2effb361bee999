"""Model jobs: splits, class weights, training, scoring, persistence and evaluation.

Models are fitted once per session, data folder and settings, saved with their
feature list under the shared checkpoint folder, and reused by later jobs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import metrics, models, splits
from lapsewatch.plans.feature_jobs import CUSTOMER_FEATURES_SQL, load_features
from lapsewatch.plans.stages import materialised, stage_key
from lapsewatch.session import work_path
from lapsewatch.sources.schemas import CLV_MODEL_FEATURES, REPEAT_MODEL_FEATURES

log = logging.getLogger(__name__)

KEY = "customer_unique_id"
LABEL = "repeat_purchase"
TEST_SIZE = 0.2
SEED = 42
TREES = 300
DEPTH = 4
RATE = 0.05


@dataclass
class Trained:
    model: PipelineModel
    features: list[str]
    path: str


_MODELS: dict[tuple, Trained] = {}


def repeat_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stratified 80/20 split of persons, checkpointed once per session."""
    return materialised(spark, data_dir, "repeat_split", lambda: splits.stratified_split(
        load_features(spark, data_dir), KEY, LABEL, TEST_SIZE, SEED))


def clv_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random 80/20 split of persons, checkpointed once per session."""
    return materialised(spark, data_dir, "clv_split", lambda: splits.random_split(
        load_features(spark, data_dir), KEY, TEST_SIZE, SEED))


def repeat_model(spark: SparkSession, data_dir: str, trees: int = TREES) -> Trained:
    """The class-weighted repeat classifier, fitted on the training side and saved."""
    key = stage_key(spark, data_dir, f"repeat_{trees}")
    if key not in _MODELS:
        train = repeat_split(spark, data_dir).where(F.col("side") == "train")
        weighted = models.with_class_weights(train, LABEL, "weight")
        model = models.train_repeat_model(weighted, REPEAT_MODEL_FEATURES, LABEL, "weight",
                                          max_iter=trees, max_depth=DEPTH, step_size=RATE, seed=SEED)
        path = work_path(spark, "models", "repeat")
        models.save_model(model, REPEAT_MODEL_FEATURES, path, spark)
        _MODELS[key] = Trained(model, list(REPEAT_MODEL_FEATURES), path)
    return _MODELS[key]


def clv_model(spark: SparkSession, data_dir: str, trees: int = TREES) -> Trained:
    """The spend regressor on log spend, fitted on the training side and saved."""
    key = stage_key(spark, data_dir, f"clv_{trees}")
    if key not in _MODELS:
        train = clv_split(spark, data_dir).where(F.col("side") == "train")
        train = models.log_target(train, "clv_target", "log_target")
        model = models.train_clv_model(train, CLV_MODEL_FEATURES, "log_target", max_iter=trees,
                                       max_depth=DEPTH, step_size=RATE, seed=SEED)
        path = work_path(spark, "models", "clv")
        models.save_model(model, CLV_MODEL_FEATURES, path, spark)
        _MODELS[key] = Trained(model, list(CLV_MODEL_FEATURES), path)
    return _MODELS[key]


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's side of the stratified split."""
    return repeat_split(spark, data_dir).select(KEY, LABEL, "side")


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's side of the random split."""
    return clv_split(spark, data_dir).select(KEY, "side")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights with every person as the training set."""
    return models.class_weights(load_features(spark, data_dir), LABEL)


def repeat_holdout_scores(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Holdout persons with their label and the classifier's class-1 score."""
    trained = repeat_model(spark, data_dir, trees)
    test = repeat_split(spark, data_dir).where(F.col("side") == "test")
    scored = models.score_repeat(trained.model, test, "predicted_proba", None)
    return scored.select(KEY, F.col(LABEL).cast("int").alias("actual"), "predicted_proba")


def repeat_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows of the repeat classifier: actual label and class-1 score."""
    return repeat_holdout_scores(spark, data_dir)


def repeat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person scored by the trained classifier, training rows included."""
    trained = repeat_model(spark, data_dir)
    scored = models.score_repeat(trained.model, load_features(spark, data_dir), "proba", "predicted")
    return scored.select(KEY, "proba", "predicted")


def model_persistence_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the fitted classifier beside those of its saved copy loaded in a new session."""
    trained = repeat_model(spark, data_dir)
    feats = load_features(spark, data_dir)
    before = models.score_repeat(trained.model, feats, "proba_before", None).select(KEY, "proba_before")
    fresh = spark.newSession()
    loaded, feature_list = models.load_model(fresh, trained.path)
    # Extra and reordered columns must not matter: the loaded model reads by name.
    shuffled = feats.select(*reversed(feats.columns)).withColumn("unused_extra", F.lit(1.0))
    after = models.score_repeat(loaded, shuffled, "proba_after", None).select(KEY, "proba_after")
    return before.join(after, KEY)


def clv_holdout_predictions(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Holdout persons with actual and predicted spend."""
    trained = clv_model(spark, data_dir, trees)
    test = clv_split(spark, data_dir).where(F.col("side") == "test")
    scored = models.score_clv(trained.model, test, "predicted_clv")
    return scored.select(KEY, F.col("clv_target").alias("actual_clv"), "predicted_clv")


def clv_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows of the spend regressor: actual and predicted spend."""
    return clv_holdout_predictions(spark, data_dir)


def clv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's predicted spend from the trained regressor."""
    trained = clv_model(spark, data_dir)
    scored = models.score_clv(trained.model, load_features(spark, data_dir), "predicted_clv")
    return scored.select(KEY, "clv_target", "predicted_clv")


def holdout_prediction_sample(spark: SparkSession, data_dir: str, n: int = 10,
                              trees: int = TREES) -> DataFrame:
    """Actual beside predicted spend for the first ``n`` holdout persons in split order."""
    preds = clv_holdout_predictions(spark, data_dir, trees)
    return splits.split_hash_order(preds, KEY, SEED).limit(n)


def run_repeat_model_job(spark: SparkSession, data_dir: str, trees: int = TREES) -> dict:
    """Train and evaluate the repeat classifier; returns the reports, saves the model."""
    trained = repeat_model(spark, data_dir, trees)
    holdout = repeat_holdout_scores(spark, data_dir, trees).withColumn(
        "predicted", (F.col("predicted_proba") > 0.5).cast("int"))
    reports = {
        "split": splits.split_report(repeat_split(spark, data_dir), LABEL),
        "roc_auc": metrics.roc_auc(holdout, "actual", "predicted_proba"),
        "average_precision": metrics.average_precision(holdout, "actual", "predicted_proba"),
        "classification_report": metrics.classification_report(holdout, "actual", "predicted"),
        "confusion_matrix": metrics.confusion_matrix(holdout, "actual", "predicted"),
        "precision_at_top": metrics.precision_at_k(holdout, KEY, "actual", "predicted_proba"),
    }
    out = {k: [r.asDict() for r in v.collect()] for k, v in reports.items()}
    out["model_path"] = trained.path
    for k, v in out.items():
        log.info("%s: %s", k, v)
    return out


def run_clv_model_job(spark: SparkSession, data_dir: str, trees: int = TREES) -> dict:
    """Train and evaluate the spend regressor; returns the reports, saves the model."""
    trained = clv_model(spark, data_dir, trees)
    preds = clv_holdout_predictions(spark, data_dir, trees)
    out = {
        "metrics": [r.asDict() for r in metrics.regression_metrics(preds, "actual_clv", "predicted_clv").collect()],
        "sample": [r.asDict() for r in holdout_prediction_sample(spark, data_dir, 10, trees).collect()],
        "model_path": trained.path,
    }
    for k, v in out.items():
        log.info("%s: %s", k, v)
    return out


CLASS_WEIGHTS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
     c AS (SELECT repeat_purchase, count(*) AS rows FROM f GROUP BY repeat_purchase)
SELECT repeat_purchase, rows,
       CASE WHEN repeat_purchase = 1
            THEN (SELECT rows FROM c WHERE repeat_purchase = 0) * 1.0 / rows ELSE 1.0 END AS weight
FROM c
"""
