"""A true forecast of repeat purchases: trained on what was known at past dates, tested on a later one."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import forecast, metrics, models, orders
from lapsewatch.operators.forecast import FORECAST_FEATURES, PERSON
from lapsewatch.plans.order_jobs import DELIVERED_ORDERS_FULL_SQL, ORDER_ITEM_TOTALS_SQL, ORDER_PAYMENT_TOTALS_SQL
from lapsewatch.plans.stages import materialised, stage_key
from lapsewatch.session import work_path
from lapsewatch.sources.tables import read_raw_tables

log = logging.getLogger(__name__)

CUTOFFS = [datetime(2021, 7, 1), datetime(2022, 1, 1), datetime(2022, 7, 1), datetime(2023, 1, 1), datetime(2023, 7, 1)]
SCORING_DATES = [*(datetime(2023, month, 1) for month in range(7, 13)), datetime(2024, 1, 1)]
LABEL = "bought_again"
_MODELS: dict = {}


def orders_with_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, one row each, with their person, amounts and item count."""
    t = read_raw_tables(spark, data_dir, ["purchases", "shoppers", "order_lines", "order_payments"])
    known = orders.attach_customers(orders.delivered_orders(t["purchases"]), t["shoppers"])
    return orders.attach_payments(orders.attach_item_totals(known, t["order_lines"]), t["order_payments"])


def forecast_training_set(spark: SparkSession, data_dir: str, cutoffs: list[datetime] | None = None) -> DataFrame:
    """Per past date and person: features known on that date, and whether an order followed within 180 days."""
    reviews = read_raw_tables(spark, data_dir, ["order_reviews"])["order_reviews"]
    return forecast.point_in_time_features(orders_with_values(spark, data_dir), reviews, cutoffs or CUTOFFS)


def _training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialised(spark, data_dir, "forecast_training_set", lambda: forecast_training_set(spark, data_dir))


def _at(cutoff: datetime):
    return F.lit(str(cutoff)).cast("timestamp_ntz")


def _fit_repeat_model(spark: SparkSession, data_dir: str, before: datetime, trees: int):
    past = _training_set(spark, data_dir).where(F.col("cutoff") < _at(before))
    return models.train_repeat_model(models.with_class_weights(past, LABEL, "weight"), FORECAST_FEATURES, LABEL, "weight", max_iter=trees)


def forecast_model(spark: SparkSession, data_dir: str, trees: int = 300):
    """The classifier fitted on all dates but the last, and the folder that holds it with its feature list."""
    key = stage_key(spark, data_dir, f"forecast_{trees}")
    if key not in _MODELS:
        model = _fit_repeat_model(spark, data_dir, CUTOFFS[-1], trees)
        path = work_path(spark, "models", "forecast")
        models.save_model(model, FORECAST_FEATURES, path, spark)
        _MODELS[key] = model, path
    return _MODELS[key]


def repeat_forecast_training(spark: SparkSession, data_dir: str, trees: int = 300) -> DataFrame:
    """Persons of the last date with what they did (``actual``) and what was forecast (``predicted_proba``)."""
    last = _training_set(spark, data_dir).where(F.col("cutoff") == _at(CUTOFFS[-1]))
    scored = models.score_repeat(forecast_model(spark, data_dir, trees)[0], last, "predicted_proba", None)
    return scored.select(PERSON, F.col(LABEL).alias("actual"), "predicted_proba")


def run_repeat_forecast_job(spark: SparkSession, data_dir: str, trees: int = 300) -> dict:
    """Train and test the forecast; returns its reports and the folder of the saved model."""
    tested = repeat_forecast_training(spark, data_dir, trees)
    reports = {
        "cutoffs": _training_set(spark, data_dir).groupBy("cutoff").agg(
            F.count("*").alias("rows"), F.avg(LABEL).alias("positive_rate")).orderBy("cutoff"),
        "roc_auc": metrics.roc_auc(tested, "actual", "predicted_proba"),
        "average_precision": metrics.average_precision(tested, "actual", "predicted_proba"),
        "precision_at_top": metrics.precision_at_k(tested, PERSON, "actual", "predicted_proba"),
    }
    out = {name: [r.asDict() for r in df.collect()] for name, df in reports.items()}
    log.info("forecast: %s", out)
    return out | {"model_path": forecast_model(spark, data_dir, trees)[1]}


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each forecast feature has moved since the first date."""
    return forecast.feature_drift(_training_set(spark, data_dir), FORECAST_FEATURES)


def prediction_drift(spark: SparkSession, data_dir: str, model_path: str | None = None, trees: int = 300) -> DataFrame:
    """How far the forecast's scores have moved at the start of each month since the date it was trained for.

    The saved classifier in ``model_path`` is loaded and nothing is fitted; without a path it is the one
    that this session saved.
    """
    model, _ = models.load_model(spark, model_path or forecast_model(spark, data_dir, trees)[1])
    known = forecast_training_set(spark, data_dir, SCORING_DATES).withColumnRenamed("cutoff", "scored_at")
    scored = models.score_repeat(model, known, "score", None).select("scored_at", "score").checkpoint()
    return forecast.score_bands(scored, "score", "scored_at")


def calibrated_model(spark: SparkSession, data_dir: str, trees: int = 300):
    """One saved pipeline that gives scores and honest probabilities, and its folder.

    The classifier learns from the dates before the last but one. On that one, the share of persons who
    bought again is fitted to its scores by a function that never falls.
    """
    key = stage_key(spark, data_dir, f"calibrated_{trees}")
    if key not in _MODELS:
        classifier = _fit_repeat_model(spark, data_dir, CUTOFFS[-2], trees)
        seen = models.score_repeat(classifier, _training_set(spark, data_dir).where(F.col("cutoff") == _at(CUTOFFS[-2])), "score", None)
        shares = seen.groupBy("score").agg(F.avg(LABEL).alias(LABEL), F.count("*").cast("double").alias("persons"))
        rising = IsotonicRegression(featuresCol="score", labelCol=LABEL, weightCol="persons", predictionCol="calibrated").fit(shares)
        # In the pipeline the score is the second entry of the classifier's probabilities.
        model = PipelineModel([*classifier.stages, rising.setFeaturesCol("probability").setFeatureIndex(1)])
        path = work_path(spark, "models", "calibrated")
        models.save_model(model, FORECAST_FEATURES, path, spark)
        _MODELS[key] = model, path
    return _MODELS[key]


def calibrated_repeat_forecast(spark: SparkSession, data_dir: str, trees: int = 300) -> DataFrame:
    """Persons of the last two dates: what they did, the classifier's score, and the probability it stands for."""
    rows = _training_set(spark, data_dir).where(F.col("cutoff") >= _at(CUTOFFS[-2]))
    scored = models.score_repeat(calibrated_model(spark, data_dir, trees)[0], rows, "score", None)
    return scored.select("cutoff", PERSON, F.col(LABEL).alias("actual"), "score", F.col("calibrated").alias("probability"))


def run_calibrated_forecast_job(spark: SparkSession, data_dir: str, trees: int = 300) -> dict:
    """Mean probability beside the actual share at the last date, which calibration has not seen; and the saved model's folder."""
    last = calibrated_repeat_forecast(spark, data_dir, trees).where(F.col("cutoff") == _at(CUTOFFS[-1]))
    report = last.agg(F.avg("probability").alias("mean_probability"), F.avg("actual").alias("actual_share")).first().asDict()
    log.info("calibrated forecast: %s", report)
    return report | {"model_path": calibrated_model(spark, data_dir, trees)[1]}


def _spend_set(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        spend = forecast.spend_after(orders_with_values(spark, data_dir), CUTOFFS)
        paid = F.greatest(F.coalesce("spend", F.lit(0)), F.lit(0)).cast("decimal(28,2)")
        return models.log_target(_training_set(spark, data_dir).join(spend, ["cutoff", PERSON], "left")
                                 .withColumn("actual_spend", paid).drop("spend"), "actual_spend", "log_target")
    return materialised(spark, data_dir, "spend_training_set", build)


def spend_model(spark: SparkSession, data_dir: str, trees: int = 300):
    """The regressor of spend in the next 180 days, fitted on all dates but the last, its factor, and their folder.

    Trees fitted to log spend predict too little in total, as most persons spend nothing; the factor
    makes the predictions of the fitted rows add up to their actual spend.
    """
    key = stage_key(spark, data_dir, f"spend_{trees}")
    if key not in _MODELS:
        past = _spend_set(spark, data_dir).where(F.col("cutoff") < _at(CUTOFFS[-1]))
        model = models.train_clv_model(past, FORECAST_FEATURES, max_iter=trees)
        # Summed as decimals, so the order of rows does not matter.
        total = models.score_clv(model, past, "output").agg(
            F.sum("actual_spend").alias("actual"), F.sum(F.col("output").cast("decimal(28,9)")).alias("output")).first()
        factor = float(total.actual / total.output) if total.output else 1.0
        path = work_path(spark, "models", "spend")
        models.save_model(model, FORECAST_FEATURES, path, spark)
        spark.createDataFrame([(factor,)], "factor double").write.json(f"{path}/factor")
        _MODELS[key] = model, factor, path
    return _MODELS[key]


def spend_forecast_training(spark: SparkSession, data_dir: str, trees: int = 300) -> DataFrame:
    """Per past date and person, what they spent in the 180 days after it and what was forecast."""
    model, factor, _ = spend_model(spark, data_dir, trees)
    scored = models.score_clv(model, _spend_set(spark, data_dir), "output")
    return scored.select("cutoff", PERSON, "actual_spend", (F.col("output") * factor).alias("predicted_spend"))


def run_spend_forecast_job(spark: SparkSession, data_dir: str, trees: int = 300) -> dict:
    """Errors at the last date, which the model has not seen, and the folder of the saved model."""
    last = spend_forecast_training(spark, data_dir, trees).where(F.col("cutoff") == _at(CUTOFFS[-1]))
    report = metrics.regression_metrics(last, "actual_spend", "predicted_spend").first().asDict()
    log.info("spend forecast: %s", report)
    return report | {"model_path": spend_model(spark, data_dir, trees)[2]}


# Expected result of the training set, stated date by date.
FORECAST_TRAINING_SET_SQL = f"""
WITH cutoffs AS (SELECT unnest([{", ".join(f"TIMESTAMP '{c}'" for c in CUTOFFS)}]) AS cutoff),
o AS (SELECT o.order_id, s.customer_unique_id, o.order_purchase_timestamp AS ts, p.payment_value, i.n_items, i.total_freight
      FROM ({DELIVERED_ORDERS_FULL_SQL}) o JOIN shoppers s ON o.customer_id = s.customer_id
      LEFT JOIN ({ORDER_ITEM_TOTALS_SQL}) i ON o.order_id = i.order_id
      LEFT JOIN ({ORDER_PAYMENT_TOTALS_SQL}) p ON o.order_id = p.order_id
      WHERE s.customer_unique_id IS NOT NULL),
r AS (SELECT c.cutoff, o.customer_unique_id, avg(r.review_score) AS score
      FROM cutoffs c JOIN o ON o.ts < c.cutoff JOIN order_reviews r ON r.order_id = o.order_id AND r.review_answer_timestamp < c.cutoff
      GROUP BY ALL)
SELECT c.cutoff, o.customer_unique_id, count(*) AS orders, CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS monetary,
       CAST(sum(payment_value) AS DOUBLE) / count(payment_value) AS avg_order_value, any_value(r.score) AS avg_review_score,
       CAST(floor(epoch(c.cutoff - max(o.ts)) / 86400) AS BIGINT) AS recency_days,
       CAST(floor(epoch(c.cutoff - min(o.ts)) / 86400) AS BIGINT) AS tenure_days, avg(n_items) AS avg_items_per_order,
       CAST(sum(total_freight) AS DOUBLE) / count(total_freight) AS avg_freight,
       CAST(EXISTS (SELECT 1 FROM o n WHERE n.customer_unique_id = o.customer_unique_id AND n.ts >= c.cutoff
                    AND n.ts < c.cutoff + INTERVAL 180 DAY) AS INTEGER) AS bought_again
FROM cutoffs c JOIN o ON o.ts < c.cutoff
LEFT JOIN r ON r.cutoff = c.cutoff AND r.customer_unique_id = o.customer_unique_id
GROUP BY c.cutoff, o.customer_unique_id
"""
