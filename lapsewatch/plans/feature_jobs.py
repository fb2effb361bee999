"""Feature-stage jobs: from the order master to one row of features per person."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.timestamps import epoch_seconds
from lapsewatch.operators import features, models, profiling
from lapsewatch.operators.orders import build_order_master
from lapsewatch.operators.profiling import describe_long, unpivot
from lapsewatch.plans.order_jobs import ORDER_MASTER_SQL
from lapsewatch.plans.stages import materialised
from lapsewatch.sources.schemas import CUSTOMER_FEATURES, FEATURE_COLUMNS, REPEAT_MODEL_FEATURES
from lapsewatch.sources.tables import read_raw_tables

log = logging.getLogger(__name__)

ORDER_TABLES = ["purchases", "shoppers", "order_lines", "order_payments", "order_reviews"]


def load_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order master built from the raw order tables, as one lazy plan."""
    return build_order_master(read_raw_tables(spark, data_dir, ORDER_TABLES))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feature table built from the raw tables."""
    return features.build_customer_features(load_master(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feature table, built once per session and folder and checkpointed."""
    return materialised(spark, data_dir, "customer_features", lambda: build_features(spark, data_dir))


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered purchase and the snapshot one day later."""
    return features.snapshot_time(load_master(spark, data_dir))


def rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw recency, frequency and monetary value per person."""
    return features.rfm(load_master(spark, data_dir))


def purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean payment, mean review score, first and last purchase per person."""
    return features.purchase_profile(load_master(spark, data_dir))


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each person's first purchase to the snapshot."""
    return features.tenure(load_master(spark, data_dir))


def basket_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean items and mean freight per order row, per person, never filled."""
    return features.basket_behaviour(load_master(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13-column feature table: one row per person."""
    return load_features(spark, data_dir)


def label_balance_of(feats: DataFrame) -> DataFrame:
    """Persons per repeat-purchase class and their share."""
    counts = feats.groupBy("repeat_purchase").agg(F.count(F.lit(1)).alias("persons"))
    total = counts.agg(F.sum("persons")).scalar()
    return counts.select("repeat_purchase", "persons", (F.col("persons") / total).alias("share"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per repeat-purchase class and their share."""
    return label_balance_of(load_features(spark, data_dir))


def describe_features(feats: DataFrame) -> DataFrame:
    """Describe every feature column; timestamps are measured in epoch seconds and get no std."""
    cols = [c for c in FEATURE_COLUMNS if c != "customer_unique_id"]
    ts_cols = [f.name for f in CUSTOMER_FEATURES.fields if f.dataType.simpleString() == "timestamp_ntz"]
    as_numbers = feats.select(*[(epoch_seconds(c) if c in ts_cols else F.col(c).cast("double")).alias(c)
                                for c in cols])
    out = describe_long(unpivot(as_numbers, cols, "double", None), [])
    return out.withColumn("std", F.when(~F.col("column_name").isin(ts_cols), F.col("std")))


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe of every feature column, timestamps in epoch seconds."""
    return describe_features(load_features(spark, data_dir))


def feature_null_counts_of(feats: DataFrame) -> DataFrame:
    """Nulls per feature column, in column order, zeros included."""
    return (profiling.null_counts({"customer_features": feats}, only_nonzero=False)
            .orderBy("position").select("column_name", "nulls"))


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per feature column, in column order, zeros included."""
    return feature_null_counts_of(load_features(spark, data_dir))


def clv_log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, its log(1 + spend) fitting target, and the clipped inverse."""
    feats = load_features(spark, data_dir).select("customer_unique_id", "clv_target")
    logged = models.log_target(feats, "clv_target", "log_target")
    return models.inverse_log_target(logged, "log_target", "back")


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's five inputs per person, in model order, as doubles."""
    feats = load_features(spark, data_dir)
    return models.select_features(feats, REPEAT_MODEL_FEATURES, keep=["customer_unique_id"])


def run_customer_features_job(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """The feature stage as a batch job: builds the features, reports label balance,
    describe and null counts of the features, and writes the table as Parquet."""
    feats = load_features(spark, data_dir)
    feats.write.mode("overwrite").parquet(out_path)
    written = spark.read.schema(CUSTOMER_FEATURES).parquet(out_path)
    reports = {"label_balance": label_balance_of(written),
               "feature_describe": describe_features(written),
               "feature_null_counts": feature_null_counts_of(written)}
    collected = {k: [r.asDict() for r in v.collect()] for k, v in reports.items()}
    for k, rows in collected.items():
        log.info("%s: %s", k, rows)
    return collected


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL.
# ---------------------------------------------------------------------------

SNAPSHOT_TIME_SQL = f"""
SELECT max(order_purchase_timestamp) AS latest_purchase,
       max(order_purchase_timestamp) + INTERVAL 1 DAY AS snapshot
FROM ({ORDER_MASTER_SQL})
"""

PERSON_AGGREGATES_SQL = f"""
SELECT customer_unique_id,
       max(order_purchase_timestamp) AS last_purchase,
       min(order_purchase_timestamp) AS first_purchase,
       count(DISTINCT order_id) AS frequency,
       CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS monetary,
       CASE WHEN count(payment_value) > 0
            THEN CAST(sum(payment_value) AS DOUBLE) / count(payment_value) END AS avg_order_value,
       avg(review_score) AS avg_review_score,
       avg(n_items) AS avg_items_per_order,
       CASE WHEN count(total_freight) > 0
            THEN CAST(sum(total_freight) AS DOUBLE) / count(total_freight) END AS avg_freight
FROM ({ORDER_MASTER_SQL}) WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
"""

RFM_VALUES_SQL = f"""
SELECT a.customer_unique_id, date_sub('day', a.last_purchase, s.snapshot) AS recency_days,
       a.frequency, a.monetary
FROM ({PERSON_AGGREGATES_SQL}) a CROSS JOIN ({SNAPSHOT_TIME_SQL}) s
"""

PURCHASE_PROFILE_SQL = f"""
SELECT customer_unique_id, avg_order_value, avg_review_score, first_purchase, last_purchase
FROM ({PERSON_AGGREGATES_SQL})
"""

CUSTOMER_TENURE_SQL = f"""
SELECT a.customer_unique_id, a.first_purchase, date_sub('day', a.first_purchase, s.snapshot) AS tenure_days
FROM ({PERSON_AGGREGATES_SQL}) a CROSS JOIN ({SNAPSHOT_TIME_SQL}) s
"""

BASKET_BEHAVIOUR_SQL = f"""
SELECT customer_unique_id, avg_items_per_order, avg_freight FROM ({PERSON_AGGREGATES_SQL})
"""

CUSTOMER_FEATURES_SQL = f"""
WITH a AS ({PERSON_AGGREGATES_SQL}),
     s AS ({SNAPSHOT_TIME_SQL}),
     m AS (SELECT quantile_cont(avg_review_score, 0.5) AS med FROM a)
SELECT a.customer_unique_id,
       date_sub('day', a.last_purchase, s.snapshot) AS recency_days,
       a.frequency, a.monetary,
       coalesce(a.avg_order_value, a.monetary) AS avg_order_value,
       coalesce(a.avg_review_score, m.med) AS avg_review_score,
       a.first_purchase, a.last_purchase,
       date_sub('day', a.first_purchase, s.snapshot) AS tenure_days,
       a.avg_items_per_order, a.avg_freight,
       CAST(a.frequency > 1 AS INTEGER) AS repeat_purchase,
       a.monetary AS clv_target
FROM a CROSS JOIN s CROSS JOIN m
"""

LABEL_BALANCE_SQL = f"""
SELECT repeat_purchase, count(*) AS persons, count(*) / sum(count(*)) OVER () AS share
FROM ({CUSTOMER_FEATURES_SQL}) GROUP BY repeat_purchase
"""

FEATURE_NULL_COUNTS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT column_name, nulls FROM (
  UNPIVOT (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in FEATURE_COLUMNS)} FROM f)
  ON {", ".join(FEATURE_COLUMNS)} INTO NAME column_name VALUE nulls)
"""

CLV_LOG_TARGET_SQL = f"""
SELECT customer_unique_id, clv_target, ln(1 + clv_target) AS log_target,
       greatest(exp(ln(1 + clv_target)) - 1, 0) AS back
FROM ({CUSTOMER_FEATURES_SQL})
"""

MODEL_FEATURE_MATRIX_SQL = f"""
SELECT customer_unique_id, avg_order_value, avg_review_score, CAST(tenure_days AS DOUBLE) AS tenure_days,
       avg_items_per_order, avg_freight
FROM ({CUSTOMER_FEATURES_SQL})
"""

_TS_FEATURES = ["first_purchase", "last_purchase"]


def _feature_describe_sql() -> str:
    cols = [c for c in FEATURE_COLUMNS if c != "customer_unique_id"]
    long = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, "
        + (f"epoch_us({c}) / 1000000.0" if c in _TS_FEATURES else f"CAST({c} AS DOUBLE)")
        + " AS value FROM f" for c in cols)
    return f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}), l AS ({long})
SELECT column_name, count(value) AS count, avg(value) AS mean,
       CASE WHEN column_name IN ('first_purchase', 'last_purchase') THEN NULL
            ELSE stddev_samp(value) END AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY column_name
"""


FEATURE_DESCRIBE_SQL = _feature_describe_sql()
