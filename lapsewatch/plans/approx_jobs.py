"""Approximate statistics for very large tables: bounded memory, stated error."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.profiling import unpivot
from lapsewatch.plans.feature_jobs import load_features
from lapsewatch.sources.schemas import CUSTOMER_FEATURES
from lapsewatch.sources.tables import read_table

RANK_ERROR = 0.01
# Relative standard deviation of the HyperLogLog++ sketch; 1% keeps the error within 5%.
DISTINCT_RSD = 0.01


def _accuracy(rank_error: float) -> int:
    return max(100, int(round(10.0 / rank_error)))


def approx_review_median(spark: SparkSession, data_dir: str, rank_error: float = RANK_ERROR) -> DataFrame:
    """Exact count and sketch median of all review scores."""
    reviews = read_table(spark, data_dir, "order_reviews")
    return reviews.agg(F.count("review_score").alias("count"),
                       F.percentile_approx("review_score", 0.5, _accuracy(rank_error)).alias("median"))


def approx_feature_quartiles(spark: SparkSession, data_dir: str, rank_error: float = RANK_ERROR) -> DataFrame:
    """Sketch-based quartiles of every numeric feature column, one pass over the table."""
    feats = load_features(spark, data_dir)
    cols = [f.name for f in CUSTOMER_FEATURES.fields
            if f.dataType.simpleString() in ("bigint", "double", "int")]
    long = unpivot(feats, cols, "double", None)
    acc = _accuracy(rank_error)
    return long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", 0.25, acc).alias("q25"),
        F.percentile_approx("value", 0.5, acc).alias("q50"),
        F.percentile_approx("value", 0.75, acc).alias("q75"))


KEY_COLUMNS = [
    ("shoppers", "customer_unique_id"),
    ("purchases", "order_id"),
    ("order_lines", "product_id"),
    ("order_lines", "seller_id"),
    ("order_reviews", "review_id"),
]


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ distinct counts of the main keys; repeats do not change a sketch."""
    frames = [read_table(spark, data_dir, t).agg(
        F.approx_count_distinct(c, rsd).alias("approx_distinct"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "approx_distinct")
        for t, c in KEY_COLUMNS]
    return reduce(lambda a, b: a.unionByName(b), frames)
