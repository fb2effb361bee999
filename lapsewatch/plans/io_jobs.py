"""File round trips: the feature table as headed CSV, and feature rows as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.feature_jobs import load_features
from lapsewatch.session import work_path
from lapsewatch.sources import csv_io, json_records
from lapsewatch.sources.schemas import CUSTOMER_FEATURES, FEATURE_COLUMNS


def write_features_csv(feats: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the features as headed CSV and read them back typed."""
    csv_io.write_csv_table(feats.select(*FEATURE_COLUMNS), path, mode="overwrite")
    return csv_io.read_csv_table(feats.sparkSession, path, CUSTOMER_FEATURES)


def features_file_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The feature table written as CSV (twice, to show overwrite keeps one copy) and read back."""
    feats = load_features(spark, data_dir)
    target = path or work_path(spark, "features_csv")
    write_features_csv(feats, target)
    return write_features_csv(feats, target)


def feature_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's 13 feature columns as one JSON object."""
    feats = load_features(spark, data_dir)
    return json_records.to_json_records(feats, "customer_unique_id", FEATURE_COLUMNS)
