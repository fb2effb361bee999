"""Streaming jobs over the raw order tables, and DuckDB SQL of their expected results.

Each job streams the tables found in ``data_dir`` into a fresh store and checkpoint
under the shared checkpoint folder, runs until all available input is processed, and
returns the maintained table. Running the same job again with the same store and
checkpoint processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import work_path
from lapsewatch.streaming import incremental, streams


def streaming_order_master(spark: SparkSession, data_dir: str, store: str | None = None,
                           checkpoint: str | None = None, buckets: int = incremental.DEFAULT_BUCKETS) -> DataFrame:
    """Stream the order tables into the maintained master and return it."""
    store = store or work_path(spark, "stream_store")
    streams.maintain_order_tables(spark, data_dir, store, checkpoint or f"{store}/_checkpoints", buckets=buckets)
    return incremental.read_master(spark, store)


def streaming_customer_features(spark: SparkSession, data_dir: str, store: str | None = None,
                                checkpoint: str | None = None, buckets: int = incremental.DEFAULT_BUCKETS) -> DataFrame:
    """Stream the order tables into the maintained features and return them."""
    store = store or work_path(spark, "stream_store")
    streams.maintain_order_tables(spark, data_dir, store, checkpoint or f"{store}/_checkpoints", buckets=buckets)
    return incremental.read_features(spark, store)


def streaming_status_counts(spark: SparkSession, data_dir: str, store: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Stream the purchases into running status counts and return them."""
    store = store or work_path(spark, "status_store")
    streams.maintain_status_counts(spark, data_dir, store, checkpoint or f"{store}/_checkpoints")
    return streams.read_status_counts(spark, store)


STREAMING_STATUS_COUNTS_SQL = """
SELECT order_status, count(DISTINCT order_id) AS orders, count(*) AS rows
FROM purchases GROUP BY order_status
"""
