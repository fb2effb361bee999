"""Structured Streaming jobs: the raw tables read as streams and merged per micro-batch.

Sources are Parquet folders read with declared schemas; progress lives in a
checkpoint per query, so a restarted stream resumes after the last committed batch
and never processes a batch twice into the maintained tables (batch outputs are
keyed by batch id and overwritten on retry).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources.schemas import RAW_SCHEMAS
from lapsewatch.streaming import incremental


#: What a batch reads of each table at most. A batch costs many small jobs and a look at the store
#: whatever its size, so small files that wait together are merged together.
BATCH_BYTES = 2 << 30


def table_stream(spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The raw table as a stream over ``<table>.parquet``, a file or a folder of part files, in
    ``data_dir`` or in the folders of its deliveries."""
    file = f"{table}.parquet"
    return (spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{data_dir.rstrip('/')}/{{{file},*/{file}}}"))


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def maintain_order_tables(spark: SparkSession, data_dir: str, store: str, checkpoint: str,
                          tables=incremental.ORDER_TABLES, buckets: int = incremental.DEFAULT_BUCKETS) -> None:
    """Stream all order tables, as one query, into the maintained master and feature tables."""
    arriving = [table_stream(spark, data_dir, name).select(F.lit(name).alias("source"), F.struct("*").alias(name)) for name in tables]

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows = {name: batch.where(F.col("source") == name).select(f"{name}.*") for name in tables}
        incremental.merge_batch(spark, store, rows, batch_id, buckets)
        batch.unpersist()

    _run(reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), arriving), f"{checkpoint}/orders", merge)


# ----------------------------------------------------------------------------- status counts

def maintain_status_counts(spark: SparkSession, data_dir: str, store: str, checkpoint: str) -> None:
    """Count each batch's rows per status, and its orders that are new to their status.

    Spark's deduplication state holds every order and status seen. Repeats may come at any
    time, so it has no watermark and grows with the orders; keep it in RocksDB, as
    ``recommended_conf`` does.
    """
    def count_into(part: str):
        return lambda batch, batch_id: (batch.groupBy("order_status").agg(F.count("*").alias(part))
                                        .write.mode("overwrite").parquet(f"{store}/{part}/batch={batch_id}"))

    purchases = table_stream(spark, data_dir, "purchases").select("order_id", "order_status")
    _run(purchases, f"{checkpoint}/rows", count_into("rows"))
    _run(purchases.where("order_id is not null").dropDuplicates(), f"{checkpoint}/orders", count_into("orders"))


def read_status_counts(spark: SparkSession, store: str) -> DataFrame:
    """Status counts summed over all batches."""
    counted = [spark.read.schema(f"order_status string, {part} bigint").parquet(f"{store}/{part}/batch=*") for part in ("orders", "rows")]
    return counted[0].unionByName(counted[1], allowMissingColumns=True).groupBy("order_status").agg(
        *[F.coalesce(F.sum(part), F.lit(0)).alias(part) for part in ("orders", "rows")])
