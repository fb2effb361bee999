"""Sets aside raw records that later jobs would silently lose, and leaves clean tables that fit together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.timestamps import parse_strict_timestamp
from lapsewatch.plans.order_jobs import PARSED_DATES_SQL
from lapsewatch.session import work_path
from lapsewatch.sources.tables import read_raw_tables, table_path

# What tells the records of one order apart.
PART_IDS = {"purchases": None, "order_lines": "order_item_id", "order_payments": "payment_sequential", "order_reviews": "review_id"}


def order_faults(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Each order with its ``fault``: no valid purchase time, a customer nobody knows, or null."""
    known = shoppers.select("customer_id", F.lit(True).alias("known")).distinct()
    fault = (F.when(parse_strict_timestamp("order_purchase_timestamp").isNull(), "bad_purchase_time")
             .when(F.col("known").isNull(), "unknown_customer"))
    return purchases.join(known, "customer_id", "left").groupBy("order_id").agg(F.min(fault).alias("fault"))


def with_reasons(tables: dict[str, DataFrame], faults: DataFrame) -> dict[str, DataFrame]:
    """The order tables with a ``reason`` to reject each row, null for rows to keep."""
    judged = faults.withColumn("listed", F.lit(True))
    of_parts = F.when(F.col("listed").isNull(), "unknown_order").when(F.col("fault").isNotNull(), "rejected_order")
    return {name: tables[name].join(judged, "order_id", "left")
            .select(*tables[name].columns, (F.col("fault") if name == "purchases" else of_parts).alias("reason"))
            for name in PART_IDS}


def raw_record_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per rejected record, with its reason and how many copies of it the table has.

    Writes ``out_dir/clean/<table>.parquet`` with every row that stays, repeats included, in the form
    the other jobs read, and ``out_dir/rejected/<table>.parquet`` with the others and their reasons.
    """
    out_dir = out_dir or work_path(spark, "quarantine")
    tables = read_raw_tables(spark, data_dir, [*PART_IDS, "shoppers"])
    faults = order_faults(tables["purchases"], tables["shoppers"])
    faults.write.parquet(f"{out_dir}/order_faults")
    faults = spark.read.schema(faults.schema).parquet(f"{out_dir}/order_faults")
    records = []
    for name, rows in with_reasons(tables, faults).items():
        rows.where("reason is null").drop("reason").write.parquet(table_path(f"{out_dir}/clean", name))
        rows.where("reason is not null").write.parquet(table_path(f"{out_dir}/rejected", name))
        rejected = spark.read.schema(rows.schema).parquet(table_path(f"{out_dir}/rejected", name))
        part = F.col(PART_IDS[name]).cast("string") if PART_IDS[name] else F.lit("")
        records.append(rejected.groupBy(*rejected.columns).agg(F.count("*").alias("copies")).select(
            F.lit(name).alias("table_name"), "order_id", part.alias("part_id"), "reason", "copies"))
    return reduce(DataFrame.union, records)


RAW_RECORD_QUARANTINE_SQL = f"""
WITH good AS (SELECT order_id FROM ({PARSED_DATES_SQL}) WHERE order_purchase_timestamp IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)),
timed AS (SELECT order_id FROM ({PARSED_DATES_SQL}) WHERE order_purchase_timestamp IS NOT NULL),
parts AS (SELECT 'order_lines' AS table_name, order_id, CAST(order_item_id AS VARCHAR) AS part_id FROM order_lines
          UNION ALL SELECT 'order_payments', order_id, CAST(payment_sequential AS VARCHAR) FROM order_payments
          UNION ALL SELECT 'order_reviews', order_id, review_id FROM order_reviews)
SELECT 'purchases' AS table_name, order_id, '' AS part_id,
       CASE WHEN order_id IN (SELECT order_id FROM timed) THEN 'unknown_customer' ELSE 'bad_purchase_time' END AS reason, count(*) AS copies
FROM purchases WHERE order_id NOT IN (SELECT order_id FROM good) GROUP BY order_id
UNION ALL
SELECT table_name, order_id, part_id,
       CASE WHEN order_id IN (SELECT order_id FROM purchases) THEN 'rejected_order' ELSE 'unknown_order' END, count(*)
FROM parts WHERE order_id NOT IN (SELECT order_id FROM good) GROUP BY table_name, order_id, part_id
"""
