"""Cleaning-stage jobs: from the six raw tables to the order master.

Each job takes ``(spark, data_dir)``, reads the raw tables it needs with declared
schemas and returns a lazy DataFrame. The ``*_SQL`` constants state the same results
in DuckDB SQL over views named after the raw tables; tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import cleaning, orders, profiling
from lapsewatch.session import work_path
from lapsewatch.sources.csv_io import read_csv_table
from lapsewatch.sources.schemas import ORDER_DATE_COLUMNS, RAW_SCHEMAS
from lapsewatch.sources.tables import read_raw_tables, read_table, table_path

log = logging.getLogger(__name__)


def parsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the five dates parsed strictly; orders without a purchase time dropped."""
    return cleaning.parse_orders(read_table(spark, data_dir, "purchases"))


def purchase_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many purchase times were nulled by parsing, and how many orders were dropped."""
    return cleaning.purchase_time_report(read_table(spark, data_dir, "purchases"))


def review_score_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with a missing score filled by the exact median of all scores."""
    reviews = read_table(spark, data_dir, "order_reviews")
    return cleaning.fill_review_scores(reviews).select("review_id", "order_id", "review_score", "median")


def catalog_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a missing category labelled 'unknown'."""
    catalog = read_table(spark, data_dir, "catalog")
    return cleaning.fill_categories(catalog).select("product_id", "product_category_name")


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after whole-row de-duplication of orders, lines and payments."""
    t = read_raw_tables(spark, data_dir, ["purchases", "order_lines", "order_payments"])
    inputs = {"purchases": cleaning.parse_orders(t["purchases"]),
              "order_lines": t["order_lines"], "order_payments": t["order_payments"]}
    return profiling.dedup_counts(inputs)


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders with status exactly 'delivered' and a valid purchase time."""
    return (orders.delivered_orders(read_table(spark, data_dir, "purchases"))
            .select("order_id", "customer_id", "order_purchase_timestamp"))


def orders_with_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders with the person, city and state behind the account."""
    t = read_raw_tables(spark, data_dir, ["purchases", "shoppers"])
    return (orders.attach_customers(orders.delivered_orders(t["purchases"]), t["shoppers"])
            .select("order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state"))


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: item value, freight and item count over distinct lines."""
    return orders.order_item_totals(read_table(spark, data_dir, "order_lines"))


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: amount paid and payment rows over distinct payments."""
    return orders.order_payment_totals(read_table(spark, data_dir, "order_payments"))


def order_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders with one row per review score (no aggregation)."""
    t = read_raw_tables(spark, data_dir, ["purchases", "order_reviews"])
    return orders.order_review_rows(t["purchases"], t["order_reviews"])


def order_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order master: one row per delivered order and review of it."""
    return orders.build_order_master(read_raw_tables(spark, data_dir))


def import_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str) -> None:
    """Turn the headed CSV exports of all six raw tables (``csv_dir``/purchases.csv, ...) into typed Parquet tables."""
    for name, schema in RAW_SCHEMAS.items():
        read_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema).write.parquet(table_path(out_dir, name))


def csv_order_master(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order master of a marketplace's CSV exports, written with the typed tables under ``out_dir``.

    By default ``out_dir`` is a new folder under the checkpoint root.
    """
    out_dir = out_dir or work_path(spark, "csv_import")
    import_csv_tables(spark, csv_dir, out_dir)
    order_master(spark, out_dir).write.parquet(table_path(out_dir, "order_master"))
    return spark.read.parquet(table_path(out_dir, "order_master"))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per exact status text after dropping unparseable purchase times."""
    parsed = cleaning.parse_orders(read_table(spark, data_dir, "purchases"))
    return profiling.value_counts(parsed, "order_status", count_name="orders")


def run_order_master_job(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """The full cleaning stage as a batch job.

    Reads the six raw tables with declared schemas, computes the input profile (row
    counts, column types, non-null counts, describes, repeated rows and nulls per
    table), the repeats removed per table and the purchase-time report, writes the
    order master to ``out_path`` as Parquet and returns the reports as small tables.
    """
    tables = read_raw_tables(spark, data_dir)
    reports = {
        "table_profile": profiling.table_profile(tables),
        "numeric_describe": profiling.describe_numeric_tables(tables),
        "categorical_describe": profiling.describe_categorical_tables(tables),
        "duplicate_rows": profiling.duplicate_counts(tables),
        "null_counts": profiling.null_counts(tables, only_nonzero=True),
        "purchase_times": cleaning.purchase_time_report(tables["purchases"]),
        "dedup_counts": profiling.dedup_counts({
            "purchases": cleaning.parse_orders(tables["purchases"]),
            "order_lines": tables["order_lines"],
            "order_payments": tables["order_payments"]}),
        "order_status_counts": profiling.value_counts(
            cleaning.parse_orders(tables["purchases"]), "order_status", count_name="orders"),
    }
    collected = {name: [r.asDict() for r in df.collect()] for name, df in reports.items()}
    for name, rows in collected.items():
        log.info("%s: %s", name, rows)
    orders.build_order_master(tables).write.mode("overwrite").parquet(out_path)
    return collected


# ---------------------------------------------------------------------------
# Expected results of the jobs above, in DuckDB SQL.
# ---------------------------------------------------------------------------

def _strict_ts_sql(col: str) -> str:
    return (f"CASE WHEN length({col}) = 19 AND regexp_full_match({col}, "
            f"'\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END AS {col}")


PARSED_DATES_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(_strict_ts_sql(c) for c in ORDER_DATE_COLUMNS)
    + " FROM purchases"
)

PARSED_ORDERS_SQL = (
    f"SELECT * FROM ({PARSED_DATES_SQL}) WHERE order_purchase_timestamp IS NOT NULL"
)

REVIEW_MEDIAN_SQL = "SELECT quantile_cont(review_score, 0.5) AS median FROM order_reviews"

REVIEW_SCORE_FILL_SQL = f"""
SELECT r.review_id, r.order_id, coalesce(r.review_score, m.median) AS review_score, m.median
FROM order_reviews r CROSS JOIN ({REVIEW_MEDIAN_SQL}) m
"""

CATALOG_CATEGORY_FILL_SQL = """
SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name FROM catalog
"""

DEDUP_COUNTS_SQL = f"""
WITH p AS ({PARSED_ORDERS_SQL})
SELECT 'purchases' AS table_name, (SELECT count(*) FROM p) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS rows_after
UNION ALL
SELECT 'order_lines', (SELECT count(*) FROM order_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL
SELECT 'order_payments', (SELECT count(*) FROM order_payments),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
"""
DEDUP_COUNTS_SQL = (f"SELECT table_name, rows_before, rows_after, rows_before - rows_after AS removed "
                    f"FROM ({DEDUP_COUNTS_SQL})")

DELIVERED_ORDERS_FULL_SQL = (
    f"SELECT DISTINCT * FROM ({PARSED_ORDERS_SQL}) WHERE order_status = 'delivered'"
)

DELIVERED_ORDERS_SQL = (
    f"SELECT order_id, customer_id, order_purchase_timestamp FROM ({DELIVERED_ORDERS_FULL_SQL})"
)

ORDERS_WITH_PERSONS_SQL = f"""
SELECT o.order_id, o.customer_id, s.customer_unique_id, s.customer_city, s.customer_state
FROM ({DELIVERED_ORDERS_FULL_SQL}) o LEFT JOIN shoppers s ON o.customer_id = s.customer_id
"""

ORDER_ITEM_TOTALS_SQL = """
SELECT order_id,
       CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS total_item_value,
       CAST(coalesce(sum(freight_value), 0) AS DECIMAL(18,2)) AS total_freight,
       count(order_item_id) AS n_items
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
"""

ORDER_PAYMENT_TOTALS_SQL = """
SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(18,2)) AS payment_value,
       count(*) AS payments
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
"""

ORDER_REVIEW_ROWS_SQL = f"""
SELECT o.order_id, r.review_id, r.review_score
FROM ({DELIVERED_ORDERS_FULL_SQL}) o LEFT JOIN ({REVIEW_SCORE_FILL_SQL}) r ON o.order_id = r.order_id
"""

ORDER_MASTER_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, s.customer_unique_id, s.customer_zip_code_prefix,
       s.customer_city, s.customer_state, i.total_item_value, i.total_freight, i.n_items,
       p.payment_value, r.review_score
FROM ({DELIVERED_ORDERS_FULL_SQL}) o
LEFT JOIN shoppers s ON o.customer_id = s.customer_id
LEFT JOIN ({ORDER_ITEM_TOTALS_SQL}) i ON o.order_id = i.order_id
LEFT JOIN ({ORDER_PAYMENT_TOTALS_SQL}) p ON o.order_id = p.order_id
LEFT JOIN ({REVIEW_SCORE_FILL_SQL}) r ON o.order_id = r.order_id
"""

ORDER_STATUS_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, order_status) AS INTEGER) AS rank,
       order_status, count(*) AS orders,
       count(*) / sum(count(*)) OVER () AS share
FROM ({PARSED_ORDERS_SQL}) GROUP BY order_status
"""
