"""Which product categories bring customers back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import cleaning, orders
from lapsewatch.plans.feature_jobs import CUSTOMER_FEATURES_SQL, load_features
from lapsewatch.plans.order_jobs import CATALOG_CATEGORY_FILL_SQL, DELIVERED_ORDERS_FULL_SQL
from lapsewatch.sources.tables import read_raw_tables

PERSON = "customer_unique_id"


def repeat_rates(lines: DataFrame, persons: DataFrame) -> DataFrame:
    """Orders, item value, buyers and share of repeat buyers per ``category``.

    ``lines`` has a row per order line with its order, ``category``, ``price`` and person, null if unknown.
    Lines are summed per order, then per person, then per category, so distinct orders and persons need no
    sets of ids, and a category that sells most of all is added up in many tasks.
    """
    per_order = lines.groupBy("category", "order_id", PERSON).agg(F.sum("price").alias("value"))
    per_person = per_order.groupBy("category", PERSON).agg(F.count("*").alias("orders"), F.sum("value").alias("value"))
    known = per_person.join(persons.select(PERSON, "repeat_purchase"), PERSON, "left")
    totals = known.groupBy("category").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,2)").alias("item_value"),
        F.count(PERSON).alias("persons"), F.count_if(F.col("repeat_purchase") == 1).alias("repeat_persons"))
    return totals.withColumn("repeat_rate", F.try_divide(F.col("repeat_persons").cast("double"), F.col("persons").cast("double")))


def category_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rates of every product category that has a delivered order line; unknown products are 'unknown'."""
    t = read_raw_tables(spark, data_dir, ["purchases", "shoppers", "order_lines", "catalog"])
    sold = orders.attach_customers(orders.delivered_orders(t["purchases"]), t["shoppers"]).select("order_id", PERSON)
    categories = cleaning.fill_categories(t["catalog"]).select("product_id", F.col("product_category_name").alias("category"))
    lines = cleaning.drop_duplicate_rows(t["order_lines"]).join(sold, "order_id").join(categories, "product_id", "left")
    return repeat_rates(lines.withColumn("category", F.coalesce("category", F.lit("unknown"))), load_features(spark, data_dir))


CATEGORY_REPEAT_RATES_SQL = f"""
WITH l AS (SELECT coalesce(c.product_category_name, 'unknown') AS category, o.order_id, l.price, s.customer_unique_id AS person
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN ({DELIVERED_ORDERS_FULL_SQL}) o ON l.order_id = o.order_id
           LEFT JOIN shoppers s ON o.customer_id = s.customer_id LEFT JOIN ({CATALOG_CATEGORY_FILL_SQL}) c ON l.product_id = c.product_id)
SELECT category, count(DISTINCT order_id) AS orders, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS item_value,
       count(DISTINCT person) AS persons, count(DISTINCT person) FILTER (WHERE f.repeat_purchase = 1) AS repeat_persons,
       count(DISTINCT person) FILTER (WHERE f.repeat_purchase = 1) / nullif(count(DISTINCT person), 0) AS repeat_rate
FROM l LEFT JOIN ({CUSTOMER_FEATURES_SQL}) f ON l.person = f.customer_unique_id GROUP BY category
"""
