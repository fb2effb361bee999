"""Suggests to each person a product category they have not bought yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import orders
from lapsewatch.plans.order_jobs import ORDERS_WITH_PERSONS_SQL
from lapsewatch.sources.tables import read_raw_tables

PERSON = "customer_unique_id"


def category_likeness(baskets: DataFrame) -> DataFrame:
    """Ordered pairs of categories with a common buyer, and their cosine likeness over persons.

    ``baskets`` has each set of categories (``bought``) with the number of ``persons`` who bought just these,
    so pairs are formed once for each different set, not for each person.
    """
    one = baskets.select("bought", "persons", F.explode("bought").alias("because_of"))
    buyers = one.groupBy("because_of").agg(F.sum("persons").alias("buyers"))
    pairs = (one.select("because_of", "persons", F.explode("bought").alias("offered_category"))
             .where("because_of != offered_category").groupBy("because_of", "offered_category").agg(F.sum("persons").alias("both")))
    other = buyers.select(F.col("because_of").alias("offered_category"), F.col("buyers").alias("other_buyers"))
    likeness = F.col("both") / F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers"))
    return pairs.join(buyers, "because_of").join(other, "offered_category").select(
        "because_of", "offered_category", F.round(likeness, 9).alias("likeness"))


def best_offers(baskets: DataFrame) -> DataFrame:
    """For each set of categories, the category outside it that is most like one inside; ties go to the lowest names."""
    # Each category's likest ones in order, so that a set takes the first it lacks and not a row for every other category.
    item = F.struct((-F.col("likeness")).alias("minus"), "offered_category", "because_of")
    likest = category_likeness(baskets).groupBy("because_of").agg(F.sort_array(F.collect_list(item)).alias("likest"))
    choices = (baskets.select("bought", F.explode("bought").alias("because_of")).join(likest, "because_of")
               .select("bought", F.get(F.filter("likest", lambda c: ~F.array_contains("bought", c["offered_category"])), F.lit(0)).alias("choice"))
               .where("choice is not null"))
    return choices.groupBy("bought").agg(F.min("choice").alias("best")).select(
        "bought", "best.offered_category", "best.because_of", (-F.col("best.minus")).alias("likeness"))


def next_category_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person with a delivered order; nulls where nothing can be offered."""
    t = read_raw_tables(spark, data_dir, ["purchases", "shoppers", "order_lines", "catalog"])
    owned = (orders.attach_customers(orders.delivered_orders(t["purchases"]), t["shoppers"])
             .where(F.col(PERSON).isNotNull()).select("order_id", PERSON))
    named = t["catalog"].where("product_category_name != 'unknown'").select("product_id", "product_category_name")
    sold = t["order_lines"].select("order_id", "product_id").distinct().join(named, "product_id")
    persons = (owned.join(sold, "order_id", "left").groupBy(PERSON)
               .agg(F.sort_array(F.collect_set("product_category_name")).alias("bought")))
    baskets = persons.groupBy("bought").agg(F.count("*").alias("persons"))
    return persons.join(best_offers(baskets), "bought", "left").select(PERSON, "offered_category", "because_of", "likeness")


NEXT_CATEGORY_OFFERS_SQL = f"""
WITH p AS (SELECT order_id, customer_unique_id AS person FROM ({ORDERS_WITH_PERSONS_SQL}) WHERE customer_unique_id IS NOT NULL),
b AS (SELECT DISTINCT person, product_category_name AS category FROM p JOIN order_lines USING (order_id) JOIN catalog USING (product_id)
      WHERE product_category_name != 'unknown'),
n AS (SELECT category, count(*) AS buyers FROM b GROUP BY category),
s AS (SELECT x.category AS because_of, y.category AS offered, round(count(*) / sqrt(any_value(nx.buyers) * any_value(ny.buyers)), 9) AS likeness
      FROM b x JOIN b y ON x.person = y.person AND x.category != y.category
      JOIN n nx ON nx.category = x.category JOIN n ny ON ny.category = y.category GROUP BY x.category, y.category),
o AS (SELECT b.person, s.*, row_number() OVER (PARTITION BY b.person ORDER BY likeness DESC, offered, because_of) AS place
      FROM b JOIN s ON s.because_of = b.category
      WHERE NOT EXISTS (SELECT 1 FROM b h WHERE h.person = b.person AND h.category = s.offered))
SELECT q.person AS customer_unique_id, offered AS offered_category, because_of, likeness
FROM (SELECT DISTINCT person FROM p) q LEFT JOIN o ON o.person = q.person AND place = 1
"""
