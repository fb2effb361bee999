"""Order-level totals and the joins that build the order master.

Lines and payments are aggregated to one row per order *before* joining, so the
joins never fan out on them; every join is a left equi-join on a key that is unique
on the right side except for reviews, whose fan-out is part of the master's grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators import cleaning

MASTER_COLUMNS = [
    "order_id", "customer_id", "order_status",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "total_item_value", "total_freight", "n_items", "payment_value", "review_score",
]


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")


def order_item_totals(order_lines: DataFrame) -> DataFrame:
    """Per order over distinct lines: price and freight sums (0 when all null) and the
    count of non-null item numbers. Sums stay exact decimals."""
    return (cleaning.drop_duplicate_rows(order_lines)
            .groupBy("order_id")
            .agg(_zero_if_null(F.sum("price")).alias("total_item_value"),
                 _zero_if_null(F.sum("freight_value")).alias("total_freight"),
                 F.count("order_item_id").alias("n_items")))


def order_payment_totals(order_payments: DataFrame) -> DataFrame:
    """Per order over distinct payments: amount paid (0 when all null) and payment rows."""
    return (cleaning.drop_duplicate_rows(order_payments)
            .groupBy("order_id")
            .agg(_zero_if_null(F.sum("payment_value")).alias("payment_value"),
                 F.count(F.lit(1)).alias("payments")))


def delivered_orders(purchases: DataFrame, status: str = "delivered") -> DataFrame:
    """Distinct parsed orders with exactly the given status and a valid purchase time.

    The status filter is written after the distinct; Catalyst moves it below the
    aggregate (it only reads grouping columns), so repeats of other orders are never
    shuffled.
    """
    parsed = cleaning.drop_duplicate_rows(cleaning.parse_orders(purchases))
    return cleaning.filter_status(parsed, status)


def attach_customers(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Resolve ``customer_id`` to the person; unmatched orders keep null person columns."""
    people = shoppers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                             "customer_city", "customer_state")
    return orders.join(people, "customer_id", "left")


def attach_item_totals(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Add item totals; an order without lines gets nulls, not zeros."""
    return orders.join(order_item_totals(order_lines), "order_id", "left")


def attach_payments(orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Add the paid amount; an unpaid order gets null."""
    paid = order_payment_totals(order_payments).select("order_id", "payment_value")
    return orders.join(paid, "order_id", "left")


def attach_reviews(orders: DataFrame, filled_reviews: DataFrame) -> DataFrame:
    """Add review scores without aggregating: an order with n reviews gives n rows."""
    return orders.join(filled_reviews.select("order_id", "review_score"), "order_id", "left")


def order_review_rows(purchases: DataFrame, order_reviews: DataFrame) -> DataFrame:
    filled = cleaning.fill_review_scores(order_reviews)
    return (delivered_orders(purchases).select("order_id")
            .join(filled.select("order_id", "review_id", "review_score"), "order_id", "left"))


def build_order_master(tables: dict[str, DataFrame], status: str = "delivered") -> DataFrame:
    """The cleaning stage as one lazy plan: one row per kept order and review of it."""
    orders = delivered_orders(tables["purchases"], status)
    master = attach_customers(orders, tables["shoppers"])
    master = attach_item_totals(master, tables["order_lines"])
    master = attach_payments(master, tables["order_payments"])
    master = attach_reviews(master, cleaning.fill_review_scores(tables["order_reviews"]))
    return master.select(*MASTER_COLUMNS)
