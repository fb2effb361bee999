"""Declared schemas of the raw marketplace tables and of the derived tables.

Reading with a declared schema (never inferring one) keeps types stable from job to
job and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

# Order dates arrive as text and are parsed by the cleaning stage.
PURCHASES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.StringType()),
    T.StructField("order_approved_at", T.StringType()),
    T.StructField("order_delivered_carrier_date", T.StringType()),
    T.StructField("order_delivered_customer_date", T.StringType()),
    T.StructField("order_estimated_delivery_date", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.TimestampNTZType()),
    T.StructField("price", MONEY),
    T.StructField("freight_value", MONEY),
])

ORDER_PAYMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_sequential", T.IntegerType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", MONEY),
])

ORDER_REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("review_score", T.DoubleType()),
    T.StructField("review_comment_title", T.StringType()),
    T.StructField("review_comment_message", T.StringType()),
    T.StructField("review_creation_date", T.TimestampNTZType()),
    T.StructField("review_answer_timestamp", T.TimestampNTZType()),
])

CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_name_length", T.IntegerType()),
    T.StructField("product_description_length", T.IntegerType()),
    T.StructField("product_photos_qty", T.IntegerType()),
    T.StructField("product_weight_g", T.IntegerType()),
    T.StructField("product_length_cm", T.IntegerType()),
    T.StructField("product_height_cm", T.IntegerType()),
    T.StructField("product_width_cm", T.IntegerType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "shoppers": SHOPPERS,
    "order_lines": ORDER_LINES,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "catalog": CATALOG,
}

ORDER_DATE_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

CUSTOMER_FEATURES = T.StructType([
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("recency_days", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("avg_review_score", T.DoubleType()),
    T.StructField("first_purchase", T.TimestampNTZType()),
    T.StructField("last_purchase", T.TimestampNTZType()),
    T.StructField("tenure_days", T.LongType()),
    T.StructField("avg_items_per_order", T.DoubleType()),
    T.StructField("avg_freight", T.DoubleType()),
    T.StructField("repeat_purchase", T.IntegerType()),
    T.StructField("clv_target", T.DoubleType()),
])

FEATURE_COLUMNS = [f.name for f in CUSTOMER_FEATURES.fields]

# Model inputs. Keys, dates, targets and columns that leak the label stay out.
REPEAT_MODEL_FEATURES = [
    "avg_order_value",
    "avg_review_score",
    "tenure_days",
    "avg_items_per_order",
    "avg_freight",
]
CLV_MODEL_FEATURES = [
    "avg_review_score",
    "tenure_days",
    "avg_items_per_order",
    "avg_freight",
]
NON_FEATURE_COLUMNS = [
    "customer_unique_id",
    "first_purchase",
    "last_purchase",
    "frequency",
    "monetary",
    "clv_target",
    "repeat_purchase",
    "recency_days",
]
