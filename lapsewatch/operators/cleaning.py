"""Cleaning: parse order dates, drop unusable orders, fill gaps, remove repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.timestamps import parse_strict_timestamp
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.sources.schemas import ORDER_DATE_COLUMNS

PURCHASE_TIME = "order_purchase_timestamp"


def parse_timestamps(df: DataFrame, cols=ORDER_DATE_COLUMNS) -> DataFrame:
    """Replace date text columns by TIMESTAMP_NTZ; text that is not a strict timestamp becomes null."""
    return df.withColumns({c: parse_strict_timestamp(c) for c in cols})


def drop_missing(df: DataFrame, cols) -> DataFrame:
    return df.dropna(subset=list(cols))


def parse_orders(purchases: DataFrame) -> DataFrame:
    """Orders with their five dates parsed, and only those whose purchase time parses."""
    parsed = parse_timestamps(purchases)
    return drop_missing(parsed, [PURCHASE_TIME])


def purchase_time_report(purchases: DataFrame) -> DataFrame:
    """One row: rows read, purchase times that were text but did not parse, nulls, and rows dropped."""
    parsed = parse_strict_timestamp(PURCHASE_TIME)
    return purchases.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(PURCHASE_TIME).isNotNull() & parsed.isNull()).alias("nulled"),
        F.count_if(F.col(PURCHASE_TIME).isNull()).alias("null_in_input"),
        F.count_if(parsed.isNull()).alias("dropped"),
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; null equals null. Partial aggregation collapses hot repeats map-side."""
    return df.dropDuplicates()


def filter_status(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Exact, case- and space-sensitive status match."""
    return orders.where(F.col("order_status") == F.lit(status))


def impute_constant(df: DataFrame, col: str, value) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def impute_from(df: DataFrame, col: str, fallback: Column | str) -> DataFrame:
    fb = F.col(fallback) if isinstance(fallback, str) else fallback
    return df.withColumn(col, F.coalesce(F.col(col), fb))


def median_of(df: DataFrame, col: str, alias: str = "median") -> DataFrame:
    """One-row frame with the exact median of the non-null values of ``col``."""
    return exact_quantiles(df, col, {alias: 0.5})


def impute_median(df: DataFrame, col: str, median_col: str = "median") -> DataFrame:
    """Fill nulls of ``col`` with the exact median of its non-null values.

    The median is a scalar subquery, computed once and folded into the projection, so
    the fill is map-side and the rows never move.
    """
    med = median_of(df, col, median_col).scalar()
    return df.withColumns({median_col: med, col: F.coalesce(F.col(col), med)})


def fill_review_scores(reviews: DataFrame) -> DataFrame:
    """Every review row, with a null score replaced by the median of all scores."""
    return impute_median(reviews, "review_score")


def fill_categories(catalog: DataFrame, value: str = "unknown") -> DataFrame:
    return impute_constant(catalog, "product_category_name", value)
