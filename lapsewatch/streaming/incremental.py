"""Incremental maintenance of the order master and the customer feature table.

Rows of the five order tables arrive in batches, in any order: late orders, and lines,
payments or reviews before their order. A batch adds folders of its own and changes no
earlier one: its raw rows, new master rows of the orders it touches, and by how much it
changes the persons behind them. An order's latest master rows count, and a person's
changes are summed, so nothing stored is ever rewritten.

Three values are table-wide: the median of all review scores (fills missing scores),
the snapshot (latest delivered purchase plus one day) and the median of the persons'
mean review scores. A new batch can move all three, so they are applied when the tables
are read. Reading therefore always equals a full rebuild.

A merge may stop at any point: a retry writes the same folders anew, and readers take
only batches whose last folder is complete. Folders are split by hash of their key, so a
small batch reads only the splits that hold its orders. A store keeps its history; where
batches are many and small, start a new store from the raw tables now and then.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.session import storage
from lapsewatch.functions.timestamps import plus_one_day, whole_days
from lapsewatch.operators import orders
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.sources.schemas import FEATURE_COLUMNS, RAW_SCHEMAS

ORDER_TABLES = ["purchases", "shoppers", "order_lines", "order_payments", "order_reviews"]
# Splits of each folder by key. The number is fixed for the life of a store; more of them let a
# small batch read less. Large splits are written by several tasks.
DEFAULT_BUCKETS = 16
PERSON = "customer_unique_id"
TS = "order_purchase_timestamp"
CUSTOMER_ORDERS = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("order_id", T.StringType())])


@dataclass
class OrderStore:
    """Folders of batches under ``path``: ``<part>/batch=<id>/bucket=<hash of key>``."""

    spark: SparkSession
    path: str
    buckets: int = DEFAULT_BUCKETS

    def bucket(self, key: str):
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def last_batch(self) -> int:
        """The latest batch that was merged completely; -1 before the first."""
        files, pattern = storage(self.spark, f"{self.path}/persons/batch=*/_SUCCESS")
        return max((int(f.getPath().getParent().getName().split("=")[1]) for f in files.globStatus(pattern) or []), default=-1)

    def write(self, rows: DataFrame, part: str, batch_id: int, key: str) -> None:
        """Write the batch's rows of one part, in place of those of an earlier attempt."""
        (rows.withColumn("bucket", self.bucket(key)).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{part}/batch={batch_id}"))

    def read(self, part: str, schema: T.StructType, until: int) -> DataFrame:
        """Rows of one part that came up to batch ``until``, with their ``batch`` and ``bucket``."""
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])
        files, folder = storage(self.spark, f"{self.path}/{part}")
        if not files.exists(folder):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(f"{self.path}/{part}").where(F.col("batch") <= until)

    def read_keys(self, part: str, schema: T.StructType, until: int, keys: DataFrame) -> DataFrame:
        """As ``read``, but only rows of ``keys`` (one column), from the splits that hold them."""
        key = keys.columns[0]
        splits = [r[0] for r in keys.select(self.bucket(key)).distinct().collect()]
        return self.read(part, schema, until).where(F.col("bucket").isin(splits)).join(keys, key, "left_semi")

    def reviews(self, until: int) -> DataFrame:
        return self.read("raw/order_reviews", RAW_SCHEMAS["order_reviews"], until)


# ----------------------------------------------------------------------------- master rows

def master_parts(tables: dict[str, DataFrame]) -> DataFrame:
    """Master rows with the raw review score and a ``has_review`` flag."""
    m = orders.attach_customers(orders.delivered_orders(tables["purchases"]), tables["shoppers"])
    m = orders.attach_payments(orders.attach_item_totals(m, tables["order_lines"]), tables["order_payments"])
    reviews = tables["order_reviews"].select("order_id", "review_score", F.lit(True).alias("has_review"))
    m = m.join(reviews, "order_id", "left")
    return m.select(*orders.MASTER_COLUMNS, F.coalesce("has_review", F.lit(False)).alias("has_review"))


def latest(masters: DataFrame) -> DataFrame:
    """The master rows that each order's last batch gave it."""
    last = masters.groupBy("order_id").agg(F.max("batch").alias("batch"))
    return masters.join(last, ["order_id", "batch"], "left_semi")


def review_median(reviews: DataFrame) -> DataFrame:
    return exact_quantiles(reviews, "review_score", {"_review_median": 0.5})


# ----------------------------------------------------------------------------- persons

def person_parts(parts: DataFrame) -> DataFrame:
    """Per person, aggregates of master rows that add up over orders (before any fill)."""
    has = F.col("has_review")
    return parts.groupBy(PERSON).agg(
        F.max(TS).alias("last_purchase"), F.min(TS).alias("first_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("payment_value").alias("pay_sum"), F.count("payment_value").alias("pay_n"),
        F.sum(F.when(has, F.col("review_score"))).alias("rev_sum"),
        F.count(F.when(has, F.col("review_score"))).alias("rev_n"),
        F.count_if(has & F.col("review_score").isNull()).alias("rev_fill_n"),
        F.sum("n_items").alias("items_sum"), F.count("n_items").alias("items_n"),
        F.sum("total_freight").alias("freight_sum"), F.count("total_freight").alias("freight_n"))


def person_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What persons gain when the ``old`` master rows of some orders give way to ``new`` ones."""
    lost = person_parts(old)
    added_up = lost.columns[3:]
    return person_parts(new).unionByName(lost.withColumns({c: -F.col(c) for c in added_up}))


def summed(changes: DataFrame) -> DataFrame:
    """Each person's parts after all changes; orders without a person share a row."""
    return changes.groupBy(PERSON).agg(
        F.max("last_purchase").alias("last_purchase"), F.min("first_purchase").alias("first_purchase"),
        *[F.sum(c).alias(c) for c in changes.columns if c.endswith(("_sum", "_n", "frequency"))])


def finish_features(changes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Features from the persons' changes and the current table-wide values."""
    p = summed(changes).where(F.col(PERSON).isNotNull()).withColumns({
        "_review_median": review_median(reviews).scalar(),
        "snapshot": changes.agg(plus_one_day(F.max("last_purchase"))).scalar(),
    })
    rev_n = F.col("rev_n") + F.when(F.col("_review_median").isNotNull(), F.col("rev_fill_n")).otherwise(0)
    rev_sum = (F.coalesce(F.col("rev_sum"), F.lit(0.0))
               + F.coalesce(F.col("rev_fill_n") * F.col("_review_median"), F.lit(0.0)))
    monetary = F.coalesce(F.col("pay_sum"), F.lit(0)).cast("double")
    feats = p.select(
        PERSON,
        whole_days(F.col("last_purchase"), F.col("snapshot")).alias("recency_days"),
        "frequency", monetary.alias("monetary"),
        F.coalesce(F.try_divide(F.col("pay_sum").cast("double"), F.col("pay_n").cast("double")),
                   monetary).alias("avg_order_value"),
        F.try_divide(rev_sum.cast("double"), rev_n.cast("double"))
        .alias("avg_review_score"),
        "first_purchase", "last_purchase",
        whole_days(F.col("first_purchase"), F.col("snapshot")).alias("tenure_days"),
        F.try_divide(F.col("items_sum").cast("double"), F.col("items_n").cast("double")).alias("avg_items_per_order"),
        F.try_divide(F.col("freight_sum").cast("double"), F.col("freight_n").cast("double")).alias("avg_freight"),
        (F.col("frequency") > 1).cast("int").alias("repeat_purchase"),
        monetary.alias("clv_target"))
    score_median = exact_quantiles(feats, "avg_review_score", {"_score_median": 0.5}).scalar()
    return (feats.withColumn("avg_review_score", F.coalesce(F.col("avg_review_score"), score_median))
            .select(*FEATURE_COLUMNS))


# ----------------------------------------------------------------------------- merging and reading

def _master_schema(spark: SparkSession) -> T.StructType:
    return master_parts({t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in ORDER_TABLES}).schema


def _changes_schema(spark: SparkSession) -> T.StructType:
    none = spark.createDataFrame([], _master_schema(spark))
    return person_changes(none, none).schema


def _touched_orders(store: OrderStore, names: list[str], batch_id: int) -> DataFrame:
    """Orders whose master rows the batch can change: those it names, and those of customers it names."""
    def came(name: str, key: str) -> DataFrame:
        return store.read(f"raw/{name}", RAW_SCHEMAS[name], batch_id).where(F.col("batch") == batch_id).select(key).distinct()

    ids = [came(name, "order_id") for name in names if name != "shoppers"]
    if "shoppers" in names:
        ids.append(store.read_keys("customer_orders", CUSTOMER_ORDERS, batch_id, came("shoppers", "customer_id")).select("order_id"))
    return reduce(DataFrame.union, ids).distinct()


def merge_batch(spark: SparkSession, path: str, batch: dict[str, DataFrame], batch_id: int,
                buckets: int = DEFAULT_BUCKETS) -> None:
    """Add a batch of rows of any order tables to the store at ``path``.

    Batches come one at a time, with growing ids. One whose id is not above the last
    complete one was merged before and changes nothing.
    """
    store = OrderStore(spark, path, buckets)
    if batch_id <= store.last_batch():
        return
    for name, rows in batch.items():
        store.write(rows.select(*RAW_SCHEMAS[name].fieldNames()), f"raw/{name}", batch_id,
                    "customer_id" if name == "shoppers" else "order_id")
    if "purchases" in batch:
        store.write(batch["purchases"].select("customer_id", "order_id").distinct(), "customer_orders", batch_id, "customer_id")

    store.write(_touched_orders(store, list(batch), batch_id), "touched", batch_id, "order_id")
    ids = T.StructType([T.StructField("order_id", T.StringType())])
    touched = store.read("touched", ids, batch_id).where(F.col("batch") == batch_id).select("order_id")

    tables = {name: store.read_keys(f"raw/{name}", RAW_SCHEMAS[name], batch_id, touched).drop("batch", "bucket")
              for name in ORDER_TABLES if name != "shoppers"}
    customers = tables["purchases"].select("customer_id").distinct()
    tables["shoppers"] = store.read_keys("raw/shoppers", RAW_SCHEMAS["shoppers"], batch_id, customers).drop("batch", "bucket")
    store.write(master_parts(tables), "masters", batch_id, "order_id")

    rows = store.read_keys("masters", _master_schema(spark), batch_id, touched)
    changes = person_changes(latest(rows.where(F.col("batch") < batch_id)), rows.where(F.col("batch") == batch_id))
    store.write(changes, "persons", batch_id, PERSON)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """The maintained order master, with the current review median applied."""
    store = OrderStore(spark, path)
    until = store.last_batch()
    median = review_median(store.reviews(until)).scalar()
    filled = F.when(F.col("has_review"), F.coalesce(F.col("review_score"), median))
    return (latest(store.read("masters", _master_schema(spark), until))
            .withColumn("review_score", filled).select(*orders.MASTER_COLUMNS))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The maintained feature table, with the current table-wide fills applied."""
    store = OrderStore(spark, path)
    until = store.last_batch()
    changes = store.read("persons", _changes_schema(spark), until).drop("batch", "bucket")
    return finish_features(changes, store.reviews(until))
