"""Per-person features: recency, frequency, spend, tenure, basket and the two labels.

All per-person measures come from one ``groupBy`` over the order master (partial
aggregation, so a person who owns a large share of orders costs one row per map
task). Table-wide values - the snapshot time and the median used to fill review
scores - are scalar subqueries computed once by Spark, never Python values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.timestamps import plus_one_day, whole_days
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.session import written
from lapsewatch.sources.schemas import FEATURE_COLUMNS

PERSON = "customer_unique_id"
TS = "order_purchase_timestamp"


def _mean_of_decimal(c: str):
    """Mean of a decimal column as a double: exact decimal sum divided by the count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def snapshot_time(master: DataFrame) -> DataFrame:
    """One row: the latest purchase over all master rows (person or not) and that plus 24 hours."""
    return (master.agg(F.max(TS).alias("latest_purchase"))
            .withColumn("snapshot", plus_one_day("latest_purchase")))


def person_aggregates(master: DataFrame) -> DataFrame:
    """Raw per-person aggregates over master rows with a known person, before any filling.

    Rows fanned out by reviews weigh as often as they occur, in sums and means alike.
    """
    return _aggregates(master.where(F.col(PERSON).isNotNull()))


def _aggregates(master: DataFrame) -> DataFrame:
    return (master.groupBy(PERSON)
            .agg(F.max(TS).alias("last_purchase"),
                 F.min(TS).alias("first_purchase"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.coalesce(F.sum("payment_value"), F.lit(0)).cast("double").alias("monetary"),
                 _mean_of_decimal("payment_value").alias("avg_order_value"),
                 F.avg("review_score").alias("avg_review_score"),
                 F.avg("n_items").alias("avg_items_per_order"),
                 _mean_of_decimal("total_freight").alias("avg_freight")))


def rfm(master: DataFrame) -> DataFrame:
    """Raw recency (whole days to the snapshot), frequency and monetary value per person."""
    snap = snapshot_time(master).select("snapshot").scalar()
    return (person_aggregates(master)
            .select(PERSON,
                    whole_days(F.col("last_purchase"), snap).alias("recency_days"),
                    "frequency", "monetary"))


def purchase_profile(master: DataFrame) -> DataFrame:
    return person_aggregates(master).select(
        PERSON, "avg_order_value", "avg_review_score", "first_purchase", "last_purchase")


def tenure(master: DataFrame) -> DataFrame:
    snap = snapshot_time(master).select("snapshot").scalar()
    return (person_aggregates(master)
            .select(PERSON, "first_purchase", whole_days(F.col("first_purchase"), snap).alias("tenure_days")))


def basket_behaviour(master: DataFrame) -> DataFrame:
    """Mean items and mean freight per master row; null when unknown, never filled."""
    return person_aggregates(master).select(PERSON, "avg_items_per_order", "avg_freight")


def label_repeat_purchase(df: DataFrame) -> DataFrame:
    return df.withColumn("repeat_purchase", (F.col("frequency") > 1).cast("int"))


def label_clv(df: DataFrame) -> DataFrame:
    """Historical spend as the value target: no horizon, no discounting."""
    return df.withColumn("clv_target", F.col("monetary"))


def build_customer_features(master: DataFrame) -> DataFrame:
    """The feature stage: the 13 feature columns, one row per person.

    ``avg_order_value`` falls back to ``monetary`` (0 in that case) and a missing
    ``avg_review_score`` takes the exact median of the persons' means. Item and freight
    means stay null when unknown. The master is read once: the snapshot and the median
    come from the written aggregates, in which rows without a person share a row.
    """
    persons = written(_aggregates(master), "persons")
    snap = persons.agg(plus_one_day(F.max("last_purchase"))).scalar()
    feats = persons.where(F.col(PERSON).isNotNull()).withColumns({
        "recency_days": whole_days(F.col("last_purchase"), snap),
        "tenure_days": whole_days(F.col("first_purchase"), snap),
    })
    feats = label_clv(label_repeat_purchase(feats))
    feats = feats.withColumn("avg_order_value", F.coalesce("avg_order_value", "monetary"))
    median = exact_quantiles(feats, "avg_review_score", {"_review_median": 0.5}).scalar()
    feats = feats.withColumn("avg_review_score", F.coalesce(F.col("avg_review_score"), median))
    return feats.select(*FEATURE_COLUMNS)
