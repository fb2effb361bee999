"""What was known of each person at past dates, and how far such features drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.timestamps import whole_days
from lapsewatch.operators.ordering import asc, running_totals

PERSON = "customer_unique_id"
TS = "order_purchase_timestamp"
FORECAST_FEATURES = ["orders", "monetary", "avg_order_value", "avg_review_score", "recency_days", "tenure_days",
                     "avg_items_per_order", "avg_freight"]
BINS = 10
LEAST_SHARE = 0.0001


def _moment(cutoff: datetime) -> Column:
    return F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")


def _mean(total: Column, n: Column) -> Column:
    return F.try_divide(total.cast("double"), n.cast("double"))


def reviews_by_cutoff(order_reviews: DataFrame, cutoffs: list[datetime]) -> DataFrame:
    """Per order, sum and number of the review scores answered before each cutoff."""
    def known(at):
        return F.when(F.col("review_answer_timestamp") < _moment(at), F.col("review_score"))

    return order_reviews.groupBy("order_id").agg(
        *(F.sum(known(c)).alias(f"score_{i}") for i, c in enumerate(cutoffs)),
        *(F.count(known(c)).alias(f"scores_{i}") for i, c in enumerate(cutoffs)))


def point_in_time_features(orders: DataFrame, order_reviews: DataFrame, cutoffs: list[datetime], horizon_days: int = 180) -> DataFrame:
    """A row per cutoff and person with an order before it: features known then, and ``bought_again``.

    ``orders`` has one row per order with its person, purchase time, ``payment_value``, ``n_items`` and
    ``total_freight``. Features use only orders purchased and reviews answered before the cutoff, so
    nothing later changes them. ``bought_again`` tells whether an order follows within ``horizon_days``.
    All cutoffs are summed up side by side in one aggregation per person; the orders are read once.
    """
    known = orders.where(F.col(PERSON).isNotNull()).join(reviews_by_cutoff(order_reviews, cutoffs), "order_id", "left")
    sums = []
    for i, cutoff in enumerate(cutoffs):
        at = _moment(cutoff)
        before = F.col(TS) < at
        soon = (F.col(TS) >= at) & (F.col(TS) < at + F.expr(f"INTERVAL {int(horizon_days)} DAY"))
        paid, items, freight = (F.when(before, F.col(c)) for c in ("payment_value", "n_items", "total_freight"))
        sums.append(F.struct(
            at.alias("cutoff"), F.count_if(before).alias("orders"), F.coalesce(F.sum(paid), F.lit(0)).cast("double").alias("monetary"),
            _mean(F.sum(paid), F.count(paid)).alias("avg_order_value"),
            _mean(F.sum(F.when(before, F.col(f"score_{i}"))), F.sum(F.when(before, F.col(f"scores_{i}")))).alias("avg_review_score"),
            whole_days(F.max(F.when(before, F.col(TS))), at).alias("recency_days"),
            whole_days(F.min(F.when(before, F.col(TS))), at).alias("tenure_days"),
            _mean(F.sum(items), F.count(items)).alias("avg_items_per_order"),
            _mean(F.sum(freight), F.count(freight)).alias("avg_freight"),
            F.max(soon.cast("int")).alias("bought_again")))
    states = known.groupBy(PERSON).agg(F.array(*sums).alias("states"))
    rows = states.select(PERSON, F.explode("states").alias("s")).where("s.orders > 0")
    return rows.select("s.cutoff", PERSON, *(f"s.{c}" for c in [*FORECAST_FEATURES, "bought_again"]))


def spend_after(orders: DataFrame, cutoffs: list[datetime], horizon_days: int = 180) -> DataFrame:
    """Per cutoff and person, what their orders from it until ``horizon_days`` later were paid with; no row without such orders."""
    ahead = F.filter(F.array(*map(_moment, cutoffs)), lambda at: (F.col(TS) >= at) & (
        F.col(TS) < at + F.expr(f"INTERVAL {int(horizon_days)} DAY")))
    return (orders.where(F.col(PERSON).isNotNull()).select(PERSON, "payment_value", F.explode(ahead).alias("cutoff"))
            .groupBy("cutoff", PERSON).agg(F.sum("payment_value").alias("spend")))


def score_bands(scored: DataFrame, score: str, date: str = "cutoff") -> DataFrame:
    """How the scores of each ``date`` spread over ten bands that hold a tenth each at the earliest date.

    One row per date and band, empty bands too. ``psi`` is the date's distance from the earliest one, as in ``feature_drift``.
    """
    first = scored.agg(F.min(date)).scalar()
    cells = scored.select(date, F.lit(score).alias("feature"), F.col(score).alias("value"))
    bounds = baseline_bounds(cells.where(F.col(date) == first)).select("bounds").scalar()
    band = F.size(F.filter("bounds", lambda b: b < F.col("value")))
    counted = (cells.withColumn("bounds", bounds).groupBy(date, band.alias("band"))
               .agg(F.count("*").alias("persons"), F.avg("value").alias("mean_score")))
    # From here on at most ten rows per date.
    every = counted.select(date).distinct().withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BINS - 1))))
    full = every.join(counted, [date, "band"], "left").withColumn("persons", F.coalesce("persons", F.lit(0)))
    share = F.col("persons") / F.sum("persons").over(Window.partitionBy(date))
    full = full.withColumn("share", share)
    base = F.greatest(F.first("share").over(Window.partitionBy("band").orderBy(date)), F.lit(LEAST_SHARE))
    now = F.greatest("share", F.lit(LEAST_SHARE))
    return full.withColumn("term", (now - base) * F.ln(now / base)).select(
        date, "band", "persons", "share", "mean_score", F.sum("term").over(Window.partitionBy(date)).alias("psi"))


def baseline_bounds(values: DataFrame) -> DataFrame:
    """Per ``feature`` nine bounds: the smallest ``value`` with at least k tenths of the non-null values at or below it."""
    counted = values.where("value is not null").groupBy("feature", "value").agg(F.count("*").alias("n"))
    ranked = running_totals(counted, [asc("feature"), asc("value")], {"upto": F.col("n")}, row_number=None)
    # One row per feature.
    spans = ranked.groupBy("feature").agg(F.min(F.col("upto") - F.col("n")).alias("start"), F.sum("n").alias("total"))
    upto = F.col("upto") - F.col("start")
    return ranked.join(F.broadcast(spans), "feature").groupBy("feature").agg(F.array(*(
        F.min(F.when(BINS * upto >= k * F.col("total"), F.col("value"))) for k in range(1, BINS))).alias("bounds"))


def feature_drift(rows: DataFrame, features: list[str], date: str = "cutoff", baseline: DataFrame | None = None) -> DataFrame:
    """How far each feature's distribution at each ``date`` has moved from the earliest one (or from ``baseline``).

    The baseline's tenths give ten bins, and nulls an eleventh. ``psi`` adds up (share - baseline share) x
    ln(share / baseline share) over the bins: 0 for equal shares, more the further they are apart.
    """
    def long(df: DataFrame) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 6).alias("value")) for f in features))
        return df.select(date, F.explode(cells).alias("c")).select(date, "c.*")

    first = rows.agg(F.min(date)).scalar()
    base = long(rows.where(F.col(date) == first) if baseline is None else baseline)
    bounds = baseline_bounds(base)

    def shares(df: DataFrame, by: list[str]) -> DataFrame:
        place = F.when(F.col("value").isNull(), BINS).otherwise(F.size(F.filter(F.coalesce("bounds", F.array().cast("array<double>")),
                                                                                lambda b: b < F.col("value"))))
        # Nine numbers per feature.
        placed = df.join(F.broadcast(bounds), "feature", "left").withColumn("bin", place)
        return placed.groupBy(*by).agg(
            F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"), F.avg("value").alias("mean"),
            F.array(*(F.greatest(F.count_if(F.col("bin") == b) / F.count("*"), F.lit(LEAST_SHARE)) for b in range(BINS + 1))).alias("shares"))

    before = shares(base, ["feature"]).select("feature", F.col("shares").alias("base"))
    terms = F.zip_with("shares", "base", lambda s, b: (s - b) * F.ln(s / b))
    return shares(long(rows), [date, "feature"]).join(F.broadcast(before), "feature").select(
        date, "feature", "rows", "nulls", "mean", F.aggregate(terms, F.lit(0.0), lambda a, b: a + b).alias("psi"))
