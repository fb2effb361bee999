"""Cohort retention: how soon persons of each first-purchase month buy again.

For every person the first order is the earliest (purchase time, order id) over the
order master; the second purchase is the earliest other order. A person counts as
retained within N days when the second purchase comes at most N whole days after the
first, and as observable for N days when the first purchase lies at least N days
before the snapshot; rates are over observable persons only, so recent cohorts are
not counted as lost.

No per-person window is used: first orders come from a partial aggregate joined back
to the orders (Spark picks the join; AQE splits a person who owns a large share of
orders), and the second purchase is another partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.timestamps import whole_days
from lapsewatch.operators import features
from lapsewatch.plans.feature_jobs import SNAPSHOT_TIME_SQL, load_master
from lapsewatch.plans.order_jobs import ORDER_MASTER_SQL

PERSON = "customer_unique_id"
TS = "order_purchase_timestamp"
HORIZONS = (90, 180, 365)


def cohort_retention(master: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Retention counts and rates per first-purchase month over the order master."""
    orders = master.where(F.col(PERSON).isNotNull()).select(PERSON, "order_id", TS).distinct()
    first = orders.groupBy(PERSON).agg(F.min(F.struct(TS, "order_id")).alias("_first"))
    later = (orders.join(first, PERSON)
             .where(F.struct(F.col(TS), F.col("order_id")) > F.col("_first"))
             .groupBy(PERSON).agg(F.min(TS).alias("second_purchase")))
    people = (first.select(PERSON, F.col("_first")[TS].alias("first_purchase"))
              .join(later, PERSON, "left")
              .withColumn("snapshot", features.snapshot_time(master).select("snapshot").scalar()))
    gap = whole_days(F.col("first_purchase"), F.col("second_purchase"))
    observed = whole_days(F.col("first_purchase"), F.col("snapshot"))
    aggs = [F.count(F.lit(1)).alias("persons")]
    for n in horizons:
        aggs += [F.count_if(observed >= n).alias(f"observable_{n}"),
                 F.count_if((observed >= n) & (gap <= n)).alias(f"retained_{n}")]
    cohorts = people.groupBy(F.date_format("first_purchase", "yyyy-MM").alias("cohort_month")).agg(*aggs)
    rates = {f"rate_{n}": F.try_divide(F.col(f"retained_{n}").cast("double"),
                                       F.col(f"observable_{n}").cast("double")) for n in horizons}
    return cohorts.withColumns(rates)


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-purchase month: persons, and per horizon (90, 180, 365 days) the
    observable persons, those who bought again within the horizon, and their share."""
    return cohort_retention(load_master(spark, data_dir))


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH m AS ({ORDER_MASTER_SQL}),
     o AS (SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp AS ts
           FROM m WHERE customer_unique_id IS NOT NULL),
     f AS (SELECT customer_unique_id, arg_min(order_id, (ts, order_id)) AS first_id, min(ts) AS first_purchase
           FROM o GROUP BY customer_unique_id),
     s AS (SELECT o.customer_unique_id, min(o.ts) AS second_purchase
           FROM o JOIN f USING (customer_unique_id)
           WHERE (o.ts, o.order_id) > (f.first_purchase, f.first_id) GROUP BY o.customer_unique_id),
     p AS (SELECT f.customer_unique_id, f.first_purchase, s.second_purchase,
                  date_sub('day', f.first_purchase, s.second_purchase) AS gap,
                  date_sub('day', f.first_purchase, sn.snapshot) AS observed
           FROM f LEFT JOIN s USING (customer_unique_id) CROSS JOIN ({SNAPSHOT_TIME_SQL}) sn)
SELECT strftime(first_purchase, '%Y-%m') AS cohort_month, count(*) AS persons,
       count(*) FILTER (WHERE observed >= 90) AS observable_90,
       count(*) FILTER (WHERE observed >= 90 AND gap <= 90) AS retained_90,
       count(*) FILTER (WHERE observed >= 180) AS observable_180,
       count(*) FILTER (WHERE observed >= 180 AND gap <= 180) AS retained_180,
       count(*) FILTER (WHERE observed >= 365) AS observable_365,
       count(*) FILTER (WHERE observed >= 365 AND gap <= 365) AS retained_365,
       CAST(count(*) FILTER (WHERE observed >= 90 AND gap <= 90) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE observed >= 90), 0) AS rate_90,
       CAST(count(*) FILTER (WHERE observed >= 180 AND gap <= 180) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE observed >= 180), 0) AS rate_180,
       CAST(count(*) FILTER (WHERE observed >= 365 AND gap <= 365) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE observed >= 365), 0) AS rate_365
FROM p GROUP BY 1
"""
