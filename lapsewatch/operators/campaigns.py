"""Whether a campaign works: purchases of the persons it reached beside those of a control group."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON = "customer_unique_id"


def campaign_effect(groups: DataFrame, orders: DataFrame, sent_at: datetime, days: int = 90,
                    treated: str = "email", control: str = "control") -> DataFrame:
    """Two rows, one per group: size, buyers, revenue and buying rate, with the uplift and its z-score.

    ``groups`` has a person and their ``group_name``, once each; ``orders`` one row per order with its person,
    purchase time and ``payment_value``. An order counts from the sending until ``days`` days later. The z-score
    tests both rates for equality; above 1.96 or below -1.96 chance alone is an unlikely reason. What would
    divide by 0 is null.
    """
    sent = F.lit(sent_at.isoformat(sep=" ")).cast("timestamp_ntz")
    ts = F.col("order_purchase_timestamp")
    bought = orders.where((ts >= sent) & (ts < sent + F.expr(f"INTERVAL {int(days)} DAY"))).groupBy(PERSON).agg(F.sum("payment_value").alias("paid"))
    reached = groups.select(PERSON, "group_name").join(bought.withColumn("buyer", F.lit(1)), PERSON, "left")
    # One row with both groups side by side.
    sides = reached.agg(*(column for name, side in ((treated, "t"), (control, "c")) for column in (
        F.count_if(F.col("group_name") == name).alias(f"{side}_persons"),
        F.count_if((F.col("group_name") == name) & F.col("buyer").isNotNull()).alias(f"{side}_buyers"),
        F.coalesce(F.sum(F.when(F.col("group_name") == name, F.col("paid"))), F.lit(0)).cast("decimal(28,2)").alias(f"{side}_revenue"))))
    rates = sides.withColumns({f"{s}_rate": F.try_divide(F.col(f"{s}_buyers").cast("double"), F.col(f"{s}_persons").cast("double")) for s in "tc"})
    share = F.try_divide((F.col("t_buyers") + F.col("c_buyers")).cast("double"), (F.col("t_persons") + F.col("c_persons")).cast("double"))
    spread = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1.0), F.col("t_persons")) + F.try_divide(F.lit(1.0), F.col("c_persons"))))
    tested = rates.withColumn("uplift", F.col("t_rate") - F.col("c_rate")).withColumn("z_score", F.try_divide(F.col("uplift"), spread))
    rows = F.array(*(F.struct(F.lit(name).alias("group_name"), *(F.col(f"{s}_{c}").alias(c) for c in ("persons", "buyers", "revenue")),
                              F.col(f"{s}_rate").alias("buy_rate"), "uplift", "z_score") for name, s in ((control, "c"), (treated, "t"))))
    return tested.select(F.explode(rows).alias("r")).select("r.*")
