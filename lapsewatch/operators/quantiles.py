"""Exact interpolated quantiles and their approximate counterparts.

``F.percentile`` keeps every distinct value of a group in one aggregation buffer,
which does not hold for a continuous column over a billion persons. Here each value is
first counted (map-side combined, so a value held by a third of all rows costs one
row), then the distinct values are put in global order with ``running_totals`` and
only the one or two order statistics next to each requested position are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import asc, running_totals

_V = "_q_value"
_N = "_q_count"


def grouped_exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                            probs: dict[str, float], count_alias: str | None = None,
                            partitions: int | None = None) -> DataFrame:
    """Per group, the exact quantile at position p(n-1) of the sorted non-null values,
    linear between the two neighbouring order statistics. Null when a group has no value.

    Returns one row per group present in ``df`` (groups whose values are all null
    included) with one column per entry of ``probs`` and optionally the count.
    """
    groups = [F.col(g) for g in group_cols]
    counted = (df.where(F.col(value_col).isNotNull())
               .groupBy(*groups, F.col(value_col).cast("double").alias(_V))
               .agg(F.count(F.lit(1)).alias(_N)))
    ranked = running_totals(counted, [*[asc(g) for g in groups], asc(_V)],
                            {"_q_cum": F.col(_N)}, row_number=None, partitions=partitions)
    ranked = ranked.withColumn("_q_start", F.col("_q_cum") - F.col(_N))
    if group_cols:
        group_stats = ranked.groupBy(*group_cols).agg(
            F.min("_q_start").alias("_q_base"), F.sum(_N).alias("_q_total"))
        ranked = ranked.join(group_stats, group_cols)
    else:
        # One group: running totals start at 0, and the total is one scalar.
        ranked = ranked.withColumns({"_q_base": F.lit(0).cast("bigint"),
                                     "_q_total": counted.agg(F.sum(_N)).scalar()})
    first = F.col("_q_start") - F.col("_q_base")
    last = first + F.col(_N)
    keep = F.lit(False)
    aggs = [F.max("_q_total").alias("_q_total")]
    for alias, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_q_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        has_lo = (first <= lo) & (lo < last)
        has_hi = (first <= hi) & (hi < last)
        keep = keep | has_lo | has_hi
        aggs += [F.max(F.when(has_lo, F.col(_V))).alias(f"_lo_{alias}"),
                 F.max(F.when(has_hi, F.col(_V))).alias(f"_hi_{alias}"),
                 F.max(pos - lo).alias(f"_fr_{alias}")]
    outs = []
    for alias in probs:
        lo_v, hi_v, fr = F.col(f"_lo_{alias}"), F.col(f"_hi_{alias}"), F.col(f"_fr_{alias}")
        outs.append((lo_v + fr * (hi_v - lo_v)).alias(alias))
    if count_alias:
        outs.append(F.coalesce(F.col("_q_total"), F.lit(0)).cast("bigint").alias(count_alias))
    if group_cols:
        picked = ranked.where(keep).groupBy(*group_cols).agg(*aggs)
        all_groups = df.select(*group_cols).distinct()
        return all_groups.join(picked, group_cols, "left").select(*group_cols, *outs)
    # A global aggregate always yields one row, also over no values.
    return ranked.where(keep).agg(*aggs).select(*outs)


def exact_quantiles(df: DataFrame, value_col: str, probs: dict[str, float],
                    count_alias: str | None = None) -> DataFrame:
    """One row with the exact interpolated quantiles of ``value_col``."""
    return grouped_exact_quantiles(df, [], value_col, probs, count_alias)


def approx_quantiles(df: DataFrame, value_col: str, probs: dict[str, float],
                     rank_error: float = 0.01, group_cols: list[str] | None = None,
                     count_alias: str | None = None) -> DataFrame:
    """Quantiles from a mergeable Greenwald-Khanna sketch, each an actual value of the
    column whose rank is within ``rank_error * n`` of the requested one.

    The sketch is built per partition and merged, so memory stays bounded by
    ``1 / rank_error`` whatever the table size. The accuracy is set ten times tighter
    than the stated bound to leave room for merging.
    """
    accuracy = max(100, int(round(10.0 / rank_error)))
    c = F.col(value_col).cast("double")
    aggs = [F.percentile_approx(c, float(p), accuracy).alias(a) for a, p in probs.items()]
    if count_alias:
        aggs.append(F.count(c).alias(count_alias))
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)
