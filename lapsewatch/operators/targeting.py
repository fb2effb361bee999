"""Valuable at-risk persons: thresholds, the segment, the top of it, lookups, display."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.text import format_fixed, round_exact
from lapsewatch.operators.ordering import asc, desc, global_rank
from lapsewatch.operators.quantiles import approx_quantiles, exact_quantiles

KEY = "customer_unique_id"


def risk_thresholds(scored: DataFrame, value_col: str = "clv_target", proba_col: str = "proba",
                    value_q: float = 0.75, proba_q: float = 0.30, exact: bool = True,
                    rank_error: float = 0.01) -> DataFrame:
    """One row: the spend cut-off (value_q quantile), the probability cut-off (proba_q
    quantile), both over everyone, and the number of persons. Exact interpolated
    quantiles by default; ``exact=False`` uses a bounded-memory sketch for very large
    person tables."""
    if exact:
        v = exact_quantiles(scored, value_col, {"clv_threshold": value_q})
        p = exact_quantiles(scored, proba_col, {"proba_threshold": proba_q})
    else:
        v = approx_quantiles(scored, value_col, {"clv_threshold": value_q}, rank_error)
        p = approx_quantiles(scored, proba_col, {"proba_threshold": proba_q}, rank_error)
    return scored.agg(F.count(F.lit(1)).alias("persons")).select(
        v.scalar().alias("clv_threshold"), p.scalar().alias("proba_threshold"), "persons")


def _at_risk(scored: DataFrame, thresholds: DataFrame, value_col: str, proba_col: str) -> DataFrame:
    clv = thresholds.select("clv_threshold").scalar()
    proba = thresholds.select("proba_threshold").scalar()
    return scored.where((F.col(value_col) >= clv) & (F.col(proba_col) <= proba))


def at_risk_segment(scored: DataFrame, thresholds: DataFrame, value_col: str = "clv_target",
                    proba_col: str = "proba") -> DataFrame:
    """Every valuable at-risk person, ranked by spend descending then id, with the
    segment size on every row."""
    seg = _at_risk(scored, thresholds, value_col, proba_col)
    ranked = global_rank(seg, [desc(value_col), asc(KEY)], name="rank")
    size = seg.agg(F.count(F.lit(1))).scalar()
    return ranked.withColumns({"segment_size": size, "rank": F.col("rank").cast("int")})


def top_at_risk(scored: DataFrame, thresholds: DataFrame, top_n: int = 20,
                value_col: str = "clv_target", proba_col: str = "proba") -> DataFrame:
    """The first ``top_n`` of the segment with rank 1..n. A top-k, not a full sort:
    each partition keeps its best ``top_n`` rows before they are merged."""
    if top_n is None or int(top_n) < 0:
        raise ValueError("top_n must be a non-negative integer")
    seg = _at_risk(scored, thresholds, value_col, proba_col)
    top = seg.orderBy(F.col(value_col).desc(), F.col(KEY).asc()).limit(int(top_n))
    # At most top_n rows reach this window.
    w = Window.orderBy(F.col(value_col).desc(), F.col(KEY).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def customer_profiles(scored: DataFrame, ids: DataFrame, id_col: str = KEY) -> DataFrame:
    """Requested ids, each once, with a ``found`` flag and the person's scored row."""
    wanted = ids.select(F.col(id_col).alias(KEY)).distinct()
    known = scored.withColumn("_found", F.lit(True))
    return (wanted.join(known, KEY, "left")
            .withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found"))


def risk_report(top: DataFrame, value_col: str = "clv_target", proba_col: str = "repeat_purchase_proba") -> DataFrame:
    """Display table: spend to 2 decimals and probability as a percentage to 1 decimal
    (both correctly rounded, ties to even), with currency, percent and out-of-5 labels.

    Rounding and formatting are two projections: the rounded value is referenced many
    times by the formatter, and a separate projection keeps Spark from inlining it
    into every reference.
    """
    rounded = top.select(
        "rank", KEY, round_exact(F.col(value_col), 2).alias("spend"),
        round_exact(F.col(proba_col) * 100, 1).alias("repeat_probability_pct"),
        "avg_review_score", "tenure_days")
    return rounded.select(
        "*",
        F.concat(F.lit("R$"), format_fixed(F.col("spend"), 2)).alias("spend_label"),
        F.concat(format_fixed(F.col("repeat_probability_pct"), 1), F.lit("%")).alias("probability_label"),
        F.concat(F.col("avg_review_score").cast("string"), F.lit("/5")).alias("review_label"))
