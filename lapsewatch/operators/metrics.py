"""Evaluation of scores and predictions, as aggregate queries.

Ranking metrics first count positives and negatives per distinct score (map-side
combined), then walk the distinct scores in order with the distributed
``running_totals``; no step gathers the rows in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import asc, desc, global_rank, running_totals

LOWEST = float("-inf")


def _score_or_lowest(score: str):
    return F.coalesce(F.col(score).cast("double"), F.lit(LOWEST))


def _per_score(df: DataFrame, label: str, score: str) -> DataFrame:
    return (df.select(_score_or_lowest(score).alias("_s"), F.col(label).cast("int").alias("_y"))
            .groupBy("_s").agg(F.count_if(F.col("_y") == 1).alias("_pos"),
                               F.count_if(F.col("_y") != 1).alias("_neg")))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ranked right, ties counting half."""
    per = running_totals(_per_score(df, label, score), [asc("_s")], {"_cum_neg": F.col("_neg")},
                         row_number=None)
    below = F.col("_cum_neg") - F.col("_neg")
    out = per.agg(F.sum(F.col("_pos") * (below + 0.5 * F.col("_neg"))).alias("_num"),
                  F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    pos, neg = F.coalesce("positives", F.lit(0)), F.coalesce("negatives", F.lit(0))
    auc = F.when((pos > 0) & (neg > 0), F.col("_num") / (pos.cast("double") * neg.cast("double")))
    return out.select(auc.alias("roc_auc"), pos.cast("bigint").alias("positives"),
                      neg.cast("bigint").alias("negatives"))


def average_precision(df: DataFrame, label: str, score: str) -> DataFrame:
    """Step-wise average precision: sum over distinct scores, descending, of the recall
    step times the precision at that score. Not interpolated, not trapezoidal."""
    per = running_totals(_per_score(df, label, score), [desc("_s")],
                         {"_cum_pos": F.col("_pos"), "_cum_all": F.col("_pos") + F.col("_neg")},
                         row_number=None)
    out = per.agg(F.sum(F.col("_pos") * (F.col("_cum_pos") / F.col("_cum_all"))).alias("_num"),
                  F.sum("_pos").alias("_p"), F.sum(F.col("_pos") + F.col("_neg")).alias("_n"))
    return out.select(F.when(F.col("_p") > 0, F.col("_num") / F.col("_p")).alias("average_precision"),
                      F.try_divide(F.col("_p").cast("double"), F.col("_n").cast("double")).alias("base_rate"))


def confusion_matrix(df: DataFrame, label: str, pred: str, classes=(0, 1)) -> DataFrame:
    """Rows per (actual, predicted) class pair; every pair of the grid is present."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = (df.groupBy(F.col(label).cast("int").alias("actual"), F.col(pred).cast("int").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.
    Undefined ratios are 0."""
    y, p = F.col(label).cast("int"), F.col(pred).cast("int")
    c = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
               F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(pr, rc):
        return F.coalesce(F.try_divide(2 * pr * rc, pr + rc), F.lit(0.0))

    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    total = tp + fp + tn + fn
    cls = c.select(
        ratio(tn, tn + fn).alias("p0"), ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        ratio(tp, tp + fp).alias("p1"), ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        ratio(tp + tn, total).alias("acc"), total.alias("n"))
    cls = cls.withColumns({"f0": f1(F.col("p0"), F.col("r0")), "f1_": f1(F.col("p1"), F.col("r1"))})
    w0, w1 = ratio(F.col("s0"), F.col("n")), ratio(F.col("s1"), F.col("n"))
    rows = [
        ("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        ("1", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("acc"), F.col("n")),
        ("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
         (F.col("f0") + F.col("f1_")) / 2, F.col("n")),
        ("weighted avg", F.col("p0") * w0 + F.col("p1") * w1, F.col("r0") * w0 + F.col("r1") * w1,
         F.col("f0") * w0 + F.col("f1_") * w1, F.col("n")),
    ]
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("row"), pr.alias("precision"), rc.alias("recall"), f.alias("f1"),
                 s.cast("bigint").alias("support")) for name, pr, rc, f, s in rows]))
    return cls.select(cells.alias("_r")).select("_r.*")


def precision_at_k(df: DataFrame, key: str, label: str, score: str,
                   fractions=(0.05, 0.10, 0.20)) -> DataFrame:
    """Share of positives among the top floor(n k) scores (nulls last, ties by key),
    with the base rate and their ratio (lift)."""
    ranked = global_rank(df.select(key, F.col(label).cast("double").alias("_y"),
                                   _score_or_lowest(score).alias("_s")),
                         [desc("_s"), asc(key)], name="_rank")
    n = df.agg(F.count(F.lit(1))).scalar()
    base_rate = df.agg(F.avg(F.col(label).cast("double"))).scalar()
    tops = {k: F.floor(n.cast("decimal(38,10)") * F.lit(Decimal(str(k))).cast("decimal(20,10)")).cast("bigint")
            for k in fractions}
    # One pass over the ranked rows for every fraction; the cut-offs are projected first
    # because an aggregate may not take a subquery over a non-deterministic plan.
    cutoffs = ranked.withColumns({f"_t{i}": top for i, top in enumerate(tops.values())})
    hits = cutoffs.agg(*[F.sum(F.when(F.col("_rank") <= F.col(f"_t{i}"), F.col("_y"))).alias(f"_h{i}")
                         for i in range(len(tops))])
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(k)).alias("fraction"), top.alias("top_rows"),
                 F.when(top > 0, F.col(f"_h{i}") / top.cast("double")).alias("precision"),
                 base_rate.alias("base_rate"))
        for i, (k, top) in enumerate(tops.items())]))
    out = hits.select(rows.alias("_r")).select("_r.*")
    lift = F.when(F.col("base_rate") != 0, F.col("precision") / F.col("base_rate"))
    return out.withColumn("lift", lift)


def regression_metrics(df: DataFrame, actual: str, pred: str) -> DataFrame:
    """MAE, RMSE, R squared (null when the actual values do not vary), mean actual, rows."""
    a, p = F.col(actual).cast("double"), F.col(pred).cast("double")
    centred = df.withColumn("_mean", df.agg(F.avg(a)).scalar())
    mean = F.col("_mean")
    out = centred.agg(F.avg(F.abs(a - p)).alias("mae"), F.avg((a - p) * (a - p)).alias("_mse"),
                F.sum((a - p) * (a - p)).alias("_sse"),
                F.sum((a - mean) * (a - mean)).alias("_sst"),
                F.avg(a).alias("mean_actual"), F.count(F.lit(1)).alias("rows"))
    return out.select("mae", F.sqrt("_mse").alias("rmse"),
                      F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
                      "mean_actual", "rows")
