import math

import pytest

from lapsewatch.operators import metrics, models, splits


@pytest.fixture()
def scores(spark):
    rows = [("a", 0.9, 1), ("b", 0.8, 0), ("c", 0.7, 1), ("d", 0.7, 0), ("e", 0.6, 1), ("f", 0.2, 0)]
    return spark.createDataFrame(rows, "k string, s double, y int")


def test_roc_and_average_precision(scores):
    r = metrics.roc_auc(scores, "y", "s").first()
    assert abs(r.roc_auc - 11 / 18) < 1e-12 and (r.positives, r.negatives) == (3, 3)
    ap = metrics.average_precision(scores, "y", "s").first()
    assert abs(ap.average_precision - 0.7) < 1e-12 and ap.base_rate == 0.5


def test_confusion_and_report(scores):
    pred = scores.selectExpr("k", "y", "CAST(s > 0.5 AS INT) AS p")
    cm = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(pred, "y", "p").collect()}
    assert cm == {(1, 1): 3, (0, 1): 2, (0, 0): 1, (1, 0): 0}
    rep = {r.row: r for r in metrics.classification_report(pred, "y", "p").collect()}
    assert abs(rep["1"].precision - 0.6) < 1e-12 and rep["1"].recall == 1.0
    assert rep["0"].precision == 1.0 and abs(rep["0"].recall - 1 / 3) < 1e-12
    assert rep["accuracy"].precision is None and abs(rep["accuracy"].f1 - 4 / 6) < 1e-12


def test_precision_at_top(scores):
    out = {r.fraction: r for r in metrics.precision_at_k(scores, "k", "y", "s", (0.05, 0.5)).collect()}
    assert out[0.05].top_rows == 0 and out[0.05].precision is None and out[0.05].lift is None
    assert abs(out[0.5].precision - 2 / 3) < 1e-12 and abs(out[0.5].lift - 4 / 3) < 1e-12


def test_regression_metrics(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 36.0)], "a double, p double")
    r = metrics.regression_metrics(df, "a", "p").first()
    assert abs(r.mae - 10 / 3) < 1e-12 and abs(r.rmse - math.sqrt(44 / 3)) < 1e-12
    assert abs(r.r2 - 0.78) < 1e-12 and r.rows == 3


def test_stratified_split_quotas_and_partition_independence(spark):
    df = spark.range(0, 1003).selectExpr("CAST(id AS STRING) AS k", "CAST(id % 10 = 0 AS INT) AS y")
    a = splits.stratified_split(df.repartition(3), "k", "y")
    b = splits.stratified_split(df.repartition(11), "k", "y")
    sa = {r.k: r.side for r in a.collect()}
    assert sa == {r.k: r.side for r in b.collect()}
    test = [r for r in a.collect() if r.side == "test"]
    assert len(test) == math.ceil(0.2 * 1003)
    pos = sum(1 for r in test if r.y == 1)
    assert pos in (math.floor(0.2 * 101), math.ceil(0.2 * 101))
    rnd = splits.random_split(df, "k")
    assert rnd.where("side = 'test'").count() == math.ceil(0.2 * 1003)


def test_class_weights_reject_one_class(spark):
    both = spark.createDataFrame([(0,), (0,), (0,), (1,)], "y int")
    w = {r.y: r.weight for r in models.class_weights(both, "y").collect()}
    assert w == {0: 1.0, 1: 3.0}
    one = spark.createDataFrame([(0,), (0,)], "y int")
    with pytest.raises(Exception):
        models.class_weights(one, "y").collect()
