from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from lapsewatch.operators import explain, models, treeshap
from lapsewatch.operators.treeshap import Node


def one_tree():
    return [[Node(0, 1, 2, 0, 0.5, 100.0, 0.0), Node(1, -1, -1, -1, 0.0, 60.0, -1.0),
             Node(2, 3, 4, 1, 0.5, 40.0, 0.0), Node(3, -1, -1, -1, 0.0, 30.0, 0.0),
             Node(4, -1, -1, -1, 0.0, 10.0, 4.0)]]


def test_one_tree_attributions_and_reasons(spark):
    tables = treeshap.build_leaf_tables(one_tree(), 2)
    assert abs(tables.base_value + 0.2) < 1e-12
    df = spark.createDataFrame([("a", 1.0, 0.0), ("b", 0.0, 1.0), ("c", 1.0, 1.0)], "k string, f0 double, f1 double")
    wide = treeshap.shap_values(df, "k", ["f0", "f1"], tables)
    got = {r.k: (round(r.shap_f0, 12), round(r.shap_f1, 12)) for r in wide.collect()}
    assert got == {"a": (0.9, -0.7), "b": (-1.4, 0.6), "c": (2.1, 2.1)}
    reasons = {r.k: r.churn_reason for r in explain.reason_codes(wide, "k", ["f0", "f1"]).collect()}
    assert reasons == {"a": "f0=1.0 (+0.900); f1=0.0 (-0.700)", "b": "f0=0.0 (-1.400); f1=1.0 (+0.600)",
                       "c": "f0=1.0 (+2.100); f1=1.0 (+2.100)"}


def _expected_value(nodes, x, members):
    by_id = {n.node_id: n for n in nodes}

    def walk(n):
        if n.left < 0:
            return n.value
        left, right = by_id[n.left], by_id[n.right]
        if n.feature in members:
            return walk(left if x[n.feature] <= n.threshold else right)
        return (left.cover * walk(left) + right.cover * walk(right)) / n.cover
    return walk(by_id[0])


def _brute_force(trees, x, m):
    phi = np.zeros(m)
    for j in range(m):
        others = [i for i in range(m) if i != j]
        for size in range(m):
            w = factorial(size) * factorial(m - size - 1) / factorial(m)
            for s in combinations(others, size):
                with_j = sum(_expected_value(t, x, set(s) | {j}) for t in trees)
                without = sum(_expected_value(t, x, set(s)) for t in trees)
                phi[j] += w * (with_j - without)
    return phi


@pytest.fixture(scope="module")
def small_model(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        a, b, c = rng.normal(), rng.uniform(0, 3), rng.integers(0, 4)
        y = int(a + 0.8 * b - 0.5 * c + rng.normal(scale=0.3) > 0.7)
        rows.append((f"k{i}", float(a), float(b) if i % 13 else None, float(c), y))
    df = spark.createDataFrame(rows, "customer_unique_id string, a double, b double, c double, y int")
    model = models.train_repeat_model(df, ["a", "b", "c"], "y", None, max_iter=5, max_depth=3)
    return df, model


def test_gbt_attributions_match_brute_force_and_model(spark, small_model):
    df, model = small_model
    trees = treeshap.gbt_trees(spark, models.tree_stage(model), scale=2.0)
    tables = treeshap.build_leaf_tables(trees, 3)
    scored = model.transform(df).withColumn("log_odds", 2.0 * vector_to_array("rawPrediction")[1])
    wide = treeshap.shap_values(scored, "customer_unique_id", ["a", "b", "c"], tables,
                                passthrough=["log_odds"]).collect()
    for r in wide:
        total = r.base_value + r.shap_a + r.shap_b + r.shap_c
        assert abs(total - r.log_odds) < 1e-9
    for r in wide[:12]:
        x = [r.value_a, -1.0 if r.value_b is None else r.value_b, r.value_c]
        assert np.allclose(_brute_force(trees, x, 3), [r.shap_a, r.shap_b, r.shap_c], atol=1e-9)
    assert abs(tables.base_value - sum(_expected_value(t, [0, 0, 0], set()) for t in trees)) < 1e-9


@pytest.mark.parametrize("most", [1, 20, 1024])
def test_range_tables_equal_the_leaf_tables(spark, small_model, most):
    trees = treeshap.gbt_trees(spark, models.tree_stage(small_model[1]), scale=2.0)
    leaves = treeshap.build_leaf_tables(trees, 3)
    ranges = treeshap.build_range_tables(leaves, most)
    edges = np.array([n.threshold for t in trees for n in t if n.left >= 0])
    x = np.random.default_rng(1).choice(np.concatenate([edges, edges + 1e-6, [-1.0, -9.0, 9.0]]), (3000, 3))
    assert np.allclose(treeshap.attributions(ranges, x), treeshap.shap_matrix(leaves, x), atol=1e-12)
    if most == 1024:
        # A row looks up no more tables than there are trees.
        assert len(ranges.contrib) <= len(trees)


def test_a_fit_spreads_its_rows(spark):
    rows = spark.range(400_000).select(F.col("id").cast("string").alias(models.KEY), F.rand(1).alias("a"))
    assert models._stable_layout(rows, None, ["a"]).rdd.getNumPartitions() == 3


def test_a_fit_has_no_more_tasks_than_cores(spark):
    rows = spark.range(1_200_000).select(F.col("id").cast("string").alias(models.KEY), F.rand(1).alias("a"))
    assert models._stable_layout(rows, None, ["a"]).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("logistic", [True, False])
def test_trees_equal_those_of_mllib(spark, logistic):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.gamma(2.0, 50.0, 1500), rng.integers(0, 6, 1500), rng.normal(size=1500) ** 2])
    y = x[:, 0] / 90 + x[:, 1] * x[:, 2] + rng.normal(size=1500)
    y = (y > 5).astype(float) if logistic else y
    df = spark.createDataFrame([(f"k{i}", *map(float, row), float(t), 1.0 + 3 * (i % 2)) for i, (row, t) in enumerate(zip(x, y))],
                               f"{models.KEY} string, a double, b double, c double, y double, w double")
    # Two levels only: in nodes of a few rows several splits are equally good, and rounding picks one.
    settings = dict(featuresCol="features", labelCol="y", maxIter=6, maxDepth=2, stepSize=0.05, seed=42, maxBins=256)
    if logistic:
        own, plain = models.train_repeat_model(df, ["a", "b", "c"], "y", "w", max_iter=6, max_depth=2, partitions=2), GBTClassifier(weightCol="w", **settings)
    else:
        own, plain = models.train_clv_model(df, ["a", "b", "c"], "y", max_iter=6, max_depth=2, partitions=2), GBTRegressor(**settings)
    known = plain.fit(VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df).coalesce(1))
    trees, expected = (treeshap.gbt_trees(spark, m, scale=1.0) for m in (models.tree_stage(own), known))
    for tree, other in zip(trees, expected, strict=True):
        for node, same in zip(tree, other, strict=True):
            assert (node.node_id, node.left, node.right, node.feature) == (same.node_id, same.left, same.right, same.feature)
            assert np.allclose([node.threshold, node.cover, node.value], [same.threshold, same.cover, same.value], atol=1e-9)


def test_model_scores_after_save_and_load(spark, small_model, tmp_path):
    df, model = small_model
    models.save_model(model, ["a", "b", "c"], str(tmp_path / "m"))
    loaded, feats = models.load_model(spark, str(tmp_path / "m"))
    assert feats == ["a", "b", "c"]
    before = models.score_repeat(model, df, "p", None).select("customer_unique_id", "p")
    shuffled = df.select("c", "y", "b", "customer_unique_id", "a").withColumn("extra", F.lit(1))
    after = models.score_repeat(loaded, shuffled, "q", None).select("customer_unique_id", "q")
    rows = before.join(after, "customer_unique_id").collect()
    assert len(rows) == 400 and all(r.p == r.q and 0 <= r.p <= 1 for r in rows)


def test_explanation_tables(spark):
    long = spark.createDataFrame([("a", "f0", 1.0, 0.5), ("b", "f0", 3.0, -1.0), ("a", "f1", None, 0.2),
                                  ("b", "f1", 2.0, 0.2)], "k string, feature string, value double, shap_value double")
    imp = [(r.rank, r.feature) for r in explain.global_importance(long, ["f0", "f1"]).orderBy("rank").collect()]
    assert imp == [(1, "f0"), (2, "f1")]
    bins = {(r.feature, r.bin): r.rows for r in explain.shap_summary(long, 10).collect()}
    assert bins == {("f0", 1): 1, ("f0", 10): 1, ("f1", 0): 1, ("f1", 1): 1}
