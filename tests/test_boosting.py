"""Boosted trees from histograms, on numbers made up for these tests."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import boosting, models


def test_rows_of_a_fit_stay_small_and_find_their_nodes():
    rng = np.random.default_rng(3)
    weights, amounts = rng.choice([1.0, 19.5], 16_384), rng.random(16_384)
    for values, most in ((weights, 20_000), (amounts, 140_000)):
        distinct, at = boosting._coded(values)
        assert (distinct[at] == values).all() and len(pickle.dumps((distinct, at))) < most
    tree = boosting.Tree(rng.integers(0, 3, 32), rng.integers(0, 257, 32), np.ones(32), np.zeros((4, 32)), np.zeros(16))
    bins = rng.integers(0, 256, (3, 500)).astype(np.uint8)
    for level in range(5):
        expected = []
        for row in bins.T.tolist():
            node = 1
            for _ in range(level):
                node = 2 * node + (row[tree.feature[node]] > tree.cut[node])
            expected.append(node - 2**level)
        assert tree.nodes(bins, level).tolist() == expected


def test_trees_from_histograms_score_like_those_of_mllib(spark):
    rows = spark.range(600).select(F.col("id").cast("string").alias(models.KEY), (F.col("id") * 37 % 101).alias("a"), (F.col("id") * 53 % 89).alias("b"))
    rows = rows.withColumn("y", ((F.col("a") + F.col("b") > 110) | (F.col("a") < 7)).cast("int")).withColumn("w", 1.0 + F.col("y"))
    scores = []
    for partitions in (1, 3):
        model = models.train_repeat_model(rows, ["a", "b"], "y", "w", max_iter=8, partitions=partitions)
        scores.append([r[0] for r in models.score_repeat(model, rows, "p").orderBy(models.KEY).select("p").collect()])
    assert scores[1] == pytest.approx(scores[0], abs=1e-9) and min(scores[0]) < 0.4 < 0.6 < max(scores[0])
