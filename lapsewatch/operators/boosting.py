"""Gradient-boosted trees from histograms, as passes over blocks of rows.

The trees are those of MLlib's ``GBTClassifier`` and ``GBTRegressor`` with all rows and features in every
tree, and the result is one of their models. Each feature is cut into bins once. A pass over the rows then
sums targets per node, feature and bin, and these sums tell the best split of every node of a level. Rows
stay on the executors as NumPy blocks; only sums, whose size does not depend on the rows, reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import checkpoint_root, ship_package, storage, work_path

#: Predictions depend on all earlier trees; after so many they are written, so that a lost block costs little.
TREES_PER_CHECKPOINT = 30
#: Rows of a block, few enough that what a pass computes of them stays in the processor's cache.
ROWS_PER_BLOCK = 16_384

_NODES = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
          "gain double, leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>")


@dataclass
class Tree:
    """A tree in heap order: the children of node i are 2i and 2i + 1, the root is 1.

    A node that is not split has gain 0 and sends its rows to the left. ``sums`` holds the weight, weighted
    target, weighted squared target and number of rows of each node; ``leaves`` the values of the last level.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sums: np.ndarray
    leaves: np.ndarray

    def nodes(self, bins: np.ndarray, level: int) -> np.ndarray:
        """Each row's place among the nodes of ``level``.

        A comparison of small numbers for every node is much faster than looking up each row's own one.
        """
        place = np.zeros(bins.shape[1], np.min_scalar_type(2**level))
        for above in range(level):
            right = np.zeros(len(place), bool)
            for i in range(2**above):
                node = i + 2**above
                right |= (place == i) & (bins[self.feature[node]] > int(self.cut[node]))
            place = 2 * place + right
        return place


def feature_cuts(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 cuts between the distinct ``values``, with about the same weight between any two."""
    distinct, at = np.unique(values, return_inverse=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) < bins:
        return middles
    below = np.cumsum(np.bincount(at, weights))
    step = below[-1] / bins
    cuts, target = [], step
    for middle, before, after in zip(middles.tolist(), below[:-1].tolist(), below[1:].tolist()):
        if abs(before - target) < abs(after - target):
            cuts.append(middle)
            target += step
    return np.array(cuts[:bins - 1])


def _blocks(df: DataFrame, columns: list[str]) -> RDD:
    """The rows as matrices of at most ``ROWS_PER_BLOCK`` columns, with a row for each of ``columns``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in b.columns]) for b in batches if b.num_rows]
        if parts:
            cells = np.concatenate(parts, axis=1)
            if np.isnan(cells).any():
                raise ValueError("features, labels and weights must be numbers")
            for first in range(0, cells.shape[1], ROWS_PER_BLOCK):
                block = cells[:, first:first + ROWS_PER_BLOCK].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["cells"])

    width = len(columns)
    packed = df.select(*columns).mapInArrow(pack, "cells binary").rdd
    return packed.map(lambda row: np.frombuffer(row.cells).reshape(width, -1))


def _coded(values: np.ndarray) -> tuple:
    """Two parts of which the second, as an index of the first, gives ``values``; a byte a row if few values occur.

    Every pass sends all rows to Python, so their size counts.
    """
    distinct, at = np.unique(values, return_inverse=True)
    return (distinct, at.astype(np.uint8)) if len(distinct) <= 256 else (values, slice(None))


def _target(label: np.ndarray, score: np.ndarray | None, logistic: bool) -> np.ndarray:
    """What the next tree learns: the label at first, then the steepest way to lower the loss."""
    if score is None:
        return label
    if not logistic:
        return 2 * (label - score)
    with np.errstate(over="ignore"):
        return 4 * label / (1 + np.exp(2 * label * score))


def _grow(blocks: RDD, features: int, bins: int, depth: int, logistic: bool) -> Tree:
    """The next tree, level by level."""
    size = 2 ** (depth + 1)
    tree = Tree(np.zeros(size, np.intp), np.full(size, bins), np.zeros(size), np.zeros((4, size)), np.zeros(2**depth))

    def level_sums(level: int) -> np.ndarray:
        def run(block: tuple) -> np.ndarray:
            binned, label, weight, score = block
            label, weight = label[0][label[1]], weight[0][weight[1]]
            first, y = tree.nodes(binned, level).astype(np.intp) * bins, _target(label, score, logistic)
            summands = weight, weight * y, weight * y * y, None
            out = np.empty((4, 2**level, features, bins))
            for k in range(features):
                at = first + binned[k]
                for s, summed in enumerate(summands):
                    out[s, :, k] = np.bincount(at, summed, 2**level * bins).reshape(-1, bins)
            return out

        # Summed in the order of the partitions, so that equal rows give equal trees.
        return sum(blocks.mapPartitions(lambda own: [sum(map(run, own))]).collect())

    open_nodes = {1}
    for level in range(depth):
        sums = level_sums(level)
        if level == 0:
            tree.sums[:, 1] = sums[:, 0, 0].sum(axis=-1)
        for node in sorted(open_nodes):
            whole = tree.sums[:, node, None, None]
            left = sums[:, node - 2**level].cumsum(axis=-1)[..., :-1]
            right = whole - left
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
            gain = np.where((left[3] > 0) & (right[3] > 0) & (left[0] > 0) & (right[0] > 0), gain, 0.0)
            feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
            open_nodes.remove(node)
            # Rounding alone can seem to gain a little where all targets are equal.
            if gain[feature, cut] > 1e-12 * tree.sums[2, node]:
                tree.feature[node], tree.cut[node], tree.gain[node] = feature, cut, gain[feature, cut] / tree.sums[0, node]
                tree.sums[:, 2 * node], tree.sums[:, 2 * node + 1] = left[:, feature, cut], right[:, feature, cut]
                open_nodes |= {2 * node, 2 * node + 1}
        if not open_nodes:
            break
    for leaf in range(2**depth):
        node = leaf + 2**depth
        while not tree.sums[3, node]:
            node //= 2
        tree.leaves[leaf] = tree.sums[1, node] / tree.sums[0, node]
    return tree


def boost(df: DataFrame, features: list[str], label: str, weight: str, trees: int, depth: int, rate: float,
          bins: int, seed: int, logistic: bool) -> tuple[list[Tree], list[np.ndarray]]:
    """Trees that predict ``label`` and the cuts of each feature; the first tree counts fully, later ones by ``rate``.

    With ``logistic`` the label is 0 or 1 and the sum of the trees is half its log-odds, else it is the label
    itself. Cuts come from about bins * bins rows, or all if there are fewer.
    """
    spark, width = df.sparkSession, len(features)
    checkpoint_root(spark)
    ship_package()
    raw = _blocks(df, [*features, label, weight]).persist()
    rows = raw.map(lambda cells: cells.shape[1]).sum()
    if not rows:
        raise ValueError("there are no rows to learn from")
    share = min(1.0, max(bins * bins, 10_000) / rows)
    bins = min(bins, rows)

    def some(part: int, blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        rng = np.random.default_rng([seed, part])
        return (cells if share == 1 else cells[:, rng.random(cells.shape[1]) < share] for cells in blocks)

    sample = np.concatenate(raw.mapPartitionsWithIndex(some).collect(), axis=1)
    cuts = [feature_cuts(sample[k], sample[-1], bins) for k in range(width)]

    def binned(cells: np.ndarray) -> tuple:
        places = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, cells)]).astype(np.min_scalar_type(bins - 1))
        return places, _coded(2 * cells[width] - 1 if logistic else cells[width]), _coded(cells[width + 1]), None

    def raised(blocks: RDD, tree: Tree, by: float) -> RDD:
        def run(block: tuple) -> tuple:
            places, y, w, score = block
            step = by * tree.leaves[tree.nodes(places, depth)]
            return places, y, w, step if score is None else score + step
        return blocks.map(run)

    blocks, out, written = raw.map(binned).persist(), [], None
    before = raw
    for number in range(trees):
        if number:
            before, blocks = blocks, raised(blocks, out[-1], rate if number > 1 else 1.0).persist()
            if number % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
        out.append(_grow(blocks, width, bins, depth, logistic))
        before.unpersist()
        if blocks.isCheckpointed():
            _delete(spark, written)
            written = blocks.getCheckpointFile()
    blocks.unpersist()
    _delete(spark, written)
    return out, cuts


def _delete(spark: SparkSession, checkpoint: str | None) -> None:
    if checkpoint:
        files, where = storage(spark, checkpoint)
        files.delete(where, True)


def _node_rows(tree: Tree, cuts: list[np.ndarray], number: int) -> list[tuple]:
    """The tree as rows of MLlib's node table, each node before those below it."""
    rows: list = []

    def add(node: int) -> int:
        own = len(rows)
        rows.append(None)
        w, wy, wyy, n = tree.sums[:, node].tolist()
        split, left, right = (-1, [], -1), -1, -1
        if tree.gain[node]:
            k = int(tree.feature[node])
            split, left, right = (k, [float(cuts[k][tree.cut[node]])], -1), add(2 * node), add(2 * node + 1)
        rows[own] = (number, (own, wy / w, max(0.0, wyy / w - (wy / w) ** 2), [w, wy, wyy], int(n),
                              float(tree.gain[node]) if left > 0 else -1.0, left, right, split))
        return own

    add(1)
    return rows


def as_model(spark: SparkSession, estimator, model_class: type, trees: list[Tree], cuts: list[np.ndarray], rate: float):
    """The trees as a fitted MLlib model with the settings of ``estimator``, through the form in which MLlib saves one."""
    def about(kind: str, uid: str, settings: dict, defaults: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid,
                           "paramMap": settings, "defaultParamMap": defaults, **more})

    path = work_path(spark, "boosted")
    named = [{p.name: v for p, v in values.items()} for values in (estimator._paramMap, estimator._defaultParamMap)]
    kind = f"{model_class.__module__.removeprefix('pyspark.ml.')}.{model_class.__name__}"
    whole = about(kind, estimator.uid, *named, numFeatures=len(cuts), numTrees=len(trees))
    single = [(i, about("regression.DecisionTreeRegressionModel", f"{estimator.uid}_{i}", {}, {}), rate if i else 1.0) for i in range(len(trees))]
    nodes = [row for i, tree in enumerate(trees) for row in _node_rows(tree, cuts, i)]
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(single, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(nodes, _NODES).coalesce(1).write.parquet(f"{path}/data")
    return model_class.load(path)
