"""Path-dependent tree Shapley values for boosted-tree ensembles, as a Spark job.

Method (Lundberg, Erion and Lee, 2018, path-dependent TreeSHAP). With features
outside a coalition S treated as unknown, a tree's expected output is

    v(S) = sum over leaves L of value(L) * prod over features j on L's path of
           (o_j(x) if j in S else z_j),

where ``o_j(x)`` is 1 when x satisfies every split on j along the path and ``z_j`` is
the product of cover ratios (child cover / parent cover) of those splits. Shapley
values are linear in v, so they are a sum over leaves of the Shapley values of each
leaf's small game over its own path features (at most the tree depth, so at most 16
pass/fail patterns at depth 4). Those per-leaf tables depend only on the model.

A few leaves split the values of each feature into few ranges, so their summed
attributions take one small table over all combinations of ranges. These tables are
computed once on the driver (their size is bounded by the model, not the data) and
broadcast; a row costs one lookup per group of leaves, about one per tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import factorial, prod

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.session import ship_package, work_path

ROW_CHUNK = 256
# Combinations of value ranges that share a table; small tables stay in the processor's cache.
CELLS_PER_TABLE = 1024


@dataclass
class Node:
    node_id: int
    left: int            # -1 for a leaf
    right: int
    feature: int         # -1 for a leaf
    threshold: float     # a row goes left when value <= threshold
    cover: float         # (weighted) training rows reaching the node
    value: float         # leaf output, already in the explained units


@dataclass
class LeafTables:
    """Per-leaf path slots and Shapley contribution tables of a whole ensemble."""

    slot_feature: np.ndarray   # [L, D] int, -1 for an unused slot
    slot_lo: np.ndarray        # [L, D] a row passes a slot when lo < x <= hi
    slot_hi: np.ndarray
    contrib: np.ndarray        # [L, 2**D, D] Shapley value of each slot per pass pattern
    base_value: float
    n_features: int


@dataclass
class RangeTables:
    """Attributions of groups of leaves, one row per combination of the value ranges they tell apart."""

    cuts: list[np.ndarray]              # per feature, all thresholds; range i ends with the i-th
    steps: list[list[tuple[int, np.ndarray]]]   # per group, (feature, what each range adds to the row number)
    contrib: list[np.ndarray]           # per group, [combinations, features]
    base_value: float


def _leaf_game(value: float, zero: list[float], depth: int) -> np.ndarray:
    """Shapley values of v(S) = value * prod(o_j if j in S else z_j) for every pattern o."""
    k = len(zero)
    table = np.zeros((2 ** depth, depth))
    weights = [factorial(s) * factorial(k - s - 1) / factorial(k) for s in range(k)]
    for pattern in range(2 ** k):
        ones = [(pattern >> j) & 1 for j in range(k)]

        def v(members: tuple) -> float:
            out = value
            for j in range(k):
                out *= ones[j] if j in members else zero[j]
            return out

        for j in range(k):
            others = [i for i in range(k) if i != j]
            phi = 0.0
            for size in range(k):
                for s in combinations(others, size):
                    phi += weights[size] * (v(s + (j,)) - v(s))
            table[pattern, j] = phi
    return table


def build_leaf_tables(trees: list[list[Node]], n_features: int) -> LeafTables:
    """Walk every root-to-leaf path once and tabulate the leaf games."""
    leaves = []
    base = 0.0
    depth = 1
    for nodes in trees:
        by_id = {n.node_id: n for n in nodes}
        root = next(n for n in nodes if n.node_id == min(by_id))
        stack = [(root, {})]
        while stack:
            node, path = stack.pop()
            if node.left < 0:
                feats = sorted(path)
                zero = [path[f][2] for f in feats]
                leaves.append((node.value, feats, [path[f][0] for f in feats], [path[f][1] for f in feats], zero))
                base += node.value * float(np.prod(zero)) if zero else node.value
                depth = max(depth, len(feats))
                continue
            for child_id, goes_left in ((node.left, True), (node.right, False)):
                child = by_id[child_id]
                lo, hi, z = path.get(node.feature, (-np.inf, np.inf, 1.0))
                if goes_left:
                    hi = min(hi, node.threshold)
                else:
                    lo = max(lo, node.threshold)
                ratio = child.cover / node.cover if node.cover > 0 else 0.0
                new_path = dict(path)
                new_path[node.feature] = (lo, hi, z * ratio)
                stack.append((child, new_path))
    n_leaves = len(leaves)
    slot_feature = -np.ones((n_leaves, depth), dtype=np.int64)
    slot_lo = np.full((n_leaves, depth), -np.inf)
    slot_hi = np.full((n_leaves, depth), np.inf)
    contrib = np.zeros((n_leaves, 2 ** depth, depth))
    for i, (value, feats, los, his, zero) in enumerate(leaves):
        k = len(feats)
        slot_feature[i, :k] = feats
        slot_lo[i, :k] = los
        slot_hi[i, :k] = his
        contrib[i] = _leaf_game(value, zero, depth)
    return LeafTables(slot_feature, slot_lo, slot_hi, contrib, base, n_features)


def shap_matrix(tables: LeafTables, x: np.ndarray) -> np.ndarray:
    """Attributions [rows, features] for a batch of feature rows (no nulls)."""
    n_leaves, depth = tables.slot_feature.shape
    used = tables.slot_feature >= 0
    feat = np.where(used, tables.slot_feature, 0)
    onehot = np.zeros((n_leaves, depth, tables.n_features))
    li, si = np.nonzero(used)
    onehot[li, si, tables.slot_feature[li, si]] = 1.0
    out = np.zeros((x.shape[0], tables.n_features))
    leaf_idx = np.arange(n_leaves)[None, :]
    for start in range(0, x.shape[0], ROW_CHUNK):
        xb = x[start:start + ROW_CHUNK]
        vals = xb[:, feat]                                   # [B, L, D]
        passed = (vals > tables.slot_lo) & (vals <= tables.slot_hi) & used
        pattern = (passed * (1 << np.arange(depth))).sum(axis=2)   # [B, L]
        contrib = tables.contrib[leaf_idx, pattern]          # [B, L, D]
        out[start:start + ROW_CHUNK] = np.einsum("bls,lsm->bm", contrib, onehot)
    return out


def _leaf_groups(tables: LeafTables, most: int) -> list[slice]:
    """Neighbouring leaves whose value ranges have at most ``most`` combinations; at least one leaf each."""
    groups, first, cuts = [], 0, {}
    for i, (feats, los, his) in enumerate(zip(tables.slot_feature, tables.slot_lo, tables.slot_hi)):
        own = {}
        for f, lo, hi in zip(feats.tolist(), los.tolist(), his.tolist()):
            if f >= 0:
                own[f] = {b for b in (lo, hi) if np.isfinite(b)}
        merged = {f: cuts.get(f, set()) | own.get(f, set()) for f in cuts.keys() | own.keys()}
        if i > first and prod(len(c) + 1 for c in merged.values()) > most:
            groups.append(slice(first, i))
            first, merged = i, own
        cuts = merged
    return [*groups, slice(first, len(tables.slot_feature))]


def build_range_tables(tables: LeafTables, most: int = CELLS_PER_TABLE) -> RangeTables:
    """Sum the leaf games up over every combination of value ranges, group by group."""
    def cuts_of(group: slice) -> list[np.ndarray]:
        feats, bounds = tables.slot_feature[group], np.stack([tables.slot_lo[group], tables.slot_hi[group]])
        own = [np.unique(bounds[:, feats == f]) for f in range(tables.n_features)]
        return [b[np.isfinite(b)] for b in own]

    cuts = cuts_of(slice(None))
    steps, contrib = [], []
    for group in _leaf_groups(tables, most):
        own = cuts_of(group)
        # A range holds its upper end, which therefore stands for it.
        ends = np.meshgrid(*[np.append(c, np.inf) for c in own], indexing="ij")
        leaves = LeafTables(tables.slot_feature[group], tables.slot_lo[group], tables.slot_hi[group], tables.contrib[group],
                            0.0, tables.n_features)
        contrib.append(shap_matrix(leaves, np.stack([e.ravel() for e in ends], axis=1)))
        strides = [prod(len(c) + 1 for c in own[f + 1:]) for f in range(tables.n_features)]
        steps.append([(f, strides[f] * np.searchsorted(own[f], np.append(cuts[f], np.inf)))
                      for f in range(tables.n_features) if len(own[f])])
    return RangeTables(cuts, steps, contrib, tables.base_value)


def attributions(tables: RangeTables, x: np.ndarray) -> np.ndarray:
    """As ``shap_matrix``, by one lookup per row and group of leaves."""
    ranges = [np.searchsorted(c, x[:, f]) for f, c in enumerate(tables.cuts)]
    out = np.zeros(x.shape)
    for steps, contrib in zip(tables.steps, tables.contrib):
        row = np.zeros(len(x), np.int64)
        for f, step in steps:
            row += step[ranges[f]]
        out += contrib[row]
    return out


def gbt_trees(spark: SparkSession, gbt_model, scale: float) -> list[list[Node]]:
    """Nodes of a fitted MLlib GBT model, read from its persisted node table.

    Leaf values are multiplied by ``scale`` times the tree weight: a classifier's
    log-odds are 2 x the weighted sum of leaf predictions, a regressor's output 1 x.
    Node cover is the weighted training count (first entry of the impurity stats).
    """
    path = work_path(spark, "trees")
    gbt_model.write().overwrite().save(path)
    rows = (spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
                    "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
                    "nodeData.split.leftCategoriesOrThreshold")
            .collect())
    weights = list(gbt_model.treeWeights)
    trees: dict[int, list[Node]] = {}
    for r in rows:
        leaf = r.leftChild < 0
        trees.setdefault(r.treeID, []).append(Node(
            node_id=r.id, left=r.leftChild, right=r.rightChild,
            feature=-1 if leaf else r.featureIndex,
            threshold=0.0 if leaf else float(r.leftCategoriesOrThreshold[0]),
            cover=float(r.impurityStats[0]),
            value=scale * weights[r.treeID] * float(r.prediction)))
    return [trees[t] for t in sorted(trees)]


def shap_values(df: DataFrame, key: str, features: list[str], tables: LeafTables,
                missing_value: float = -1.0, passthrough: list[str] | None = None) -> DataFrame:
    """Wide attributions in one pass over the rows, no join back.

    Output columns: ``key``, the ``passthrough`` double columns, ``base_value`` and,
    per feature, ``value_<feature>`` (the input value, null kept) and
    ``shap_<feature>``. Missing values are evaluated as ``missing_value``, as the model
    pipeline does. The tables travel to executors as one broadcast variable.
    """
    passthrough = list(passthrough or [])
    spark = df.sparkSession
    ship_package()
    shared = spark.sparkContext.broadcast(dict(vars(build_range_tables(tables))))
    fields = [T.StructField(key, T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in passthrough]
    fields += [T.StructField("base_value", T.DoubleType())]
    fields += [T.StructField(f"value_{f}", T.DoubleType()) for f in features]
    fields += [T.StructField(f"shap_{f}", T.DoubleType()) for f in features]
    out_schema = T.StructType(fields)

    def attribute(batches):
        t = RangeTables(**shared.value)
        for pdf in batches:
            values = pdf[features].astype("float64")
            x = values.fillna(missing_value).to_numpy()
            phi = attributions(t, x)
            out = pd.DataFrame({key: pdf[key].to_numpy()})
            for c in passthrough:
                out[c] = pdf[c].astype("float64").to_numpy()
            out["base_value"] = t.base_value
            for j, f in enumerate(features):
                out[f"value_{f}"] = values[f].to_numpy()
            for j, f in enumerate(features):
                out[f"shap_{f}"] = phi[:, j]
            yield out

    cols = [key, *[F.col(c).cast("double").alias(c) for c in passthrough],
            *[F.col(f).cast("double").alias(f) for f in features]]
    rows = df.select(*cols)
    # The work is CPU-bound per row: give every core a share when the input is in few pieces.
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    return rows.mapInPandas(attribute, out_schema)


def to_long(wide: DataFrame, key: str, features: list[str]) -> DataFrame:
    """One row per key and feature: value (null kept), shap_value, and the other columns."""
    extras = [c for c in wide.columns
              if c != key and not c.startswith("shap_") and not c.startswith("value_")]
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"value_{f}").alias("value"),
                                         F.col(f"shap_{f}").alias("shap_value")) for f in features]))
    return (wide.select(key, cells.alias("_c"), *extras)
            .select(key, "_c.feature", "_c.value", "_c.shap_value", *extras))
