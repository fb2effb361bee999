"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.llm.storage import bounded_sample
from lapsewatch.llm.words import SPACED, hash_words, text_chunks

FEATURES = ("log_bytes", "upper", "digits", "punctuation", "symbols", "beyond_ascii", "line_breaks",
            "word_length", "distinct_words", "distinct_pairs", "top_word", "packed_size")
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[list(b".,;:!?'\"()-")] = 3
_KINDS[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 4
_KINDS[128:] = 5
_KINDS[10] = 6
_KINDS[list(b" \t\r")] = 7


def text_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text, all zero but for the length shares of an empty one."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    kinds = np.bincount(np.repeat(np.arange(n) * 8, sizes) + _KINDS[data], minlength=8 * n).reshape(n, 8)
    out = np.zeros((n, len(FEATURES)))
    some = np.maximum(sizes, 1)
    out[:, 0] = np.log1p(sizes)
    out[:, 1:7] = kinds[:, 1:7] / some[:, None]
    words, first, _ = hash_words(data, bounds, SPACED)
    count = np.diff(first)
    out[:, 7] = (sizes - kinds[:, 6] - kinds[:, 7]) / np.maximum(count, 1)
    for d in np.flatnonzero(count):
        own = np.sort(words[first[d]:first[d + 1]])
        edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
        pairs = words[first[d]:first[d + 1] - 1] * np.uint64(3) + words[first[d] + 1:first[d + 1]]
        out[d, 8] = (len(edges) - 1) / len(own) ** 0.8
        out[d, 9] = len(np.unique(pairs)) / max(len(pairs), 1)
        out[d, 10] = np.diff(edges).max() / len(own)
        out[d, 11] = len(zlib.compress(data[bounds[d]:bounds[d + 1]], 1)) / sizes[d]
    return out


@dataclass
class AdditiveModel:
    """A sum of per-feature and per-pair lookup tables over binned features."""

    cuts: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, v, "right") for c, v in zip(self.cuts, x.T)], 1)

    def chances(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        z = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            z += table[b[:, f]]
        for (f, g), table in zip(self.pairs, self.pair_tables):
            z += table[b[:, f], b[:, g]]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _stump(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3, least: float = 2.0) -> np.ndarray:
    """Values per bin of a tree over one binned feature, grown greedily to ``leaves`` leaves."""
    gain = lambda g, h: g * g / (h + 1.0)
    edges = [0, len(gradient)]
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    for _ in range(leaves - 1):
        best = (1e-6, None)
        for a, b in zip(edges, edges[1:]):
            k = np.arange(a + 1, b)
            left, right = h[k] - h[a], h[b] - h[k]
            won = gain(g[k] - g[a], left) + gain(g[b] - g[k], right) - gain(g[b] - g[a], h[b] - h[a])
            won = np.where((left >= least) & (right >= least), won, 0)
            if len(k) and won.max() > best[0]:
                best = (won.max(), int(k[won.argmax()]))
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    value = np.zeros(len(gradient))
    for a, b in zip(edges, edges[1:]):
        value[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return value


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 32, interactions: int = 5) -> AdditiveModel:
    """Boost one shallow tree per feature in turn, then trees on the pairs that explain most of what is left."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else [np.zeros(0)] * len(FEATURES)
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts])
    if not 0 < y.sum() < len(y):
        return model
    b, z = model.bins(x), np.full(len(y), model.base)

    def slopes(z):
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            g, h = slopes(z)
            step = rate * _stump(np.bincount(b[:, f], g, len(table)), np.bincount(b[:, f], h, len(table)))
            table += step
            z += step[b[:, f]]

    def quadrants(f, g_):
        """The best split of a pair of features into four blocks: its gain, table and the cell of each row."""
        shape = len(model.tables[f]), len(model.tables[g_])
        key = b[:, f] * shape[1] + b[:, g_]
        g, h = (np.bincount(key, v, shape[0] * shape[1]).reshape(shape) for v in slopes(z))
        cg, ch = (np.pad(v.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for v in (g, h))
        parts = lambda c: (c, c[:, -1:] - c, c[-1:] - c, c[-1, -1] - c[:, -1:] - c[-1:] + c)
        won = sum(p * p / (q + 1.0) for p, q in zip(parts(cg), parts(ch)))
        i, j = np.unravel_index(won.argmax(), won.shape)
        table = np.zeros(shape)
        for rows in (slice(0, i), slice(i, None)):
            for columns in (slice(0, j), slice(j, None)):
                table[rows, columns] = g[rows, columns].sum() / (h[rows, columns].sum() + 1.0)
        return won.max(), table, key

    ranked = sorted(combinations(range(len(cuts)), 2), key=lambda p: -quadrants(*p)[0])
    model.pairs = ranked[:interactions]
    model.pair_tables = [np.zeros((len(model.tables[f]), len(model.tables[g]))) for f, g in model.pairs]
    for _ in range(rounds // 5):
        for pair, table in zip(model.pairs, model.pair_tables):
            _, step, key = quadrants(*pair)
            table += rate * step
            z += rate * step.ravel()[key]
    return model


def _featured(docs: DataFrame, extra: list[str]) -> DataFrame:
    schema = T.StructType([*(docs.schema[c] for c in extra), T.StructField("features", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(data, bounds) for _, data, bounds in text_chunks(batch.column("text"))]
            flat = np.concatenate([*rows, np.zeros((0, len(FEATURES)))])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in extra),
                 pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * len(FEATURES), flat.ravel())],
                [*extra, "features"])

    return docs.select(*extra, "text").mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> AdditiveModel:
    """Fit to ``labels`` (``doc_id``, ``quality``) on about ``per_class`` whole texts of each label.

    Rows with a null label are left out. Twelve numbers per sampled text reach the driver. With one
    label only, or none, every text gets the share of good labels.
    """
    chosen = bounded_sample(labels.where(F.col("quality").isin(0, 1)), "doc_id", "quality", per_class)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")
    rows = sorted(_featured(sample, ["doc_id", "quality"]).collect(), key=lambda r: r[0])
    return fit(np.array([r[2] for r in rows]).reshape(len(rows), len(FEATURES)), np.array([r[1] for r in rows], float))


def score(docs: DataFrame, model: AdditiveModel, keep: list[str] = (), out: str = "score") -> DataFrame:
    """Every row's ``doc_id`` and the chance ``out`` that its text is good; a null text counts as empty.

    ``keep`` names further columns to carry along; ``out`` must be none of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    extra = ["doc_id", *(c for c in keep if c != "doc_id")]
    schema = T.StructType([*(docs.schema[c] for c in extra), T.StructField(out, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.chances(text_features(data, bounds)) for _, data, bounds in text_chunks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in extra), pa.array(np.concatenate([*scores, np.zeros(0)]))], schema.names)

    return docs.select(*extra, *(() if "text" in extra else ("text",))).mapInArrow(run, schema)
