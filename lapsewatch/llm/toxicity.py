"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.llm.storage import bounded_sample
from lapsewatch.llm.words import ALPHANUMERIC, hash_words, mix, text_chunks

BITS = 18
PER_WORD = 3
_STOPS = np.zeros(256, np.int64)
_STOPS[list(b".!?\n")] = 1


def sentence_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all sentences: buckets, first bucket and text of each sentence, first byte of each word.

    A word gives ``PER_WORD`` buckets: itself and its first four and six bytes, which inflected forms share.
    """
    words, first, start = hash_words(data, bounds, ALPHANUMERIC)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), start
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    part = np.cumsum(_STOPS[data])[start]
    new = np.concatenate([[True], (np.diff(part) > 0) | (np.diff(text) > 0)])
    heads = np.flatnonzero(new)
    low = np.append(ALPHANUMERIC[data], np.zeros(6, np.uint8))
    stems, stem, inside = [], np.zeros(len(start), np.uint64), np.ones(len(start), bool)
    for k in range(6):
        inside &= low[start + k] > 0
        stem = stem << np.uint64(8) | np.where(inside, low[start + k], 0).astype(np.uint64)
        if k in (3, 5):
            stems.append(mix(stem))
    buckets = (np.stack([words, *stems], 1).ravel() >> np.uint64(64 - BITS)).astype(np.int64)
    return buckets, heads * PER_WORD, text[heads], start


def noisy_or(z: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each sentence of log-odds ``z``, and of each of ``n`` texts that at least one of its sentences is toxic."""
    z = np.clip(z, -30, 30)
    p = 1 / (1 + np.exp(-z))
    return p, -np.expm1(-np.bincount(text, np.logaddexp(0, z), n))


def _telling(text: np.ndarray, buckets: np.ndarray, y: np.ndarray, errors: float = 5.0, gap: float = 0.03) -> np.ndarray:
    """Which words lie in clearly more texts of one label than of the other.

    The shares must differ by ``gap`` and by so many standard ``errors``; rarer words are mostly names and copies.
    """
    pair = np.unique(text * (1 << BITS) + buckets)
    text, word = pair >> BITS, pair & ((1 << BITS) - 1)
    toxic, clean = (np.bincount(word, y[text] == k, 1 << BITS) for k in (1, 0))
    n, m = y.sum(), len(y) - y.sum()
    share = np.clip((toxic + clean) / len(y), 1e-9, 1 - 1e-9)
    error = np.sqrt(share * (1 - share) * (1 / n + 1 / m))
    return np.abs(toxic / n - clean / m) >= np.maximum(gap, errors * error)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500, steps: int = 400, ridge: float = 1e-5):
    """Fit word weights and a bias to document labels from about ``per_class`` whole texts of each label.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null label or text are left out. Only word
    buckets reach the driver, for the bounded sample. Without both labels, nothing is toxic.
    """
    chosen = bounded_sample(labels.where(F.col("toxic").isin(0, 1)), "doc_id", "toxic", per_class)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column("text")):
                buckets, heads, text, _ = sentence_words(data, bounds)
                n = len(bounds) - 1
                split = np.searchsorted(text, np.arange(1, n))
                sentences = np.split(heads, split)
                border = np.append(heads, len(buckets))[np.searchsorted(text, np.arange(n + 1))]
                yield pa.RecordBatch.from_arrays([
                    batch.column("toxic").slice(first, n).cast(pa.int32()),
                    pa.array([buckets[a:b].astype("<i4").tobytes() for a, b in zip(border, border[1:])], pa.binary()),
                    pa.array([(s - a).astype("<i4").tobytes() for s, a in zip(sentences, border)], pa.binary()),
                ], ["toxic", "words", "heads"])

    # Copies would pass off the words of one text as common ones.
    sample = sample.where(F.col("text").isNotNull()).dropDuplicates(["text"])
    rows = (sample.orderBy("doc_id").select("toxic", "text")
            .mapInArrow(features, "toxic int, words binary, heads binary").collect())
    y = np.array([r[0] for r in rows], float)
    weights = np.zeros(1 << BITS)
    if not 0 < y.sum() < len(y):
        return weights, -30.0
    words = [np.frombuffer(r[1], "<i4") for r in rows]
    starts = np.cumsum([0, *map(len, words)])
    buckets = np.concatenate(words).astype(np.int64)
    own = [np.frombuffer(r[2], "<i4") for r in rows]
    heads = np.concatenate([h + s for h, s in zip(own, starts)])
    text = np.repeat(np.arange(len(rows)), list(map(len, own)))
    sentence = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(buckets))))
    telling = _telling(np.repeat(np.arange(len(rows)), np.diff(starts)), buckets, y)
    sentence, buckets = sentence[telling[buckets]], buckets[telling[buckets]]
    bias, rate = -4.0, 0.1
    moment, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for t in range(1, steps + 1):
        z = bias + np.bincount(sentence, weights[buckets], len(heads))
        p, whole = noisy_or(z, text, len(rows))
        whole = np.clip(whole, 1e-9, 1 - 1e-9)
        slope = np.where(y == 1, -(1 - whole) / whole, 1.0) / len(y)
        each = slope[text] * p
        step = np.append(np.bincount(buckets, each[sentence], len(weights)) + ridge * weights, each.sum())
        moment = 0.9 * moment + 0.1 * step
        square = 0.99 * square + 0.01 * step**2
        move = rate * (moment / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-5)
        weights -= move[:-1]
        bias -= move[-1]
    return weights, float(bias)


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Every row's ``doc_id`` with its toxicity ``score`` and the byte ranges of ``sentences`` at 0.5 or above.

    The score is the chance that at least one sentence is toxic; a null, empty or wordless text has 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("score", T.DoubleType()),
                           T.StructField("sentences", T.ArrayType(T.ArrayType(T.LongType())))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            scores, places = [], []
            for _, data, bounds in text_chunks(batch.column("text")):
                n = len(bounds) - 1
                buckets, heads, text, start = sentence_words(data, bounds)
                z = np.add.reduceat(weights[buckets], heads) + bias if len(heads) else np.zeros(0)
                p, whole = noisy_or(z, text, n)
                scores.append(np.clip(whole, 0, 1))
                own = [[] for _ in range(n)]
                for s in np.flatnonzero(p >= 0.5):
                    t = int(text[s])
                    end = start[heads[s + 1] // PER_WORD] if s + 1 < len(heads) and text[s + 1] == t else bounds[t + 1]
                    own[t].append([int(start[heads[s] // PER_WORD] - bounds[t]), int(end - bounds[t])])
                places += own
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([*scores, np.zeros(0)])),
                 pa.array(places, pa.list_(pa.list_(pa.int64())))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
