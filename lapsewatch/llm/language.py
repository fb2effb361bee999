"""Language mixtures of documents by expectation-maximisation over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.llm.storage import bounded_sample
from lapsewatch.llm.words import text_chunks

BUCKETS = 4096
UNKNOWN = "und"
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def gram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Counts of hashed three-byte grams per text, with case, digits and punctuation folded."""
    low = _LETTERS[data].astype(np.uint32)
    n = len(bounds) - 1
    if len(low) < 3:
        return np.zeros((n, BUCKETS), np.float32)
    gram = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
    bucket = (gram * np.uint32(2654435761)) >> np.uint32(32 - 12)
    text = np.repeat(np.arange(n), np.diff(bounds))
    same = text[:-2] == text[2:]
    same &= gram != 0x202020
    key = text[:-2][same] * BUCKETS + bucket[same]
    return np.bincount(key, minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    chances: np.ndarray  # language x bucket

    def mixtures(self, counts: np.ndarray, steps: int = 12, penalty: float = 1.0) -> np.ndarray:
        """Language proportions per text; 0 for languages that its penalised likelihood leaves out.

        Starting from all languages, the weakest is dropped as long as the log-likelihood falls by
        less than ``penalty * ln(n) / 2`` for n grams (the Bayesian information criterion).
        """
        n, k = counts.sum(1), len(self.languages)
        chosen = np.ones((len(counts), k), bool)
        shares, fit = self._fit(counts, chosen / k, steps)
        todo = np.arange(len(counts))
        for size in range(k - 1, 0, -1):
            if not len(todo):
                break
            smaller = shares[todo].copy()
            weakest = np.argmin(np.where(chosen[todo], smaller, np.inf), axis=1)
            smaller[np.arange(len(todo)), weakest] = 0
            total = smaller.sum(1, keepdims=True)
            smaller = np.where(total > 0, smaller / np.maximum(total, 1e-12), (chosen[todo]) / (size + 1))
            trial, likelihood = self._fit(counts[todo], smaller, steps if size > 1 else 0)
            better = fit[todo] - likelihood <= penalty * np.log(np.maximum(n[todo], 2)) / 2
            rows = todo[better]
            shares[rows], fit[rows] = trial[better], likelihood[better]
            chosen[rows, weakest[better]] = False
            todo = rows
        return shares

    def _fit(self, counts: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        shares, n = shares.astype(np.float32), np.maximum(counts.sum(1, keepdims=True), 1)
        for _ in range(steps):
            shares = shares * ((counts / np.maximum(shares @ self.chances, 1e-12)) @ self.chances.T) / n
        shares /= np.maximum(shares.sum(1, keepdims=True), 1e-12)
        return shares, (counts * np.log(np.maximum(shares @ self.chances, 1e-12))).sum(1)


def train(docs: DataFrame, per_language: int = 3000) -> LanguageModel:
    """Gram frequencies per ``lang`` from about ``per_language`` whole texts each.

    Rows with a null ``lang`` or text are left out. Counts are summed in the tasks; one row of
    4,096 counts per language and task reaches the driver.
    """
    sample = bounded_sample(docs.where(F.col("text").isNotNull()), "doc_id", "lang", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, data, bounds in text_chunks(batch.column("text")):
                counts = gram_counts(data, bounds)
                own = langs[first:first + len(counts)]
                for lang in set(own):
                    totals[lang] = totals.get(lang, 0) + counts[own == lang].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_pandas(pd.DataFrame(
            [(lang, b, n) for lang, row in totals.items() for b, n in enumerate(row) if n],
            columns=["lang", "bucket", "n"]).astype({"lang": object, "bucket": "int64", "n": "float64"}),
            schema=pa.schema([("lang", pa.string()), ("bucket", pa.int64()), ("n", pa.float64())]), preserve_index=False)

    rows = (sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n double")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r[0] for r in rows})
    table = np.full((len(languages), BUCKETS), 0.5)
    for lang, bucket, n in rows:
        table[languages.index(lang), bucket] += n
    return LanguageModel(languages, (table / table.sum(1, keepdims=True)).astype(np.float32))


def detect(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row's ``doc_id`` with ``lang_pred``, its share ``score``, and the ``mixture`` of all languages found.

    A null text, or one without a letter, is ``und`` with score 0, as is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("mixture", T.MapType(T.StringType(), T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            letters = batch.column("letters").to_pylist()
            names, scores, mixtures = [], [], []
            for first, data, bounds in text_chunks(batch.column("text"), 1 << 19):
                shares = model.mixtures(gram_counts(data, bounds)) if model.languages else [()] * (len(bounds) - 1)
                for k, row in enumerate(shares, first):
                    known = letters[k] and len(row) > 0
                    best = int(np.argmax(row)) if known else 0
                    names.append(model.languages[best] if known else UNKNOWN)
                    scores.append(min(1.0, float(row[best])) if known else 0.0)
                    mixtures.append([(model.languages[j], float(row[j])) for j in np.flatnonzero(row)] if known else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(mixtures, pa.map_(pa.string(), pa.float64()))], schema.names)

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(run, schema)
