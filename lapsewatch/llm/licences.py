"""Licences of files: their own notices, or those of the nearest directory above."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.llm.licence_notices import LICENCES, PART_OF, SIGNS, Licence
from lapsewatch.llm.storage import keep
from lapsewatch.llm.words import ALPHANUMERIC, hash_words, text_chunks

#: Passages compared at once, so that a text of many short lines needs no more memory than others.
BLOCK = 4096


def _words(text: str) -> np.ndarray:
    _, data, bounds = next(text_chunks(pa.array([text])))
    return hash_words(data, bounds, ALPHANUMERIC)[0]


class NoticeIndex:
    """TF-IDF vectors of the notices of ``licences`` over the words that occur in them."""

    def __init__(self, licences: dict[str, Licence]):
        self.names = list(licences)
        notices = [(k, text) for k, own in enumerate(licences.values())
                   for text in (*own.notices, f"SPDX-License-Identifier: {self.names[k]}")]
        self.licence = np.array([k for k, _ in notices])
        bags = [_words(text) for _, text in notices]
        tests = [_words(" ".join(group)) for own in licences.values() for group in (*own.needs, own.bars) if group]
        self.vocabulary = np.unique(np.concatenate([*bags, *tests, _words(" ".join(SIGNS))]))
        self.counts = np.stack([np.bincount(self.places(bag), minlength=len(self.vocabulary)) for bag in bags])
        self.needs = [[self.places(_words(" ".join(group))) for group in own.needs] for own in licences.values()]
        self.bars = [self.places(_words(" ".join(own.bars))) if own.bars else [] for own in licences.values()]
        self.signs = np.isin(self.vocabulary, _words(" ".join(SIGNS)))
        self.weigh(0, {})

    def places(self, words: np.ndarray) -> np.ndarray:
        """Position of each word in the vocabulary; of no meaning for words that are not in it."""
        return np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)

    def weigh(self, texts: int, found: dict[int, int]) -> None:
        """Weigh the words by the number of ``texts`` and of those in which each is ``found``."""
        seen = np.array([found.get(k, 0) for k in range(len(self.vocabulary))])
        self.idf = np.log((1 + texts) / (1 + seen)) + 1
        # Words that no notice has weigh as much as the middle one of those that some have.
        self.other = float(np.median(self.idf))
        vectors = self.counts * self.idf
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def best(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Highest cosine of any line or paragraph of each text (rows) with any notice of each licence (columns)."""
        best = np.zeros((len(bounds) - 1, len(self.names)))
        words, first, start = hash_words(data, bounds, ALPHANUMERIC)
        if not len(words):
            return best
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        steps = np.diff(np.cumsum(data == 10)[start])
        at = self.places(words)
        known = self.vocabulary[at] == words
        for gap in (1, 2):
            # A paragraph ends where a line has no word.
            passage = np.concatenate([[0], np.cumsum((steps >= gap) | (np.diff(text) > 0))])
            signed = np.flatnonzero((np.bincount(passage, known) >= 2) & (np.bincount(passage, known & self.signs[at]) > 0))
            for low in range(0, len(signed), BLOCK):
                some = signed[low:low + BLOCK]
                mine = np.flatnonzero(np.isin(passage, some))
                row, own = np.searchsorted(some, passage[mine]), known[mine]
                counts = np.zeros((len(some), len(self.vocabulary)))
                np.add.at(counts, (row[own], at[mine][own]), 1)
                rest = np.bincount(row[~own], minlength=len(some)) * self.other**2
                vectors = counts * self.idf
                cosine = vectors @ self.vectors.T / np.sqrt((vectors**2).sum(1) + rest)[:, None]
                to = text[np.searchsorted(passage, some)]
                for k in range(len(self.names)):
                    fits = ~counts[:, self.bars[k]].any(1) if len(self.bars[k]) else np.ones(len(some), bool)
                    for group in self.needs[k]:
                        fits &= counts[:, group].any(1)
                    np.maximum.at(best[:, k], to[fits], cosine[fits][:, self.licence == k].max(1, initial=0))
        return best


def _weighed_index(files: DataFrame, licences: dict[str, Licence]) -> NoticeIndex:
    """The notices, their words weighed by the number of ``files`` that have them. One number a word reaches the driver."""
    index = NoticeIndex(licences)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(len(index.vocabulary), np.int64), 0
        for batch in batches:
            texts += len(batch)
            for _, data, bounds in text_chunks(batch.column("text")):
                words, first, _ = hash_words(data, bounds, ALPHANUMERIC)
                at = index.places(words)
                known = index.vocabulary[at] == words
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
                found += np.bincount(np.unique(text[known] * len(found) + at[known]) % len(found), minlength=len(found))
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(found)), pa.int32()), pa.array([texts, *found], pa.int64())], ["word", "files"])

    sums = {r.word: r.files for r in files.select("text").mapInArrow(count, "word int, files long").groupBy("word").agg(F.sum("files").alias("files")).collect()}
    index.weigh(sums.pop(-1, 0), sums)
    return index


def own_licences(files: DataFrame, least: float = 0.7, licences: dict[str, Licence] = LICENCES) -> DataFrame:
    """``path``, the ``licence`` that ``text`` states most clearly, and its ``cosine``; null below ``least``.

    Every line and every paragraph of the text is compared with the notices of each licence, words weighed by
    how few of the ``files`` have them. Of equal cosines the licence listed first counts. A null or empty text
    states none; repeated rows stay, and other columns are ignored.
    """
    schema = T.StructType([files.schema["path"], T.StructField("licence", T.StringType()), T.StructField("cosine", T.DoubleType())])
    index = _weighed_index(files, licences)
    part_of = [(index.names.index(a), index.names.index(b)) for a, b in PART_OF.items() if a in licences and b in licences]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = np.full(len(batch), None, object), np.full(len(batch), np.nan)
            for row, data, bounds in text_chunks(batch.column("text")):
                best = index.best(data, bounds)
                for inner, outer in part_of:
                    best[best[:, outer] >= least, inner] = 0
                for k in np.flatnonzero(best.max(1) >= least):
                    names[row + k], scores[row + k] = index.names[best[k].argmax()], min(best[k].max(), 1.0)
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(names, pa.string()), pa.array(scores, from_pandas=True)], schema.names)

    return files.select("path", "text").mapInArrow(run, schema)


def file_licences(files: DataFrame, licence_file: str = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$", least: float = 0.7) -> DataFrame:
    """Licence of every file of ``files`` (``path``, ``text``): ``path``, ``licence``, ``cosine``, ``origin``.

    ``origin`` is ``own`` if the file states it, else the directory whose licence file holds for it, the
    nearest one above; both are null without any. Where a directory has several licence files, the
    clearest counts. A null path has no directory. Directories, not files, are joined with those above.
    """
    # Written once, so that the texts are compared once for the three uses below.
    found = keep(own_licences(files, least), "licences").withColumn("directory", F.regexp_replace("path", r"/?[^/]*$", ""))
    stated = found.where(F.col("path").rlike(licence_file) & F.col("licence").isNotNull()).groupBy(
        F.col("directory").alias("above")).agg(F.max(F.struct("cosine", "licence")).alias("stated"))
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    nearest = found.where("directory is not null").select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above")).join(
        stated, "above").groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "stated")).alias("near"))
    own = F.col("licence").isNotNull()
    return found.join(nearest, "directory", "left").select(
        "path", F.coalesce("licence", "near.stated.licence").alias("licence"), F.coalesce("cosine", "near.stated.cosine").alias("cosine"),
        F.when(own, "own").otherwise(F.col("near.above")).alias("origin"))
