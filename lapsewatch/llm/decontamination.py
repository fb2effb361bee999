"""Benchmark decontamination with a generalised suffix automaton over the words of the test items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.llm.words import ALPHANUMERIC, hash_words, runs_of, text_chunks


class ItemAutomaton:
    """Suffix automaton of many word sequences, with the items behind every window.

    A window is ``size`` consecutive words of an item, or the whole of a shorter one.
    """

    def __init__(self, items: list[tuple[str, list[int]]], size: int):
        self.size, self.next, self.link, self.length = size, [{}], [-1], [0]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.full: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in items:
            state = 0
            for k, w in enumerate(words, 1):
                state = self.next[state][w]
                if k >= size:
                    state = self._cut(state, size)
                    self.full.setdefault(state, set()).add(name)
            if 0 < len(words) < size:
                self.short.setdefault(state, []).append((len(words), name))
        self.least = min([size, *(len(w) for _, w in items if w)])
        self.vocabulary = np.unique(np.array([w for _, ws in items for w in ws], np.uint64))
        pairs = [runs_of(np.array(ws, np.uint64), 2) for _, ws in items]
        self.pairs = np.unique(np.concatenate([*pairs, np.zeros(0, np.uint64)]))

    def _cut(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            to = self.next[last][w]
            return to if self.length[to] == self.length[last] + 1 else self._split(last, w, to)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and w not in self.next[last]:
            self.next[last][w] = new
            last = self.link[last]
        if last >= 0:
            to = self.next[last][w]
            self.link[new] = to if self.length[to] == self.length[last] + 1 else self._split(last, w, to)
        return new

    def _split(self, at: int, w: int, to: int) -> int:
        copy = self._state(dict(self.next[to]), self.length[at] + 1, self.link[to])
        self.link[to] = copy
        while at >= 0 and self.next[at].get(w) == to:
            self.next[at][w] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict, length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of ``words`` that are windows of items, and those items."""
        state, matched, spans, found = 0, 0, [], set()
        for at, w in enumerate(words, 1):
            while state and w not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if w in self.next[state]:
                state, matched = self.next[state][w], matched + 1
            if matched >= self.size:
                state, matched = self._cut(state, self.size), self.size
                if state in self.full:
                    spans.append((at - self.size, at))
                    found |= self.full[state]
            if self.short:
                up = state
                while up > 0:
                    for n, name in self.short.get(up, ()):
                        if n <= matched:
                            spans.append((at - n, at))
                            found.add(name)
                    up = self.link[up]
        return spans, found

    def candidates(self, hashes: np.ndarray) -> list[tuple[int, int]]:
        """Word ranges outside which no window can lie: every word, and every pair, occurs in an item."""
        if not len(self.vocabulary) or not len(hashes):
            return []
        known = np.concatenate([[False], _within(hashes, self.vocabulary), [False]])
        if self.least > 1:
            joined = np.concatenate([[False], _within(runs_of(hashes, 2), self.pairs), [False]])
            begin = known[1:-1] & ~joined[:-1]
            end = known[1:-1] & ~joined[1:]
        else:
            begin, end = known[1:-1] & ~known[:-2], known[1:-1] & ~known[2:]
        first, last = np.flatnonzero(begin), np.flatnonzero(end) + 1
        long = last - first >= self.least
        return list(zip(first[long].tolist(), last[long].tolist()))


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def item_words(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[int]]]]:
    """Word hashes of the test items, in blocks of at most about ``block_words`` words."""
    block, held = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        _, data, bounds = next(text_chunks(pa.array([row[1]], pa.string())))
        words = hash_words(data, bounds, ALPHANUMERIC)[0].tolist()
        if held and held + len(words) > block_words:
            yield block
            block, held = [], 0
        block.append((row[0] or "", words))
        held += len(words)
    yield block


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = 10, block_words: int = 2_000_000) -> DataFrame:
    """Words of every document that lie in a window of a test item.

    Returns per row of ``docs``: ``doc_id``, ``n_words``, ``hits`` (merged word ranges with their
    byte ranges, the end exclusive) and ``items`` (sorted ids of the items found). A null or empty
    text has no words. Items without words match nothing. Items beyond ``block_words`` words go to
    further automata, each applied to all documents, so one broadcast stays bounded.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n_words", T.LongType()),
                           T.StructField("hits", T.ArrayType(T.ArrayType(T.LongType()))),
                           T.StructField("items", T.ArrayType(T.StringType())), T.StructField("text", T.StringType())])
    carried = docs.select("doc_id", "text", F.lit(None).cast("array<array<long>>").alias("hits"),
                          F.lit(None).cast("array<string>").alias("items"))
    for block in item_words(items, block_words):
        shared = spark.sparkContext.broadcast(ItemAutomaton(block, size))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in batches:
                counts, hits, names = [], [], []
                for _, data, bounds in text_chunks(batch.column("text")):
                    words, first, begin = hash_words(data, bounds, ALPHANUMERIC)
                    ranges = [[] for _ in first[1:]]
                    found = [set() for _ in first[1:]]
                    for a, b in automaton.candidates(words):
                        # A range may run over the border of two texts.
                        d = int(np.searchsorted(first, a, "right")) - 1
                        while a < b:
                            stop = min(b, int(first[d + 1]))
                            if stop - a >= automaton.least:
                                spans, own = automaton.scan(words[a:stop].tolist())
                                ranges[d] += [(a + x, a + y) for x, y in spans]
                                found[d] |= own
                            a, d = max(a, stop), d + 1
                    counts += np.diff(first).tolist()
                    for d, spans in enumerate(ranges):
                        merged = []
                        for x, y in sorted(spans):
                            if merged and x <= merged[-1][1]:
                                merged[-1][1] = max(y, merged[-1][1])
                            else:
                                merged.append([x, y])
                        at, low, high = int(first[d]), int(bounds[d]), int(bounds[d + 1])
                        hits.append([[x - at, y - at, int(begin[x]) - low if x > at else 0,
                                      (int(begin[y]) if y < first[d + 1] else high) - low] for x, y in merged])
                        names.append(sorted(found[d]))
                before = batch.column("hits").to_pylist()
                hits = [_union(old, new) if old else new for old, new in zip(before, hits)]
                names = [sorted({*(old or ()), *new}) for old, new in zip(batch.column("items").to_pylist(), names)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()),
                     pa.array(hits, pa.list_(pa.list_(pa.int64()))), pa.array(names, pa.list_(pa.string())),
                     batch.column("text")], ["doc_id", "n_words", "hits", "items", "text"])

        carried = carried.select("doc_id", "text", "hits", "items").mapInArrow(run, schema)
    return carried


def _union(old: list, new: list) -> list:
    merged = []
    for span in sorted([*old, *new]):
        if merged and span[0] <= merged[-1][1]:
            if span[1] > merged[-1][1]:
                merged[-1][1], merged[-1][3] = span[1], span[3]
        else:
            merged.append(list(span))
    return merged


def remove_benchmark_text(docs: DataFrame, items: DataFrame, size: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` without the passages they share with test items.

    A document of which more than ``max_share`` of the words are hit goes altogether. Texts without
    a hit stay as they are, null and empty ones included. ``doc_id`` and ``text`` must be there;
    other columns are kept, and ``n_chars`` follows the new text.
    """
    cut = F.udf(_without, "string")
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select(F.struct("doc_id", *rest).alias("doc_id"), "text")
    found = benchmark_hits(packed, items, size)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h[1] - h[0])
    # Only texts with something to cut go through this function.
    text = F.coalesce(cut(F.when(F.size("hits") > 0, F.col("text")), "hits"), "text")
    out = found.where(hit <= max_share * F.col("n_words")).withColumn("text", text)
    columns = [F.col("text") if c == "text" else F.length("text").cast(docs.schema[c].dataType).alias(c)
               if c == "n_chars" else F.col(f"doc_id.`{c}`").alias(c) for c in docs.columns]
    return out.select(*columns)


def _without(text: str | None, hits: list) -> str | None:
    if text is None:
        return None
    data, kept, at = text.encode(), [], 0
    for _, _, a, b in hits:
        kept.append(data[at:a])
        at = b
    return b"".join([*kept, data[at:]]).decode()

