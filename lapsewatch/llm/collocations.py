"""Collocations: phrases whose words occur together far more often than apart, counted by tries level by level."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.storage import keep
from lapsewatch.llm.words import byte_classes, hash_words, mix, text_chunks

#: Phrases do not reach over these bytes.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORDS = byte_classes(b" \t" + PIECE_ENDS)
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
#: Bytes of text whose phrases are counted together in a task.
_CHUNK = 2 << 20
#: Size of the filter that tells which phrases may be frequent, 8 MB however many there are.
_FILTER_BITS = 1 << 26
_FREE, _ROOT = -1, -2


@dataclass
class Trie:
    """A double-array trie of phrases of equal length.

    A word is a number in ``vocabulary``, spelled in ``digits`` bytes. From state s, byte c leads to
    t = base[s] + c if check[t] = s. The base of a final state is the number of its phrase, counted under ``ids``.
    """

    vocabulary: np.ndarray
    digits: int
    words: int
    base: np.ndarray
    check: np.ndarray
    ids: np.ndarray

    def find(self, terms: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``terms`` where a phrase begins, and its number; ``follows`` marks words that continue a piece."""
        at = np.searchsorted(self.vocabulary, terms)
        at[at == len(self.vocabulary)] = 0
        begins = self.vocabulary[at] == terms
        known = begins.copy()
        for k in range(1, self.words):
            begins[:-k] &= known[k:] & follows[k:]
            begins[-k:] = False
        begins = np.flatnonzero(begins)
        state = np.zeros(len(begins), np.int32)
        for k in range(self.words):
            for d in range(self.digits):
                step = self.base[state] + ((at[begins + k] >> (8 * d)) & 255)
                passed = self.check[step] == state
                begins, state = begins[passed], step[passed]
        return begins, self.base[state]


def _place(check: np.ndarray, node: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A base for every node so that no two edges (``node``, ``letter``) share a slot; ``check`` grows as needed."""
    edges = np.bincount(node)
    base = np.zeros(len(edges), np.int64)
    # A node with many edges gets 256 slots of its own.
    wide = np.flatnonzero(edges >= 8)
    base[wide] = len(check) + 256 * np.arange(len(wide))
    check = np.append(check, np.full(256 * len(wide), _FREE, np.int32))
    of_wide = edges[node] >= 8
    check[base[node[of_wide]] + letter[of_wide]] = 0
    # Those with few try places at random, in a table with at least twice as many free slots as edges.
    rng = np.random.default_rng(len(check))
    left = np.flatnonzero((edges[node] > 1) & (edges[node] < 8))
    room = 2 * len(left) + int((edges == 1).sum()) - np.count_nonzero(check == _FREE)
    check = np.append(check, np.full(max(room, 0) + 512, _FREE, np.int32))
    while len(left):
        base[node[left]] = rng.integers(256, len(check) - 256, len(edges))[node[left]]
        slot = base[node[left]] + letter[left]
        claim = np.full(len(check), -1, np.int32)
        claim[slot] = node[left]
        fails = (check[slot] != _FREE) | (claim[slot] != node[left])
        failed = np.bincount(node[left], fails, len(edges)) > 0
        done = ~failed[node[left]]
        check[slot[done]] = 0
        left = left[~done]
    # A single edge fits any free slot.
    single = np.flatnonzero(edges[node] == 1)
    free = 256 + np.flatnonzero(check[256:-256] == _FREE)
    if len(free) < len(single):
        free = np.append(free, np.arange(len(check) - 256, len(check) + len(single)))
        check = np.append(check, np.full(len(single) + 256, _FREE, np.int32))
    base[node[single]] = free[:len(single)] - letter[single]
    return base, check


def build_trie(phrases: np.ndarray, ids: np.ndarray) -> Trie:
    """Trie of ``phrases`` (one row of word hashes each, all different), which are counted under ``ids``."""
    vocabulary, numbers = np.unique(phrases, return_inverse=True)
    numbers = numbers.reshape(phrases.shape)
    digits = max(1, -(-int(len(vocabulary) - 1).bit_length() // 8))
    letters = np.stack([((numbers[:, k] >> (8 * d)) & 255).astype(np.uint8) for k in range(phrases.shape[1]) for d in range(digits)])
    order = np.lexsort(letters[::-1])
    letters = letters[:, order]
    check = np.full(1024, _FREE, np.int32)
    check[0] = _ROOT
    base = np.zeros(len(check), np.int32)
    node, slots = np.zeros(len(order), np.int64), np.zeros(1, np.int64)
    for letter in letters:
        first = np.append(True, (node[1:] != node[:-1]) | (letter[1:] != letter[:-1]))
        places, check = _place(check, node[first], letter[first])
        base = np.append(base, np.zeros(len(check) - len(base), np.int32))
        base[slots] = places
        below = places[node[first]] + letter[first]
        check[below] = slots[node[first]]
        node, slots = np.cumsum(first) - 1, below
    # Any byte may be tried from the last slots.
    check = np.append(check, np.full(256, _FREE, np.int32))
    base = np.append(base, np.zeros(256, np.int32))
    base[slots] = np.arange(len(slots))
    return Trie(vocabulary, digits, phrases.shape[1], base, check, ids[order])


def _language_seeds(langs: pa.Array) -> np.ndarray:
    known = langs.fill_null("und").dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in known.dictionary.to_pylist()]
    return np.array(seeds, np.uint64)[known.indices.to_numpy(zero_copy_only=False)]


def _terms(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Hash of every word with its language, whether it continues a piece, and where the words lie."""
    seeds = _language_seeds(batch.column("lang"))
    for row, data, bounds in text_chunks(batch.column("text"), _CHUNK):
        words, first, start = hash_words(data, bounds, _WORDS)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        piece = np.cumsum(_ENDS[data], dtype=np.int32)[start]
        follows = np.append(False, (piece[1:] == piece[:-1]) & (text[1:] == text[:-1]))[:len(words)]
        yield mix(words + seeds[row + text]), follows, row + text, data, start


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of each ``lang``, with the hash ``term`` that stands for both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").fill_null("und")
            for terms, _, text, data, start in _terms(batch):
                own, at, n = np.unique(terms, return_index=True, return_counts=True)
                low = np.append(_WORDS[data], np.uint8(0))
                stops = np.flatnonzero(low == 0)
                # A word ends at a separator, or with its text where the next word begins.
                ends = np.minimum(stops[np.searchsorted(stops, start[at])], np.append(start[1:], len(data))[at])
                raw = low.tobytes()
                words = [raw[a:b].replace(b"\xff", b"\0").decode() for a, b in zip(start[at].tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(text[at])), pa.array(own.view(np.int64)),
                                                  pa.array(words, pa.string()), pa.array(n)], ["lang", "term", "word", "n"])

    parts = docs.select("text", "lang").mapInArrow(run, "lang string, term long, word string, n long")
    return parts.groupBy("lang", "term", "word").agg(F.sum("n").alias("n"))


def _bit(phrases: list[np.ndarray]) -> np.ndarray:
    """Place in the filter of phrases given word by word."""
    out = np.zeros(len(phrases[0]), np.uint64)
    for terms in phrases:
        out = mix(out + terms)
    return out % np.uint64(_FILTER_BITS)


def _scan(docs: DataFrame, trie: Trie, frequent: np.ndarray) -> DataFrame:
    """Occurrences ``n`` of each of the trie's phrases (``id``) with the word that follows (``next``).

    Left out are those whose last words cannot be frequent by the filter ``frequent``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, *vars(trie).values()))
    words = trie.words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, *parts = shared.value
        trie = Trie(*parts)
        for batch in batches:
            for terms, follows, *_ in _terms(batch):
                at, phrase = trie.find(terms, follows)
                after = at + words
                goes_on = after < len(terms)
                goes_on[goes_on] = follows[after[goes_on]]
                at, phrase = at[goes_on], phrase[goes_on]
                bit = _bit([terms[at + k] for k in range(1, words + 1)])
                likely = (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                phrase, word = phrase[likely], terms[at[likely] + words]
                _, first, n = np.unique(mix(phrase.astype(np.uint64) + mix(word)), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(trie.ids[phrase[first]]), pa.array(word[first].view(np.int64)), pa.array(n)],
                                                 ["id", "next", "n"])

    return docs.select("text", "lang").mapInArrow(run, "id long, next long, n long").groupBy("id", "next").agg(F.sum("n").alias("n"))


def _shards(level: DataFrame, shards: int, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and word hashes of the phrases of ``level``, one shard at a time."""
    for shard in range(shards):
        own = level.where(F.pmod(F.xxhash64("terms"), F.lit(shards)) == shard).select("id", "terms").toArrow()
        if own.num_rows:
            yield own.column("id").to_numpy(), own.column("terms").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, length)


def count_phrases(docs: DataFrame, min_count: int = 10, max_words: int = 3, trie_phrases: int = 500_000) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``max_words`` words that occur ``min_count`` times, and the number of words of each language.

    Returns (``lang``, ``words``, ``count``) and (``lang``, ``n``). Level by level, tries of the frequent
    phrases pass over the texts and count which words follow these how often: a longer phrase can only be
    frequent if its first words and its last words are. These are the counts of the next level, so the
    longest phrases, the most numerous ones, need no tries and no pass of their own. Each trie has about
    ``trie_phrases`` phrases at most, whatever the size of the corpus; more phrases take more tries.
    """
    words = keep(count_words(docs), "words")
    frequent = words.where(F.col("n") >= min_count)
    level = frequent.select("lang", F.array("term").alias("terms"), F.array("word").alias("words"), F.col("n").alias("count"))
    counted = []
    for length in range(1, max_words):
        level = keep(level.withColumn("id", F.monotonically_increasing_id()), "candidates")
        counted.append(level)
        tries = -(-level.count() // trie_phrases)
        marked = np.zeros(_FILTER_BITS, bool)
        for _, terms in _shards(level, tries, length):
            marked[_bit(list(terms.T))] = True
        frequent_bits = np.packbits(marked, bitorder="little")
        scans = [keep(_scan(docs, build_trie(terms, ids), frequent_bits).where(F.col("n") >= min_count), "scan")
                 for ids, terms in _shards(level, tries, length)]
        if not scans:
            break
        found = scans[0]
        for more in scans[1:]:
            found = found.unionByName(more)
        ahead = found.select("id", F.col("next").alias("term"), "n")
        level = level.drop("count").join(ahead, "id").join(frequent.select("term", "word"), "term").select(
            "lang", F.array_append("terms", F.col("term")).alias("terms"), F.array_append("words", F.col("word")).alias("words"), F.col("n").alias("count"))
    else:
        counted.append(level)
    every = counted[0].select("lang", "words", "count")
    for more in counted[1:]:
        every = every.unionByName(more.select("lang", "words", "count"))
    return keep(every, "counts"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def _own_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """``phrases`` without those that a longer one contains and accounts for ``percent`` of."""
    within = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.size("words") - m + 1), lambda i: F.slice("words", i, m))))
    longer = phrases.where(F.size("words") > 2).select("lang", "count", F.explode(within).alias("words"))
    longer = longer.groupBy("lang", "words").agg(F.max("count").alias("longer"))
    return phrases.join(longer, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("count"))).drop("longer")


def collocations(docs: DataFrame, min_count: int = 10, max_words: int = 3, percent: int = 50, top: int = 2000,
                 trie_phrases: int = 500_000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more often than apart.

    Cutting a phrase in two parts that occur l and r times gives the score a * a / (l * r) in whole
    millionths, where a is the phrase's own ``count``; the lowest-scoring cut counts, the first of equal ones.
    A phrase goes if a longer one with the same words in it occurs ``percent`` as often. A null language is
    ``und``; null and empty texts have no words; repeated rows count each time; other columns are not read.

    Returns ``lang``, ``rank``, ``phrase``, ``words``, ``count``, ``left``, ``right``, ``n`` (words of the language), ``score``.
    """
    counts, sizes = count_phrases(docs, min_count, max_words, trie_phrases)
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.slice("words", F.lit(1), k).alias("head"), F.slice("words", k + 1, F.size("words") - k).alias("tail")))
    phrases = counts.where(F.size("words") > 1)
    cut = _own_phrases(phrases, percent).select("lang", "words", "count", F.explode(cuts).alias("cut")).select("lang", "words", "count", "cut.*")
    heads = counts.select("lang", F.col("words").alias("head"), F.col("count").alias("left"))
    tails = counts.select("lang", F.col("words").alias("tail"), F.col("count").alias("right"))
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("count", "left", "right"))
    parted = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).select(
        "lang", "words", "count", "k", "left", "right", (a * a * F.lit(1_000_000).cast("decimal(7,0)")).alias("over"), (l * r).alias("under"))
    scored = parted.withColumn("score", F.expr("over div under")).groupBy("lang", "words", "count").agg(
        F.min(F.struct("score", "k", "left", "right")).alias("cut"))
    scored = scored.select("lang", F.array_join("words", " ").alias("phrase"), "words", "count", "cut.left", "cut.right", "cut.score")
    order = [F.col("score").desc(), F.col("count").desc(), F.col("phrase")]
    # The best of each part of a language first, so that no task ranks all of its phrases.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "words", "count", "left", "right", "n", "score")
