"""Collocations, Jaccard groups and whitening against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm import collocations, jaccard_join, jobs, near_dedup, set_links, whitening

LETTERS = "abcdefghijklmnop"


def made_up_texts(seed: int, n: int) -> list:
    """Random words, near copies, repeats and odd texts, made up for these tests."""
    rng = random.Random(seed)
    words = [a + b for a in LETTERS for b in "xyz"]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            own = (rng.choice(texts) or "").split(" ")
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                at = rng.randrange(len(own) + 1)
                own[at:at + rng.choice([0, 1])] = [rng.choice(words)] * rng.choice([0, 1])
            texts.append(" ".join(own))
        else:
            texts.append(" ".join(rng.choice(words) for _ in range(rng.choice([1, 3, 4, 5, 9, 30, 80, 200]))))
    return texts + [None, "", "  \n ", "One", "a\0b c d e", "a\0b c d e", "É  é\tÉ é\x0bÉ"]


def brute_groups(texts: list, size: int, percent: int) -> dict:
    sets = []
    for text in texts:
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in range(len(texts))}


@pytest.mark.parametrize("percent", [60, 85, 100])
def test_groups_equal_all_pairs(spark, percent):
    texts = made_up_texts(percent, 300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs, 4, percent).collect()}
    assert got == brute_groups(texts, 4, percent)


def test_members_of_small_buckets_are_compared_without_lists_of_differences(spark, monkeypatch):
    sizes, keep = [], set_links.keep

    def noting(df, name, **kw):
        kept = keep(df, name, **kw)
        if name == "differences":
            sizes.append(kept.count())
        return kept

    monkeypatch.setattr(set_links, "keep", noting)
    texts = ["a b c d e", "a b c x y", "a b p x y", "q b p x y", "a b c d z", "a b c w v", "u b c d e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs, 1, 65).collect()}
    assert got == brute_groups(texts, 1, 65) and sizes == [0]


def test_nul_belongs_to_words_in_near_duplicates(spark):
    docs = spark.createDataFrame([(1, "a\0b c d e")], "doc_id long, text string")
    assert near_dedup.near_duplicates(docs, 4).first().n_shingles == 1


def test_linked_sets_always_share_a_key():
    rng = np.random.default_rng(1)
    for _ in range(20_000):
        percent = int(rng.choice([50, 80, 85, 95]))
        n = int(rng.choice([1, 2, 5, 7, 9, 14, 20, 40, 90]))
        a = rng.integers(0, 2 ** 63, n, dtype=np.uint64)
        b = np.append(a[rng.random(n) < percent / 100 + 0.1], rng.integers(0, 2 ** 63, int(rng.integers(0, n // 5 + 2)), dtype=np.uint64))
        common = len(np.intersect1d(a, b))
        if not len(b) or 100 * common < percent * (n + len(b) - common):
            continue
        keys = [np.concatenate([jaccard_join.part_keys(np.sort(s), *band) for band in jaccard_join.size_bands(len(s), percent)]) for s in (a, b)]
        assert len(np.intersect1d(*keys)), (percent, n, len(b), common)


def brute_collocations(rows: list, min_count: int, percent: int, top: int) -> list:
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and p in [q[i:i + len(p)] for i in range(len(q))] for q, b in frequent.items()):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, t.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, t, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases", [10, 1_000_000])
def test_collocations_equal_a_plain_count(spark, trie_phrases):
    rng = random.Random(7)
    words = ["New", "york", "city", "É", "ÿ", "a\0b", "no", "über", *LETTERS]
    rows = []
    for _ in range(400):
        text = "".join(rng.choice(words[:rng.choice([3, 8, 20])]) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "de", None, "und", ""]), text))
    rows += [("en", None), ("en", ""), ("xx", " . "), ("yy", "once only"), ("en", "new york " * 5000)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = collocations.collocations(docs, 6, 3, 50, 15, trie_phrases)
    got = sorted(tuple(r) for r in got.select("lang", "rank", "phrase", "count", "left", "right", "n", "score").collect())
    assert got == brute_collocations(rows, 6, 50, 15)


def test_longest_phrases_take_no_pass_over_the_texts(spark, monkeypatch):
    lengths, build = [], collocations.build_trie
    monkeypatch.setattr(collocations, "build_trie", lambda phrases, ids: lengths.append(phrases.shape[1]) or build(phrases, ids))
    docs = spark.createDataFrame([("en", "new york city " * 3)], "lang string, text string")
    counts, _ = collocations.count_phrases(docs, 2, 3)
    assert {" ".join(r.words): r["count"] for r in counts.collect()} == {
        "new": 3, "york": 3, "city": 3, "new york": 3, "york city": 3, "city new": 2, "new york city": 3, "york city new": 2, "city new york": 2}
    assert lengths == [1, 2]


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(3)
    phrases = np.unique(rng.zipf(1.3, (60_000, 2)).clip(0, 70_000).astype(np.uint64), axis=0)
    kept = rng.random(len(phrases)) < 0.5
    trie = collocations.build_trie(phrases[kept], np.flatnonzero(kept))
    at, found = trie.find(phrases.ravel(), np.ones(phrases.size, bool))
    even = at % 2 == 0
    assert (np.flatnonzero(kept) * 2 == at[even]).all() and (trie.ids[found[even]] == at[even] // 2).all()


def test_whitening_equals_plain_arithmetic(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 8 + 3).astype(np.float32)
    odd = [None, [1.0, None, 2.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, []]
    rows = [(i, v.tolist(), "other") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(3)
    model = whitening.fit(table)
    got = {r.vec_id: r for r in whitening.transform(table, model, components=4).collect()}
    x = np.floor(vectors.astype(np.float64) * 1024).astype(int) + 100_000
    assert set(got) == set(range(300)) and model.n == 300 and model.sums == x.sum(0).tolist()
    assert all(int(got[i].deviation) == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(0))) for i in range(300))
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1], rtol=1e-9)
    white = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)


def test_whitening_of_constant_huge_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.fit(spark.createDataFrame([(1, None)], schema)) is None
    same = spark.createDataFrame([(i, [0.5, 0.5]) for i in range(4)], schema)
    assert whitening.transform(same, whitening.fit(same)).first().whitened == [None, None]
    huge = spark.createDataFrame([(1, [1e12, 1.0]), (2, [-1e12, 1.0]), (3, [0.0, 2.0])], schema)
    model = whitening.fit(huge)
    x = [int(1024e12), -int(1024e12), 0]
    assert int(whitening.transform(huge, model).orderBy("vec_id").first().deviation) == (3 * x[0]) ** 2 + 1024 ** 2
    with pytest.raises(ValueError):
        whitening.fit(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))


def test_jobs_of_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    for job in (jobs.phrase_collocations, jobs.jaccard_linked_groups, jobs.whitened_embeddings):
        assert job(spark, str(tmp_path)).count() == 0
