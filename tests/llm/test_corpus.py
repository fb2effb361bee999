"""Corpus operators on small texts invented for these tests, against plain versions."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from lapsewatch.llm import (decontamination, fingerprints, language, licences, line_dedup, near_dedup, packing, quality,
                            sharding, toxicity)

WORDS = [a + b for a in "ba ke li mo nu ra si to".split() for b in "dan fel gor hin jup kas".split()]


def prose(seed: int, n: int) -> list[str]:
    return list(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    rows = [(0, " ".join(base)), (1, " ".join(near)), (2, " ".join(base)), (3, None), (4, ""), (5, "  \n "), (6, "one"),
            (7, "one"), (8, "Ünï çödé \U0001f600 ٣ x"), (9, " ".join(prose(2, 30_000))), (10, "a b c d"), (11, "!!!")]
    rows += [(k, " ".join(prose(k, 40))) for k in range(12, 40)]
    return spark.createDataFrame([(*r, "extra", 7) for r in rows], "doc_id long, text string, score string, part int").repartition(3)


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_packing_holds_every_token_once(docs):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(docs, folder, window_tokens=5000).toPandas()
    encoder = packing.load_encoder(folder)
    for doc_id, text in texts(docs).items():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert [i for ids in own.ids for i in ids] == [*encoder.encode_ordinary(text), 0]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == list(np.cumsum([0, *sequence.length])[:-1]) and sequence.length.sum() <= 1024


def test_benchmark_hits_equal_a_plain_search(spark, docs):
    whole = texts(docs)
    items = {"a": " ".join(whole[9].split()[500:530]), "b": "one", "c": "", "d": " ".join(whole[0].split()[:11]).upper()}
    table = spark.createDataFrame([*items.items(), ("e", None)], "item_id string, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    for block in (2_000_000, 12):
        for r in decontamination.benchmark_hits(docs, table, 10, block).collect():
            own, hit, found = words(whole[r.doc_id]), set(), set()
            for name, text in items.items():
                item = words(text)
                n = min(10, len(item))
                for k in range(len(item) - n + 1 if n else 0):
                    for at in range(len(own) - n + 1):
                        if own[at:at + n] == item[k:k + n]:
                            hit |= set(range(at, at + n))
                            found.add(name)
            assert (r.n_words, sum(h[1] - h[0] for h in r.hits), r["items"]) == (len(own), len(hit), sorted(found))
    clean = decontamination.remove_benchmark_text(docs, table)
    assert clean.columns == docs.columns and 6 not in texts(clean) and len(texts(clean)[9].split()) == 29_970


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for doc_id, text in texts(docs).items():
        own = text.lower().split()
        sets[doc_id] = {tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines_go_but_for_their_first_copy(spark):
    lines = [" ".join(prose(k, 20)) for k in range(9)]
    rows = [(0, "\n".join(lines[:5])), (1, "\n".join([lines[7], *lines[1:5], lines[8]])), (2, "\n".join(lines[1:3])), (3, None), (4, ""),
            (5, "\n".join(lines[:5]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table, 50).collect()}
    assert got == {0: rows[0][1], 1: f"{lines[7]}\n{lines[8]}", 2: rows[2][1], 3: None, 4: ""}
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, docs):
    placed = sharding.shard_documents(docs, 4).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(placed) == 40 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    shard = dict(zip(placed.doc_id, placed["shard"]))
    assert shard[0] == shard[2] and shard[6] == shard[7]
    same = spark.range(50).selectExpr("id doc_id", "if(id < 30, 'same', cast(id as string)) text")
    assert sharding.shard_documents(same, 4).groupBy("shard").count().toPandas()["count"].between(12, 13).all()
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_shards_draw_texts_with_shared_lines_together(spark):
    shared = "case when id < 1200 then concat('a line that six documents share ', repeat('x', 60), id div 6, '\n', id) else concat('alone ', id) end text"
    table = spark.range(2000).selectExpr("id doc_id", shared)

    def cut(rounds: int) -> int:
        placed = sharding.shard_documents(table, 4, rounds=rounds).toPandas()
        assert (placed.groupby("shard").size() == 500).all() and placed.doc_id.nunique() == 2000
        linked = placed[placed.doc_id < 1200]
        most = linked.groupby([linked.doc_id // 6, "shard"]).size().groupby(level=0).max()
        return 1200 - int(most.sum())

    assert cut(6) < cut(0) / 5


def test_shards_split_only_the_text_that_none_can_hold(spark):
    text = "case when id < 4000 then 'same' when id < 5200 then concat('four ', id div 4) else concat('one ', id) end text"
    table = spark.range(12_000).selectExpr("id doc_id", text)
    placed = sharding.shard_documents(table, 8).join(table, "doc_id").toPandas()
    assert (placed.groupby("shard").size() == 1500).all() and placed.doc_id.nunique() == len(placed) == 12_000
    spread = placed.groupby("text")["shard"].nunique()
    assert spread["same"] == 3 and (spread.drop("same") == 1).all()


def test_fingerprints_follow_weighted_likeness(docs):
    whole = texts(docs)
    got = {r.doc_id: r for r in fingerprints.compare_with_next(docs, parts=5).collect()}
    assert set(got) == set(whole) and got[0].fingerprint == got[2].fingerprint != got[9].fingerprint
    assert got[1].near_next > 0.8 and got[9].near_edited > 0.5 and got[5].near_next == 1


def test_id_ranges_hold_equally_many_rows_however_far_ids_lie_apart(spark):
    far = spark.createDataFrame([(-2**63,), (2**63 - 1,), *((i,) for i in range(1000))], "doc_id long")
    rows = far.withColumn("part", fingerprints.id_ranges(far, 25)).orderBy("doc_id").collect()
    parts = [r.part for r in rows]
    assert parts == sorted(parts) and max(parts.count(p) for p in set(parts)) <= 60 and len(set(parts)) == 25


def test_fingerprints_tell_many_words_apart(spark):
    span = lambda low, high: " ".join(f"w{k}" for k in range(low, high))
    long = spark.createDataFrame([(2, span(0, 4000)), (1, span(4000, 8000)), (0, span(6000, 10_000))], "doc_id long, text string")
    near = {r.doc_id: r.near_next for r in fingerprints.compare_with_next(long).collect()}
    assert near[2] == 0 and abs(near[1] - 1 / 3) < 0.2


def test_models_learn_marked_texts_and_bear_odd_ones(spark, docs):
    rows = [(k, " ".join([*prose(k, 30), *(["vile"] * (k % 2)), "end."]) + (" *** $$$" * 9 if k % 3 == 0 else "")) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), k % 2) for k in range(200)], "doc_id long, quality int, toxic int")
    toxic = toxicity.train(table, labels)
    assert all((r.score >= 0.5) == r.doc_id % 2 == len(r.sentences) for r in toxicity.score(table, toxic).collect())
    good = quality.train(table, labels)
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in quality.score(table, good).collect())
    for scored in (toxicity.score(docs, toxic), quality.score(docs, good), quality.score(docs, quality.train(docs, labels.limit(0)))):
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == 40


def test_language_mixtures(spark):
    known = spark.createDataFrame([(k, "the weather of this morning was rather good " * 3, "en") for k in range(20)]
                                  + [(k, "das wetter heute morgen war ziemlich schön und ", "de") for k in range(20, 40)], "doc_id long, text string, lang string")
    model = language.train(known)
    asked = spark.createDataFrame([(0, "this morning the weather " * 9), (1, "heute morgen das wetter " * 9), (2, "42 !"), (3, None),
                                   (4, "this was the weather of this morning " * 9 + "heute morgen war das wetter ziemlich schön " * 9)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.detect(asked, model).collect()}
    assert [got[k].lang_pred for k in range(4)] == ["en", "de", "und", "und"] and set(got[4].mixture) == {"en", "de"}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = spark.createDataFrame([("LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
                                   ("a/b/c/y.py", None), ("a/b/z.py", "x\nLicensed under CC BY-NC 4.0.\ny"), (None, "")], "path string, text string")
    got = {r.path: (r.licence, r.origin) for r in licences.file_licences(files).collect()}
    assert got == {"LICENSE": ("MIT", "own"), "a/x.py": ("MIT", ""), "a/b/COPYING": ("Apache-2.0", "own"),
                   "a/b/c/y.py": ("Apache-2.0", "a/b"), "a/b/z.py": ("CC-BY-NC-4.0", "own"), None: (None, None)}


def test_licence_variants_get_their_own_names(spark):
    gnu = "This {0} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {1} as published by\n# the Free Software Foundation, either version {2} of the License, or\n# (at your option) any later version."
    redistribution = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:\n\n1. Keep this.\n\n"
    stated = {
        "LGPL-3.0": "#!/bin/sh\n#\n# " + gnu.format("program", "Lesser General Public License", 3) + "\n#\n\necho done",
        "LGPL-2.1": gnu.format("library", "Lesser General Public License", "2.1"),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", 3),
        "GPL-3.0": gnu.format("program", "General Public License", 3),
        "GPL-2.0": gnu.format("program", "General Public License", 2),
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\n\nint x;",
        "CC-BY-SA-4.0": "Some words first.\nThis work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
        "CC-BY-4.0": "Licensed under CC BY 4.0.",
        "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
        "ISC": "// SPDX-License-Identifier: ISC\nint main;",
        "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
        "MIT": "x = 1  \n\nReleased under the MIT License.",
        "BSD-3-Clause": redistribution + "3. Neither the name of the owner nor the names of its contributors may be\nused to endorse or promote products derived from this software without\nspecific prior written permission.",
        "BSD-2-Clause": redistribution + "2. Keep that.",
    }
    plain = ["You need a driving license to rent the car.", "The committee gave permission for the walk.", "", None, "the of\n" * 200_000 + "license the of"]
    files = spark.createDataFrame([(name, text, 1.0) for name, text in stated.items()] + [(f"none {k}", text, 1.0) for k, text in enumerate(plain)],
                                  "path string, text string, cosine double")
    got = {r.path: r.licence for r in licences.own_licences(files).collect()}
    assert got == {name: name for name in stated} | {f"none {k}": None for k in range(len(plain))}
    assert licences.file_licences(files.limit(0)).count() == 0
