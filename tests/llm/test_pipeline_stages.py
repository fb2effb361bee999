"""The stages that drop lines and copies, on small tables made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from lapsewatch.llm import line_dedup, near_dedup, packing, quality


def brute_repeats(texts: dict, least: int) -> dict:
    """Texts without lines of later copies of runs that have ``least`` words."""
    lines = {d: [x for x in t.split("\n") if x.strip()] for d, t in texts.items()}
    first, gone = {}, {d: set() for d in texts}
    for d in sorted(lines):
        for i in range(len(lines[d])):
            for j in range(i + 1, len(lines[d]) + 1):
                run = tuple(lines[d][i:j])
                if sum(len(x.split()) for x in run) >= least and first.setdefault(run, (d, i)) != (d, i):
                    gone[d].update(range(i, j))
    out = {}
    for d, t in texts.items():
        kept = [x for k, x in enumerate(lines[d]) if k not in gone[d]]
        if kept or not gone[d]:
            out[d] = kept
    return out


def test_repeated_runs_equal_a_plain_search(spark):
    rng = random.Random(4)
    texts = {d: "\n".join(rng.choice(["a b", "c", "d e f", "", "g h", "\0"]) for _ in range(rng.randrange(12))) for d in range(120)}
    rows = [(d, t, len(t), "x", 1) for d, t in texts.items()] + [(500, None, None, None, None), (501, "", 0, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, cut string, id int").repartition(4)
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, 5).collect()}
    assert out.pop(500).text is None and out.pop(501).text == ""
    assert {d: [x for x in r.text.split("\n") if x.strip()] for d, r in out.items()} == brute_repeats(texts, 5)
    assert all(r.n_chars == len(r.text) and (r.cut, r.id) == ("x", 1) for r in out.values())


def test_stages_take_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_chars long, node long, band string")
    assert line_dedup.drop_repeated_lines(docs).collect() == [] and near_dedup.drop_near_duplicates(docs).collect() == []


@pytest.mark.parametrize("text", ["a<|endoftext|> b", " " * 2_000_000 + "end", "plain\n\n text", "x" + "\n " * 60_000])
def test_packed_ids_are_those_of_the_tokenizer(spark, text):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), folder).orderBy("start").collect()
    want = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert [i for p in pieces for i in p.ids] == [*want, 0]


def test_quality_scores_beside_a_column_named_score(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "own") for i in range(8)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    out = quality.score(docs, quality.train(docs, labels), keep=docs.columns, out="chance").collect()
    assert len(out) == 8 and all(r.score == "own" and 0 <= r.chance <= 1 for r in out)
