"""Removal of repeated runs of lines through a suffix array over line ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.llm.storage import keep, passing_tables
from lapsewatch.llm.words import SPACED, hash_words, text_chunks

_LINE = np.arange(256, dtype=np.uint8)
_LINE[0], _LINE[10] = 255, 0


def least_runs(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """(first line, lines) of the shortest runs with ``least`` words that begin or end at each line."""
    total = np.append(0, np.cumsum(words))
    n, at = len(words), np.arange(len(words))
    stop = np.searchsorted(total, total[:-1] + least)
    start = np.searchsorted(total, total[1:] - least, "right") - 1
    ahead, back = stop <= n, start >= 0
    return list(dict.fromkeys([*zip(at[ahead].tolist(), (stop - at)[ahead].tolist()),
                               *zip(start[back].tolist(), (at + 1 - start)[back].tolist())]))


def line_sequence(docs: DataFrame, min_words: int) -> DataFrame:
    """A row per line that has words: ``doc_id``, ``pos`` among them, ``line`` id, ``runs`` (lengths to look up)."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("pos", T.LongType()),
                           T.StructField("line", T.LongType()), T.StructField("runs", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                lines, first, start = hash_words(data, bounds, _LINE)
                begin = hash_words(data, bounds, SPACED)[2]
                count = np.diff(np.searchsorted(begin, np.append(start, len(data))))
                pos, text, ids, runs = [], [], [], []
                for d in range(len(bounds) - 1):
                    own = np.flatnonzero(count[first[d]:first[d + 1]]) + first[d]
                    lengths = [[] for _ in own]
                    for at, n in least_runs(count[own], min_words):
                        lengths[at].append(n)
                    pos += range(len(own))
                    text += [row + d] * len(own)
                    ids.append(lines[own])
                    runs += lengths
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text, pa.int64())), pa.array(pos, pa.int64()),
                     pa.array(np.concatenate([*ids, np.zeros(0, np.uint64)]).view(np.int64)),
                     pa.array(runs, pa.list_(pa.int64()))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _ranked(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the sort order ``rank`` of its keys, without rows whose keys occur once."""
    order = df.groupBy(*keys).count().where("count > 1").select(*keys)
    order = keep(order.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("next_rank", F.monotonically_increasing_id()), "ranks")
    return df.join(order, keys)


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines with ``min_words`` words or more that occur before: ``doc_id``, ``pos``, ``length``.

    Prefix doubling ranks the suffixes of all line sequences by their first 1, 2, 4, ... lines; a suffix
    leaves as soon as its prefix is unique. Suffixes that share a run of n lines form one interval of the
    suffix array, named by the ranks of the run's first and last 2**k lines. Its first member by ``doc_id``
    and position is the original. The runs returned cover every maximal repeated run, and nothing else.
    """
    lines = keep(line_sequence(docs, min_words), "lines")
    at = _ranked(lines, ["line"]).select("doc_id", "pos", "runs", F.col("next_rank").alias("rank")).distinct()
    at, step, found = keep(at, "suffixes"), 1, []
    longest = at.agg(F.max(F.array_max("runs"))).first()[0] or 0
    while step <= longest:
        asked = at.select("doc_id", "pos", "rank", F.explode("runs").alias("length")).where(
            (F.col("length") >= step) & (F.col("length") < 2 * step))
        tail = at.select("doc_id", (F.col("pos")).alias("tail"), F.col("rank").alias("last"))
        runs = asked.withColumn("tail", F.col("pos") + F.col("length") - step).join(tail, ["doc_id", "tail"])
        runs = keep(runs.select("doc_id", "pos", "length", "rank", "last"), "runs")
        interval = ["length", "rank", "last"]
        # Written first, so that Spark can broadcast it, or else split the rows of a very common run.
        first = keep(runs.groupBy(*interval).agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1"), "firsts")
        found.append(runs.join(first, interval).where(F.struct("doc_id", "pos") > F.col("first")).select("doc_id", "pos", "length"))
        if 2 * step <= longest:
            after = at.select("doc_id", (F.col("pos") - step).alias("pos"), F.col("rank").alias("following"))
            both = at.join(after, ["doc_id", "pos"])
            at = keep(_ranked(both, ["rank", "following"]).select("doc_id", "pos", "runs", F.col("next_rank").alias("rank")), "suffixes")
        step *= 2
    if not found:
        return at.select("doc_id", "pos", F.lit(0).cast("long").alias("length")).limit(0)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _without(text: str | None, runs: list | None) -> str | None:
    if text is None:
        return None
    gone = {k for pos, length in runs for k in range(pos, pos + length)}
    kept, pos = [], -1
    for line in text.split("\n"):
        worded = bool(line.strip(" \t\x0b\x0c\r"))
        pos += worded
        if not worded or pos not in gone:
            kept.append(line)
    return "\n".join(kept)


def _merged(runs):
    """Overlapping and adjacent runs (``pos``, ``length``) of a sorted array as one."""
    def add(done, run):
        last = F.element_at(done, -1)
        end = last["pos"] + last["length"]
        longer = F.struct(last["pos"].alias("pos"), (F.greatest(end, run["pos"] + run["length"]) - last["pos"]).alias("length"))
        return F.when((F.size(done) > 0) & (run["pos"] <= end), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(run)))

    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))), F.slice(runs, 1, 1), add)


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without later copies of runs of lines that have ``min_words`` words or more.

    Other texts stay as they are, null and empty ones included. A document that loses all its words
    goes. Rows with the same ``doc_id`` count as one document. ``n_chars`` follows the new text.
    """
    with passing_tables(docs.sparkSession):
        runs = repeated_runs(docs, min_words).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("pos", "length"))).alias("cut"))
        runs = keep(runs.select(F.col("doc_id").alias("id"), _merged(F.col("cut")).alias("cut")), "repeated_runs", lasting=True)
        ids = keep(runs.select("id"), "changed", lasting=True)
    # Only texts with something to cut are moved and go to Python.
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"), F.col("doc_id").alias("id"))
    cut = own.join(ids, "id", "left_semi").join(runs, "id").withColumn("new", F.udf(_without, "string")("own.text", "cut")).where(
        F.col("new").isNull() | F.col("new").rlike(r"\S"))
    changed = cut.select(*(F.col("new").alias(c) if c == "text" else F.length("new").cast(docs.schema[c].dataType).alias(c)
                           if c == "n_chars" else F.col(f"own.`{c}`").alias(c) for c in docs.columns))
    rest = own.join(ids, "id", "left_anti").select(*(
        F.length("own.text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"own.`{c}`").alias(c) for c in docs.columns))
    return rest.unionByName(changed)
