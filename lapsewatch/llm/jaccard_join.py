"""Exact Jaccard links between word-shingle sets, by the pigeonhole principle over parts of the shingle universe."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.llm.set_links import linked_groups, set_digest, shingle_sets, with_components
from lapsewatch.llm.storage import keep, passing_tables
from lapsewatch.llm.words import mix, text_chunks


def size_bands(n: int, percent: int) -> list[tuple[int, int]]:
    """(band, parts) of the size bands in which a set of ``n`` shingles meets all sets it may be linked with.

    Bands grow by the square of the widest size ratio that a link allows, so two linked sets lie in the same
    band or in adjacent ones; the smaller then also joins the band above. Linked sets of one band differ
    in fewer shingles than it has parts.
    """
    low, band = 1, 0
    while True:
        above = max(low + 1, low * 10_000 // (percent * percent))
        if n < above:
            break
        low, band = above, band + 1
    over = max(above + 1, above * 10_000 // (percent * percent))
    own = [(band, 2 * (above - 1) * (100 - percent) // (100 + percent) + 1)]
    if 100 * n >= percent * above:
        own.append((band + 1, 2 * (over - 1) * (100 - percent) // (100 + percent) + 1))
    return own


def part_keys(shingles: np.ndarray, band: int, parts: int) -> np.ndarray:
    """Keys of a set in one band; two sets that differ in fewer than ``parts`` shingles have one in common.

    The universe of shingles is hashed into ``parts`` parts. If d < parts shingles differ, the parts cannot
    all afford a difference: with allowances that add up to ``parts``, one part differs in less than its own.
    A part costs as much as the sets that hold the same subset there, and an empty subset is the most common
    of all. It is allowed 0 and left out, and in exchange one of the first parts with two shingles or more is
    allowed 2: its subset is also indexed with each one shingle deleted. Of two sets the one that needs fewer
    such parts finds the other, as they are dealt out in the same order. If there are too few of them,
    empty subsets are indexed too.
    """
    spread = mix(shingles + np.uint64(band + 1))
    part = (spread % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, worth = part[order], mix(spread[order])
    sizes = np.bincount(part, minlength=parts)
    held = np.flatnonzero(sizes)
    sums = np.zeros(parts, np.uint64)
    sums[held] = np.add.reduceat(worth, np.cumsum(sizes[held]) - sizes[held])
    label = mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32))
    empty = parts - len(held)
    if not empty:
        return mix(sums + label)
    rich = np.flatnonzero(sizes > 1)
    enough = len(rich) >= empty
    last = rich[empty - 1] if enough else parts
    deleted = (part <= last) & (sizes[part] > 1)
    own = held if enough else np.arange(parts)
    return np.unique(np.concatenate([mix(sums[own] + label[own]), mix(sums[part[deleted]] - worth[deleted] + label[part[deleted]])]))


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the set, and its keys; nothing but 0 without words."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for _, data, bounds in text_chunks(batch.column("text")):
                for own in shingle_sets(data, bounds, size):
                    counts.append(len(own))
                    digests.append(set_digest(own))
                    keys.append(np.concatenate([part_keys(own, *b) for b in size_bands(len(own), percent)]).view(np.int64) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def jaccard_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by sharing ``percent`` (50 to 100) of the union of their word shingles; no link is lost.

    Returns per row: ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` reachable over
    links). A null, empty or wordless text links with nothing. A text of fewer than ``size`` words is one
    shingle. Rows with the same ``doc_id`` are taken as one document's. Other columns are not read.

    Equal sets become one class first. Classes that share a key are compared with its first member,
    then with those of other groups that may be linked, always on the full sets.
    """
    with passing_tables(docs.sparkSession):
        sketches = keep(_signatures(docs, size, percent), "signatures")
        classes = keep(sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")), "classes")
        members = sketches.join(classes, ["digest"]).where("doc_id = node").select("node", F.col("n_shingles").alias("n"), F.explode("keys").alias("band"))
        in_bucket = Window.partitionBy("band").orderBy("node")
        found = members.select("node", "n", "band", F.first(F.struct("node", "n")).over(in_bucket).alias("head"),
                               F.lead("node").over(in_bucket).alias("next"))
        buckets = keep(found.where("node != head.node or next is not null").drop("next"), "buckets")
        groups = linked_groups(docs, buckets, size, percent)
        return keep(with_components(sketches, classes, groups), "jaccard_groups", lasting=True)
