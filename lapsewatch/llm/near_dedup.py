"""Near-duplicate documents by MinHash bands, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.llm.set_links import linked_groups, set_digest, shingle_sets, with_components
from lapsewatch.llm.storage import keep, passing_tables
from lapsewatch.llm.words import mix, text_chunks

BANDS, ROWS = 32, 6
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _SEEDS[::2] | np.uint64(1), _SEEDS[1::2]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band from the minima of ``BANDS * ROWS`` universal hashes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 256):
        least = np.minimum(least, (shingles[None, at:at + 256] * _FACTORS[:, None] + _SHIFTS[:, None]).min(1))
    rows = mix(least).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        key = mix(key * np.uint64(31) + rows[:, r])
    return key


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the set, and band keys; nothing but 0 without words."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands = [], [], []
            for _, data, bounds in text_chunks(batch.column("text")):
                for own in shingle_sets(data, bounds, size):
                    counts.append(len(own))
                    digests.append(set_digest(own))
                    bands.append(band_keys(own).view(np.int64) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 80) -> DataFrame:
    """Groups of documents linked by sharing ``percent`` of the union of their word shingles.

    Returns per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (whether that is its own). A null, empty or wordless text links with nothing.

    Equal sets become one class first. Classes that agree in a band are compared with its first member,
    then with those of other groups that may be linked. Two sets just alike enough share no band with a
    chance of 1 in 17,000.
    """
    with passing_tables(docs.sparkSession):
        sketches = keep(_sketches(docs, size), "sketches")
        classes = sketches.where("n_shingles > 0").groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
        members = classes.select("node", "n", F.explode("bands").alias("band"))
        heads = members.groupBy("band").agg(F.min(F.struct("node", "n")).alias("head"), F.max("node").alias("tail")).where(
            "head.node != tail").select("band", "head")
        members = keep(members.join(heads, "band"), "bands")
        groups = linked_groups(docs, members, size, percent)
        found = with_components(sketches, classes, groups).withColumn("kept", F.col("doc_id") == F.col("component_id"))
        return keep(found, "near_duplicates", lasting=True)


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of the smallest ``doc_id``.

    Rows without words stay. Rows with the same ``doc_id`` stay or go together.
    """
    # Written first, so that Spark knows its size and can leave the texts where they are.
    gone = keep(near_duplicates(docs, size, percent).where("not kept").select("doc_id"), "gone")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
