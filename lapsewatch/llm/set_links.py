"""Links between documents that share a bucket, confirmed on their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.llm.components import connected_components
from lapsewatch.llm.storage import keep
from lapsewatch.llm.words import SPACED, hash_words, mix, runs_of, text_chunks

#: Members of a bucket up to which comparing them all moves less than listing their differences.
_FEW = 8


def set_digest(shingles: np.ndarray) -> bytes | None:
    """128 bits that tell shingle sets apart; None for an empty one."""
    if not len(shingles):
        return None
    return np.array([mix(shingles).sum(), np.bitwise_xor.reduce(mix(shingles + np.uint64(9)))]).tobytes()


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of ``size`` consecutive words per text; of all its words if it has fewer."""
    words, first, _ = hash_words(data, bounds, SPACED)
    runs, out = runs_of(words, size), []
    for a, b in zip(first[:-1], first[1:]):
        out.append(np.unique(runs[a:b - size + 1]) if b - a >= size else runs_of(words[a:b], max(b - a, 1)))
    return out


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("shingles", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for _, data, bounds in text_chunks(batch.column("text")) for s in shingle_sets(data, bounds, size)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are alike enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = pairs.join(left, "a").join(right, "b").select("a", "b", F.size(F.array_intersect("x", "y")).alias("i"),
                                                          (F.size("x") + F.size("y")).alias("n"))
    return common.where(100 * F.col("i") >= percent * (F.col("n") - F.col("i"))).select("a", "b")


def _between_groups(members: DataFrame, groups: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one band but different groups; every link between such classes is among them.

    A few members are paired as they are. In larger bands, copies of one text share most shingles, so they
    are told apart by their differences from the band's most linked class, its centre. Two classes of which
    one is not linked with the centre can only be linked if their differences overlap by a number that
    follows from the sizes, and so share one of the first few in any fixed order. The rarest around the
    centre come first. Edited copies then meet only those with the same edits, and not a whole group.
    """
    of_band = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    ties = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("ties"))
    # The two members of a smaller band have met.
    centres = of_band.join(ties, "node", "left").groupBy("band").agg(
        F.min(F.struct((-F.coalesce("ties", F.lit(0))).alias("ties"), F.col("node").alias("centre"), F.col("group").alias("centre_group"))).alias("c"),
        F.min("group").alias("g"), F.max("group").alias("h"), F.count("*").alias("size")).where("g != h and size > 2").select("band", "c.centre", "c.centre_group", "size")
    centres = keep(centres, "centres")
    # All have met the head.
    few = of_band.where("node != head").join(centres.where(F.col("size") <= _FEW).select("band"), "band").groupBy("band").agg(
        F.collect_list(F.struct("node", "group", "n")).alias("met"))
    few = few.select("met", F.explode("met").alias("x")).select("x", F.explode("met").alias("y")).where(
        f"x.node > y.node and x.group != y.group and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)").select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    around = of_band.join(centres.where(F.col("size") > _FEW), "band").where("node != centre").select("centre", "centre_group", "node", "group", "n").distinct()
    gap, ratio, near = (100 - percent) / (100 + percent), (100 - percent) / percent, 1e-9
    apart = (around.join(sets.select(F.col("doc_id").alias("node"), F.col("shingles").alias("x")), "node")
             .join(sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("y")), "centre")
             .select("centre", "centre_group", "node", "group", "n", F.size("y").alias("m"),
                     F.array_except("x", "y").alias("more"), F.array_except("y", "x").alias("less")))
    apart = keep(apart.select(
        "centre", "centre_group", "node", "group", "n", "m", F.concat("more", "less").alias("items"), (F.size("more") + F.size("less")).alias("d"),
        (100 * (F.col("n") - F.size("more")) < percent * (F.col("m") + F.size("more"))).alias("stray")), "differences")

    # Differences that no other class around the centre has come first, and cannot be shared: a number stands for them.
    items = apart.select("centre", "node", F.explode("items").alias("item"))
    uses = F.count("*").over(Window.partitionBy("centre", "item"))
    rarest = items.withColumn("uses", uses).where("uses > 1").groupBy("centre", "node").agg(
        F.sort_array(F.collect_list(F.struct("uses", "item"))).getField("item").alias("items"))
    apart = keep(apart.drop("items").join(rarest, ["centre", "node"], "left").withColumn("alone", F.col("d") - F.coalesce(F.size("items"), F.lit(0))), "rarest")

    def first_items(df: DataFrame, most) -> DataFrame:
        common = F.slice("items", 1, F.greatest(most.cast("int") - F.col("alone"), F.lit(0)))
        return df.select("centre", "node", "group", "n", "d", "alone", F.posexplode(common).alias("pos", "item")).withColumn(
            "pos", F.col("pos") + F.col("alone"))

    any_other = F.floor(ratio * F.col("n") + near) + 1
    stray_other = F.floor((F.col("d") + gap * (F.col("n") - F.col("m"))) / 2 + near) + 1
    strays = first_items(apart.where("stray"), any_other).select("centre", "item", *(F.col(c).alias(f"stray_{c}") for c in ("node", "group", "n", "d", "pos")))
    overlap = (F.col("d") + F.col("stray_d") - gap * (F.col("n") + F.col("stray_n"))) / 2 - near
    met = first_items(apart, F.least(any_other, stray_other)).join(strays, ["centre", "item"]).where(
        (F.col("group") != F.col("stray_group")) & (F.col("pos") + overlap <= F.col("d")) & (F.col("stray_pos") + overlap <= F.col("stray_d")))
    pairs = met.select("node", F.col("stray_node").alias("other")).unionByName(
        apart.where("not stray and group != centre_group").select("node", F.col("centre").alias("other")))
    return pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).unionByName(few).distinct()


def linked_groups(docs: DataFrame, buckets: DataFrame, size: int, percent: int) -> DataFrame:
    """Connected components (``node``, ``component``) of documents alike enough that share a bucket.

    ``buckets`` has a row per bucket (``band``) and member: ``node`` (its ``doc_id``), ``n`` (its number of
    shingles) and ``head`` (``node`` and ``n`` of one member, the same for the whole bucket). All members
    are compared with the head first, then with those of other groups that they may be linked with.
    """
    # A list of ids alone, written first, is small enough to leave the texts where they are.
    involved = keep(buckets.select(F.col("node").alias("doc_id")).distinct(), "involved")
    sets = keep(_full_sets(docs.select("doc_id", "text").join(involved, "doc_id", "left_semi"), size), "sets")
    # Sets are large, so they are only moved to find repeated ids where there are some.
    if not sets.groupBy("doc_id").count().where("count > 1").isEmpty():
        sets = keep(sets.dropDuplicates(["doc_id"]), "sets")
    pairs = buckets.where("node != head.node").where(f"100 * least(n, head.n) >= {percent} * greatest(n, head.n)").select(
        F.col("node").alias("a"), F.col("head.node").alias("b")).distinct()
    links = keep(_linked(pairs, sets, percent), "links")
    groups = connected_components(links)
    late = keep(_linked(_between_groups(buckets.withColumn("head", F.col("head.node")), groups, links, sets, percent), sets, percent), "late")
    return connected_components(links.unionByName(late)) if not late.isEmpty() else groups


def with_components(sketches: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document, from the groups of classes of equal sets."""
    by_digest = classes.select("digest", "node").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "digest").join(by_digest, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
