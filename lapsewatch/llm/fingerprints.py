"""Document fingerprints by consistent weighted sampling of word counts."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 48


def _gamma(bits: Column) -> Column:
    """A Gamma(2, 1) value from 64 random bits: less the logarithm of two numbers between 0 and 1."""
    low, high = bits.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(bits, 32)
    return -F.log((low + F.lit(0.5)) * (high + F.lit(0.5)) * F.lit(2.0**-64))


def _sample(word: Column, weight: Column, k: int) -> Column:
    """Rank of a ``word`` (64-bit hash) of logarithmic ``weight`` in sample ``k``, above 32 bits that name it and its t."""
    bits = lambda salt: F.xxhash64(word.bitwiseXOR(F.lit(3 * k + salt).cast("long")))
    r, c = _gamma(bits(0)), _gamma(bits(1))
    b = (F.shiftrightunsigned(bits(2), 12) + F.lit(0.5)) * F.lit(2.0**-52)
    t = F.floor(weight / r + b)
    # In steps of 2**-24, so that one minimum finds the least a with its word and t.
    a = F.floor((F.log(c) - r * (t - b + F.lit(1.0))) * F.lit(2.0**24))
    return F.shiftleft(a, 32).bitwiseOR(word.bitwiseXOR(t).bitwiseAND(F.lit(0xFFFFFFFF)))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the fingerprint ``samples`` of each row's ``text``; null for a text without words.

    For a word of count n, sample k takes t = floor(ln n / r + b) and a = c exp(-r (t - b + 1)); the word
    with the least a, together with its t, is the sample. Two texts agree in a sample with a chance of the
    sum of lesser over the sum of greater word counts. The Gamma(2, 1) values r and c and the shift b of each
    sample come from the hash of the lower-case word itself, so no two words share them. ``keys`` must tell the rows apart.
    """
    words = texts.select(*keys, F.explode(F.split("text", r"\s+")).alias("word")).where("word != ''")
    counts = words.select(*keys, F.xxhash64(F.lower("word")).alias("word")).groupBy(*keys, "word").agg(F.log(F.count("*")).alias("weight"))
    least = counts.groupBy(*keys).agg(*(F.min(_sample(F.col("word"), F.col("weight"), k)).alias(f"s{k}") for k in range(SAMPLES)))
    return least.select(*keys, F.array(*(F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)) for k in range(SAMPLES))).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples; two texts without words are alike, and unlike any other."""
    same = reduce(lambda x, y: x + y, ((a[k] == b[k]).cast("int") for k in range(SAMPLES))) / SAMPLES
    return F.when(a.isNull() & b.isNull(), 1.0).otherwise(F.coalesce(same, F.lit(0.0)))


def as_text(samples: Column) -> Column:
    """Eight hexadecimal digits per sample; an empty string for a text without words."""
    return F.coalesce(F.concat(*(F.lpad(F.lower(F.hex(samples[k])), 8, "0") for k in range(SAMPLES))), F.lit(""))


def id_ranges(docs: DataFrame, parts: int) -> Column:
    """A number for each row that rises with ``doc_id``: about ``parts`` ranges of ids with equally many rows each.

    The ranges' bounds are quantiles, so ids may lie as far apart as they like.
    """
    side = max(2, math.isqrt(parts))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / side**2 for k in range(1, side**2)], 10 * side**2)).first()[0] or [0]
    lists = [F.split(F.lit(",".join(map(str, some))), ",").cast("array<bigint>") for some in (cuts[side - 1::side], cuts)]
    # First among every side-th bound, then among those between two of them.
    below = lambda bounds: F.size(F.filter(bounds, lambda bound: bound < F.col("doc_id")))
    block = below(lists[0]) * side
    return F.when(F.col("doc_id").isNotNull(), block + below(F.slice(lists[1], block + 1, side - 1)))


def compare_with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare both with it and with the next text.

    The next document has the next smaller ``doc_id``; after the smallest comes the greatest. The edited text
    has its last third replaced by the beginning of the next text. A null text counts as empty; ``doc_id``
    must be an integer that is neither null nor repeated. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Texts move once: they are dealt to ``parts`` ranges of ids (16 for each shuffle partition), and each range gets
    a copy of the first text of the following one. Only the greatest id of each range is broadcast.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    part = id_ranges(docs, parts or 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tops = own.groupBy(part.alias("part")).agg(F.max("doc_id").alias("doc_id"))
    above = F.lead("part").over(Window.orderBy("part"))
    lowest = F.min("part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    guests = tops.select("doc_id", F.coalesce(above, lowest).alias("guest_of"))
    places = F.array(F.struct(part.alias("part"), F.lit(0).alias("guest")), F.struct(F.col("guest_of").alias("part"), F.lit(1).alias("guest")))
    dealt = own.join(F.broadcast(guests), "doc_id", "left").select("doc_id", "text", F.inline(places)).where("part is not null").repartition("part")

    down = Window.partitionBy("part").orderBy("guest", F.desc("doc_id"))
    n = F.length("text")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 3) as int))"),
                      F.coalesce(F.expr("left(following, cast(floor(length(text) / 3) as int))"), F.lit("")))
    pairs = dealt.withColumn("following", F.lead("text").over(down)).select(
        "part", "guest", "doc_id", F.posexplode(F.array("text", edited)).alias("version", "text"))
    keys = ["part", "guest", "doc_id", "version"]
    prints = pairs.select(*keys, n.alias("n_chars"), F.sha2("text", 256).alias("sha256")).join(
        fingerprints(pairs, keys), keys, "left")
    order = Window.partitionBy("part").orderBy("guest", F.desc("doc_id"), "version")
    seen = prints.select("*", F.lead("samples").over(order).alias("edited"), F.lead("samples", 2).over(order).alias("following"),
                         F.lead("sha256").over(order).alias("edited_sha256")).where("guest = 0 and version = 0")
    return seen.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", as_text(F.col("samples")).alias("fingerprint"),
                       as_text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("samples"), F.col("edited")).alias("near_edited"),
                       likeness(F.col("samples"), F.col("following")).alias("near_next"))
