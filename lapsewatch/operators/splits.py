"""Seeded holdout splits with exact sizes that do not depend on partitioning.

``randomSplit`` and ``sampleBy`` give approximate sizes that change with the
partitioning. Here each row gets a hash of (seed, key), and the rows of the smallest
hashes in each stratum form the test side. The largest hash still taken is found by
counting rows per range of hashes, then per part of the range it lies in, and so on: no
row is sorted, moved or joined. Membership depends only on the seed and the key.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_H = "_split_hash"
# A hash is found 16 bits at a time.
_STEP = 16


def _hash(key: str, seed: int):
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def _quotas(counts: dict, test_size: float) -> dict:
    """Test rows per stratum: floor(t n_c), plus one for the strata with the largest
    remainders until the total is ceil(t n)."""
    t = Decimal(str(test_size))
    quotas = {c: math.floor(n * t) for c, n in counts.items()}
    left = math.ceil(sum(counts.values()) * t) - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (quotas[c] - counts[c] * t, c is not None, c))
    return quotas | {c: quotas[c] + 1 for c in by_remainder[:left]}


def _last_taken(df: DataFrame, stratum: str, quotas: dict) -> dict:
    """Per stratum the hash of the ``quota``-th row in hash order, and how many rows of that hash belong to it.

    Each of the four passes brings back at most 65,536 counts a stratum.
    """
    found = {c: (None, q) for c, q in quotas.items() if q > 0}
    for shift in range(64 - _STEP, -1, -_STEP):
        # The highest part keeps its sign, so parts sort as the whole hash does.
        part = F.shiftright(_H, shift) if shift == 64 - _STEP else F.shiftright(_H, shift).bitwiseAND((1 << _STEP) - 1)
        inside = F.lit(False)
        for c, (head, _) in found.items():
            own = F.col(stratum).eqNullSafe(F.lit(c))
            inside = inside | (own if head is None else own & (F.shiftright(_H, shift + _STEP) == head))
        counts = {}
        for c, value, n in df.where(inside).groupBy(stratum, part.alias("part")).count().collect():
            counts.setdefault(c, []).append((value, n))
        for c, (head, rank) in found.items():
            for value, n in sorted(counts[c]):
                if rank <= n:
                    break
                rank -= n
            found[c] = (value if head is None else (head << _STEP) | value, rank)
    return found


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2,
                     seed: int = 42, side: str = "side") -> DataFrame:
    """Add ``side`` = 'test' or 'train', keeping each class's share on both sides.

    Sizes are exact for unique keys; rows of one key always stay on one side.
    """
    hashed = df.withColumn(_H, _hash(key, seed))
    slim = hashed.select(label, _H)
    quotas = _quotas({r[0]: r[1] for r in df.groupBy(label).count().collect()}, test_size)
    in_test: Column = F.lit(False)
    for c, (last, rank) in _last_taken(slim, label, quotas).items():
        own = F.col(label).eqNullSafe(F.lit(c))
        tied = hashed.where(own & (F.col(_H) == last)).select(key).distinct().orderBy(key).limit(rank).collect()
        in_test = in_test | (own & ((F.col(_H) < last) | ((F.col(_H) == last) & (F.col(key) <= tied[-1][0]))))
    return hashed.withColumn(side, F.when(in_test, F.lit("test")).otherwise(F.lit("train"))).drop(_H)


def random_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                 side: str = "side") -> DataFrame:
    """Add ``side``; exactly ceil(test_size * n) rows are 'test'."""
    one = df.withColumn("_stratum", F.lit(0))
    return stratified_split(one, key, "_stratum", test_size, seed, side).drop("_stratum")


def split_hash_order(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """The order used for the split, for showing 'the first rows' of a side."""
    return df.withColumn(_H, _hash(key, seed)).orderBy(_H, key).drop(_H)


def split_report(split: DataFrame, label: str, side: str = "side") -> DataFrame:
    """Size and positive rate of each side."""
    return split.groupBy(side).agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg(F.col(label).cast("double")).alias("positive_rate"))
