"""Global order without a single-task window.

An unpartitioned ``Window`` moves every row into one task. Here Spark's range partitioning
puts the rows in order over many partitions, which are kept once by a checkpoint. Rows are
numbered and totalled inside each partition, and the totals of all earlier partitions, one
row per partition, are added. The same steps serve every size of input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.session import checkpoint_root

PART = "_part"


@dataclass(frozen=True)
class SortKey:
    """One ordering column. Keys must not be null; map nulls to a sentinel first."""

    col: Column
    ascending: bool = True


def asc(c: Column | str) -> SortKey:
    return SortKey(F.col(c) if isinstance(c, str) else c, True)


def desc(c: Column | str) -> SortKey:
    return SortKey(F.col(c) if isinstance(c, str) else c, False)


def running_totals(df: DataFrame, order: list[SortKey], sums: dict[str, Column] | None = None,
                   row_number: str | None = "row_number", partitions: int | None = None) -> DataFrame:
    """Add inclusive running totals over a total order.

    ``order`` must be a total order (end it with a unique key) for ranks to be
    deterministic; a unique key also lets a value that many rows share spread over several
    partitions. ``sums`` maps output names to numeric columns; each output is the sum of that
    column over all rows up to and including the current one. ``row_number`` (1-based) is
    added unless it is None. ``partitions`` defaults to the shuffle partitions.
    """
    sums = dict(sums or {})
    names = [f"_key{i}" for i in range(len(order))]
    values = {f"_v_{k}": v for k, v in sums.items()}
    keyed = df.withColumns({n: k.col for n, k in zip(names, order)} | values)
    ordered = [F.col(n).asc() if k.ascending else F.col(n).desc() for n, k in zip(names, order)]
    ranged = keyed.repartitionByRange(*([partitions] if partitions else []), *ordered)
    checkpoint_root(df.sparkSession)
    # The boundaries come from a sample, so the partition of each row is fixed here once.
    ranged = ranged.withColumn(PART, F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(PART).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({f"_l_{k}": F.sum(f"_v_{k}").over(within) for k in sums} | {"_l_rows": F.count("*").over(within)})
    # One row per partition.
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(PART).agg(F.count("*").alias("_t_rows"), *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    offsets = totals.select(PART, *[F.sum(f"_t_{k}").over(earlier).alias(f"_o_{k}") for k in [*sums, "rows"]])
    joined = local.join(F.broadcast(offsets), PART)
    out = {k: F.coalesce(F.col(f"_o_{k}"), F.lit(0)) + F.col(f"_l_{k}") for k in sums}
    if row_number:
        out[row_number] = F.coalesce("_o_rows", F.lit(0)) + F.col("_l_rows")
    scratch = [PART, *names, *values, *[f"_{side}_{k}" for side in "lo" for k in [*sums, "rows"]]]
    return joined.withColumns(out).drop(*scratch)


def global_rank(df: DataFrame, order: list[SortKey], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in a total order (a distributed ``row_number``)."""
    return running_totals(df, order, None, row_number=name, partitions=partitions)
