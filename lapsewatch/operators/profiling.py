"""Data profiling returned as tables: shape, types, describes, repeats and nulls.

Per-column statistics are computed by unpivoting a table into
``(column_name, value)`` rows and aggregating by column, so one pass covers every
column and each aggregate is partial (map-side) before its shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.operators.ordering import asc, desc, global_rank
from lapsewatch.operators.quantiles import grouped_exact_quantiles

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
                 T.DecimalType)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unpivot(df: DataFrame, cols: list[str], value_type: str, table_name: str | None) -> DataFrame:
    """Long form ``(table_name?, column_name, value)`` with every value cast to ``value_type``."""
    ids = [F.lit(table_name).alias("table_name")] if table_name is not None else []
    stacked = df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
        for c in cols])).alias("_cell"))
    return stacked.select(*(["table_name"] if table_name is not None else []),
                          "_cell.column_name", "_cell.value")


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: 1-based position, Spark type, non-null count and row count."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
        cells = F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_nn{i}").alias("non_null"))
            for i, f in enumerate(fields)]))
        frames.append(counts.select(F.lit(name).alias("table_name"), cells.alias("_c"), "_rows")
                      .select("table_name", "_c.position", "_c.column_name", "_c.data_type",
                              "_c.non_null", F.col("_rows").alias("row_count")))
    return _union(frames)


def describe_numeric(df: DataFrame, cols: list[str] | None = None, table_name: str | None = None,
                     value_type: str = "double") -> DataFrame:
    """Count, mean, sample std (null below 2 values), min, exact quartiles and max per column."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    long = unpivot(df, cols, value_type, table_name)
    return describe_long(long, ["table_name"] if table_name is not None else [])


def describe_long(long: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Numeric describe of a long ``(keys..., column_name, value)`` frame, per column."""
    keys = [*extra_keys, "column_name"]
    v = F.col("value")
    basic = long.groupBy(*keys).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    quart = grouped_exact_quantiles(long, keys, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return (basic.join(quart, keys)
            .select(*keys, "count", "mean", "std", F.col("min").cast("double").alias("min"),
                    "q25", "q50", "q75", F.col("max").cast("double").alias("max")))


def describe_numeric_tables(tables: dict[str, DataFrame]) -> DataFrame:
    longs = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
        if cols:
            longs.append(unpivot(df, cols, "double", name))
    return describe_long(_union(longs), ["table_name"])


def describe_text_long(long: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Text describe of a long ``(keys..., column_name, value)`` frame, per column.

    Values are grouped by a 128-bit digest, so the counting shuffle moves 16 bytes per
    distinct value, not the text (free-text columns hold kilobytes per row). The most
    frequent text is then found without moving texts either: when every value occurs
    once it is the smallest value of the column (a partial ``min``); otherwise it is the
    smallest among the few values tied at the top count, fetched with a semi-join on
    their digests.
    """
    keys = [*extra_keys, "column_name"]
    hashed = (long.where(F.col("value").isNotNull())
              .withColumn("_h", F.unhex(F.md5(F.col("value").cast("binary")))))
    per_hash = hashed.groupBy(*keys, "_h").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_hash.groupBy(*keys).agg(
        F.sum("_n").alias("count"), F.count(F.lit(1)).alias("distinct"), F.max("_n").alias("freq"))
    smallest = hashed.groupBy(*keys).agg(F.min("value").alias("_smallest"))
    winners = (per_hash.join(stats.where(F.col("freq") > 1), keys)
               .where(F.col("_n") == F.col("freq")).select(*keys, "_h"))
    tied_top = (hashed.join(winners, [*keys, "_h"], "left_semi")
                .groupBy(*keys).agg(F.min("value").alias("_tied_top")))
    all_cols = long.select(*keys).distinct()
    out = (all_cols.join(stats, keys, "left").join(smallest, keys, "left").join(tied_top, keys, "left"))
    top = F.when(F.col("freq") == 1, F.col("_smallest")).otherwise(F.col("_tied_top"))
    return out.select(*keys, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
                      top.alias("top"), F.col("freq").cast("bigint").alias("freq"))


def describe_categorical(df: DataFrame, cols: list[str] | None = None,
                         table_name: str | None = None) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties: smallest in byte order), its count."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    long = unpivot(df, cols, "string", table_name)
    return describe_text_long(long, ["table_name"] if table_name is not None else [])


def describe_categorical_tables(tables: dict[str, DataFrame]) -> DataFrame:
    longs = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if cols:
            longs.append(unpivot(df, cols, "string", name))
    return describe_text_long(_union(longs), ["table_name"])


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows (null equals null) and rows repeating an earlier row."""
    distinct = df.distinct().agg(F.count(F.lit(1))).scalar()
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("distinct_rows", distinct)
            .withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows")))


def duplicate_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_count(df).select(F.lit(n).alias("table_name"), "row_count",
                                              "distinct_rows", "repeated_rows")
                   for n, df in tables.items()])


def dedup_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after whole-row de-duplication, and rows removed, per table."""
    return _union([duplicate_count(df).select(
        F.lit(n).alias("table_name"), F.col("row_count").alias("rows_before"),
        F.col("distinct_rows").alias("rows_after"), F.col("repeated_rows").alias("removed"))
        for n, df in tables.items()])


def null_counts(tables: dict[str, DataFrame], only_nonzero: bool = True) -> DataFrame:
    """SQL nulls per column (empty strings are values); optionally only columns with some."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        cells = F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)]))
        frames.append(counts.select(F.lit(name).alias("table_name"), cells.alias("_c"))
                      .select("table_name", "_c.position", "_c.column_name", "_c.nulls"))
    out = _union(frames)
    if only_nonzero:
        out = out.where(F.col("nulls") > 0)
    return out


def value_counts(df: DataFrame, col: str, count_name: str = "count",
                 normalize_name: str = "share") -> DataFrame:
    """Rows per non-null value with its share of all counted rows, ranked by count
    descending then value ascending. The total is a one-row broadcast; the rank is a
    distributed global rank, not a single-partition window."""
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(col).agg(F.count(F.lit(1)).alias(count_name)))
    total = counts.agg(F.sum(count_name)).scalar()
    shared = counts.withColumn(normalize_name, F.col(count_name) / total)
    ranked = global_rank(shared, [desc(count_name), asc(col)], name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), col, count_name, normalize_name)
