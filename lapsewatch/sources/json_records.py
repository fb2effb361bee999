"""Rows as JSON objects and back, as an API returns them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_json_record(cols: list[str]) -> Column:
    """One JSON object per row with every column as a key; nulls written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def from_json_record(col: str, schema: T.StructType) -> Column:
    return F.from_json(F.col(col), schema)


def to_json_records(df: DataFrame, key: str, cols: list[str], out: str = "record") -> DataFrame:
    return df.select(key, to_json_record(cols).alias(out))
