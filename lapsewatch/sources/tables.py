"""Readers for the raw marketplace tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The declared schema is applied by the Parquet reader itself, so column pruning
    and filter pushdown reach the scan. Files whose physical types differ from the
    declaration are rejected by the reader instead of silently changing types.
    """
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_raw_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """The named raw tables (all six by default), each with its declared schema."""
    names = list(names or RAW_SCHEMAS)
    return {n: read_table(spark, data_dir, n) for n in names}
