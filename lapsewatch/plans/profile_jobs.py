"""Input-profiling jobs over the six raw tables, returned as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import profiling
from lapsewatch.sources.schemas import RAW_SCHEMAS
from lapsewatch.sources.tables import read_raw_tables

NUMERIC_SPARK = ("int", "double", "bigint")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and column: position, type, non-null count and row count."""
    return profiling.table_profile(read_raw_tables(spark, data_dir))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of every numeric column."""
    return profiling.describe_numeric_tables(read_raw_tables(spark, data_dir))


def categorical_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its count of every text column."""
    return profiling.describe_categorical_tables(read_raw_tables(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows per raw table."""
    return profiling.duplicate_counts(read_raw_tables(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the raw-table columns that have any."""
    return (profiling.null_counts(read_raw_tables(spark, data_dir), only_nonzero=True)
            .select("table_name", "column_name", "nulls"))


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL, generated from the declared schemas.
# ---------------------------------------------------------------------------

def _cols(kind: str) -> dict[str, list[str]]:
    out = {}
    for t, schema in RAW_SCHEMAS.items():
        names = []
        for f in schema.fields:
            s = f.dataType.simpleString()
            if kind == "numeric" and (s in NUMERIC_SPARK or s.startswith("decimal")):
                names.append(f.name)
            if kind == "string" and s == "string":
                names.append(f.name)
        out[t] = names
    return out


def _table_profile_sql() -> str:
    parts = []
    for t, schema in RAW_SCHEMAS.items():
        for i, f in enumerate(schema.fields):
            parts.append(
                f"SELECT '{t}' AS table_name, CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, "
                f"count(*) AS row_count FROM {t}")
    return "\nUNION ALL\n".join(parts)


def _long_sql(kind: str, cast: str) -> str:
    parts = []
    for t, cols in _cols(kind).items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS {cast}) AS value FROM {t}")
    return "\nUNION ALL\n".join(parts)


def _numeric_describe_sql() -> str:
    return f"""
SELECT table_name, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({_long_sql("numeric", "DOUBLE")}) GROUP BY table_name, column_name
"""


def _categorical_describe_sql() -> str:
    return f"""
WITH l AS ({_long_sql("string", "VARCHAR")}),
     v AS (SELECT table_name, column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL
           GROUP BY ALL),
     s AS (SELECT table_name, column_name, sum(n) AS count, count(*) AS distinct_values,
                  arg_min(value, (-n, value)) AS top, max(n) AS freq FROM v GROUP BY ALL),
     c AS (SELECT DISTINCT table_name, column_name FROM l)
SELECT c.table_name, c.column_name, CAST(coalesce(s.count, 0) AS BIGINT) AS count,
       coalesce(s.distinct_values, 0) AS "distinct", s.top, s.freq
FROM c LEFT JOIN s USING (table_name, column_name)
"""


def _duplicate_rows_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
             f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
             for t in RAW_SCHEMAS]
    return (f"SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows "
            f"FROM ({' UNION ALL '.join(parts)})")


def _null_counts_sql() -> str:
    parts = []
    for t, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) - count({f.name}) AS nulls FROM {t}")
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE nulls > 0"


TABLE_PROFILE_SQL = _table_profile_sql()
NUMERIC_DESCRIBE_SQL = _numeric_describe_sql()
CATEGORICAL_DESCRIBE_SQL = _categorical_describe_sql()
DUPLICATE_ROWS_SQL = _duplicate_rows_sql()
NULL_COUNTS_SQL = _null_counts_sql()
