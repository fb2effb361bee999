"""Headed CSV files with declared schemas, read in parallel and without losing which fields were quoted.

Spark's own CSV reader cannot split a file whose quoted text holds line breaks, and it
forgets quotes, so that a quoted ``"NA"`` and a missing value ``NA`` look alike. Here a
record is put together from text lines by the number of quotes before each line: an odd
number means that the line continues a quoted field. Quotes are counted per block of a
file first, so that every block is read by a task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quoted field with doubled inner quotes, or anything up to the next comma.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
MISSING = ["", "NA"]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _records(spark: SparkSession, path: str) -> DataFrame:
    """One row per CSV record: ``file``, ``number`` within it from 1 (the header), and ``record`` text."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    lines = lines.withColumn("quotes", quotes)
    # One row per block of a file: how many quotes come before it.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("quotes_before"))
    in_block = Window.partitionBy("file", "block").orderBy("at")
    open_quotes = F.col("quotes_before") + F.sum("quotes").over(in_block) - F.col("quotes")
    lines = lines.join(blocks, ["file", "block"]).withColumn("begins", (open_quotes % 2 == 0).cast("int"))
    lines = lines.withColumn("own", F.sum("begins").over(in_block))
    starts = lines.groupBy("file", "block").agg(F.max("own").alias("starts"))
    starts = starts.select("file", "block", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("starts_before"))
    # Lines at the top of a block that continue a record get the number of the last one before it.
    numbered = lines.join(starts, ["file", "block"]).withColumn("number", F.col("starts_before") + F.col("own"))
    parts = F.sort_array(F.collect_list(F.struct("block", "at", "line")))
    return numbered.groupBy("file", "number").agg(F.array_join(parts.getField("line"), "\n").alias("record"))


def _fields(record: Column) -> Column:
    """Raw fields of a record, quotes included; a carriage return before the line break is no part of it."""
    return F.regexp_extract_all(F.concat(F.regexp_replace(record, r"\r\z", ""), F.lit(",")), F.lit(FIELD_PATTERN), F.lit(1))


def _value(raw: Column, kind: T.DataType) -> Column:
    """Quoted text as it is, null for an unquoted missing value, anything else cast to its type."""
    quoted = raw.startswith('"')
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(~raw.isin(MISSING), raw).cast(kind)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV (one file or a folder of them) under a declared schema.

    An unquoted empty field and the unquoted token ``NA`` are null; quoted text is never null and keeps
    spaces, line breaks and ``NA``. Columns are found by the header's names, the same in every file. A
    record with another number of fields, or a value that does not fit its type, is an error.
    """
    first = spark.read.option("lineSep", "\n").text(path).first()
    if first is None:
        return spark.createDataFrame([], schema)
    names = [n.strip('"') for n in first[0].rstrip("\r").split(",")]
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    rows = _records(spark, path).where("number > 1 and record not in ('', '\\r')").select(_fields(F.col("record")).alias("raw"))
    whole = F.when(F.size("raw") == len(names), F.col("raw")).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {len(names)} fields: "), F.array_join("raw", ","))))
    rows = rows.select(whole.alias("raw"))
    return rows.select(*(_value(F.col("raw")[names.index(f.name)], f.dataType).alias(f.name) for f in schema.fields))


def _text(field: T.StructField, timestamp_format: str, missing: str) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        return F.coalesce(F.date_format(c, timestamp_format), F.lit(missing))
    return F.coalesce(c.cast("string"), F.lit(missing))


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite", timestamp_format: str = TIMESTAMP_FORMAT,
                    missing: str = "NA") -> None:
    """Write headed CSV, a file per partition; ``overwrite`` leaves exactly one copy.

    Every text is in double quotes with inner quotes doubled, and a null text is an empty field. Other
    nulls are the token ``missing``. Timestamps are written to the microsecond by default.
    """
    header = ",".join(f'"{c}"' for c in df.columns)
    if df.isEmpty():
        lines = df.sparkSession.createDataFrame([(header,)], "line string")
    else:
        # The first row of a partition is the first of its file, and carries the header.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        record = F.concat_ws(",", *(_text(f, timestamp_format, missing) for f in df.schema.fields))
        lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), record)).otherwise(record).alias("line"))
    lines.write.mode(mode).option("lineSep", "\n").text(path)
