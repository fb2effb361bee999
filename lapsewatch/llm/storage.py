"""Text tables and intermediate results of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.session import checkpoint_root, ship_package, storage, work_path

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


#: Texts are long, so batches that go to Python hold fewer rows than Spark's usual 10,000.
TEXTS_PER_BATCH = 1000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _prepare_tasks(spark: SparkSession) -> None:
    """Send package code with Python tasks, and batches of ``TEXTS_PER_BATCH`` rows at most."""
    ship_package()
    rows = int(spark.conf.get(_BATCH_CONF))
    if rows <= 0 or rows > TEXTS_PER_BATCH:
        spark.conf.set(_BATCH_CONF, str(TEXTS_PER_BATCH))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _prepare_tasks(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what ``keep`` writes inside the block when it ends, except lasting results."""
    outer = _passing.set([])
    try:
        yield
    finally:
        for path in _passing.get():
            files, where = storage(spark, path)
            files.delete(where, True)
        _passing.reset(outer)


def keep(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and read it back.

    Inside ``passing_tables`` only a ``lasting`` table outlives the block.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    _prepare_tasks(spark)
    path = work_path(spark, name)
    if not lasting and _passing.get() is not None:
        _passing.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int):
    """Stable fold number of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each non-null ``label``, chosen by a hash of ``key``; all rows of rarer labels."""
    df = df.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in sorted(sizes.items()):
        share = F.when(F.col(label) == value, F.lit(min(1.0, per_class / n))).otherwise(share)
    return df.where((F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000) < share)
