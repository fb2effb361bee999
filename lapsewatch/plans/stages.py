"""Materialised stage outputs shared by the jobs of one session.

The feature table is the input of every model, metric and targeting job. It is
built once per session and data folder and cut from its lineage with a reliable
``checkpoint()`` into the shared checkpoint folder, so later jobs read a small
written table instead of re-running the cleaning and feature plans, and a lost
executor recomputes nothing upstream of it. When the files of the folder's tables
change, the next job builds it anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import checkpoint_root, storage
from lapsewatch.sources.schemas import RAW_SCHEMAS
from lapsewatch.sources.tables import table_path

_TABLES: dict[tuple, DataFrame] = {}


def source_state(spark: SparkSession, data_dir: str) -> tuple:
    """Files, bytes and last change of each raw table of the folder."""
    state = []
    for name in RAW_SCHEMAS:
        files, path = storage(spark, table_path(data_dir, name))
        if files.exists(path):
            size = files.getContentSummary(path)
            state.append((name, size.getFileCount(), size.getLength(), files.getFileStatus(path).getModificationTime()))
    return tuple(state)


def stage_key(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """What a remembered result depends on: the session, the folder, its present files and the result's name."""
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), source_state(spark, data_dir), name)


def materialised(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """Build ``build()`` once per session and folder, checkpointed to shared storage."""
    key = stage_key(spark, data_dir, name)
    if key not in _TABLES:
        checkpoint_root(spark)
        _TABLES[key] = build().checkpoint(eager=True)
    return _TABLES[key]


def forget(spark: SparkSession, data_dir: str | None = None) -> None:
    """Drop remembered tables of this session (all, or those of one folder)."""
    app = spark.sparkContext.applicationId
    for k in list(_TABLES):
        if k[0] == app and (data_dir is None or k[1] == data_dir.rstrip("/")):
            del _TABLES[k]
