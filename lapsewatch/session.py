"""Session helpers: a shared work folder for lineage cuts, model files and sinks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; the package never falls
    back to a machine-local folder there. Only a local-mode session without the
    setting gets a fresh temporary folder, which is then recorded in the session so
    that every later job of the session uses the same one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder the executors can reach"
            )
        root = tempfile.mkdtemp(prefix="lapsewatch-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's output."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back, for results that several steps read."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def storage(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` names, and the path as it takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names; a storage error is raised, not taken for absence."""
    files, where = storage(spark, path)
    return files.exists(where)


def ship_package() -> None:
    """Let Python tasks run package code on executors without installing it there.

    Functions and classes of this package that a task closes over are pickled by
    value instead of by reference.
    """
    import lapsewatch
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(lapsewatch)


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Session settings the jobs are designed for.

    Adaptive execution re-plans joins from runtime sizes, splits skewed join
    partitions (a person or product holding a large share of rows) and coalesces small
    shuffle partitions; input splits and shuffle partitions target about 256 MB so a
    task's share fits executor memory at any scale. Streams keep their state on disk.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(int(shuffle_partitions))
    return conf
