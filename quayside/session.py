"""Session settings and the shared work folder.

The settings here are the ones the jobs rely on: UTC session time, adaptive query
execution (coalescing, skew splitting of joins and rebalances), microsecond Parquet
timestamps (so file statistics carry min/max of timestamp columns), and the RocksDB
state store so streaming state does not live on the JVM heap.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.storage import Folder

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(master: str | None = None, app_name: str = "quayside",
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and place intermediate tables there, because every executor can
    reach it and it outlives a lost executor. It is an error to run such a job on a
    session without one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate tables "
            "need a shared folder that every executor can reach")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, for one run of a job."""
    return f"{checkpoint_root(spark)}/quayside-work/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def state_sized_to_cluster(spark: SparkSession) -> Iterator[None]:
    """Start a stateful stream with no more state partitions than the cluster runs tasks at once.

    Every micro-batch opens and commits each of them, however few rows it brings. A query keeps the
    number it was first started with, so a checkpoint from before is not affected.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(min(int(old), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, old)


@contextlib.contextmanager
def arrow_batch_bytes(spark: SparkSession, most: int) -> Iterator[None]:
    """Run jobs whose Python steps get batches of about ``most`` bytes, for rows of several megabytes each.

    Spark's own limit lets a task hold many such rows at once, in the JVM and in Python.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the files, also after executors are lost. Spark knows the size of what it
    reads, so it can send a small table to every task instead of shuffling the other side of a join.
    """
    return _written(df, work_path(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def written_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`written`, for several uses within a ``with`` block; the files are removed after it."""
    path = work_path(df.sparkSession, name)
    try:
        yield _written(df, path)
    finally:
        Folder(df.sparkSession, path).remove()
