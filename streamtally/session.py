"""Spark session settings and shared-storage helpers.

A job takes the session it is given. ``build_session`` exists for command-line
use and tests; on a cluster the session comes from ``spark-submit`` and only
``checkpoint_root`` is consulted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session settings the jobs are written for. Times are stored in UTC; AQE
# coalesces small shuffles and splits skewed join partitions at run time;
# streaming state (running word totals, cross-batch dedup) lives in RocksDB and
# checkpoints only its changes, so large vocabularies neither fill executor
# memory nor rewrite the whole store every batch.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def shuffle_partitions_for(input_bytes: int, shuffled_fraction: float = 0.3, partition_bytes: int = 256 << 20) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for a job reading ``input_bytes``.

    The record dedup shuffles the id and a few short parsed columns, about a
    third of the raw bytes; sizing for ``partition_bytes`` per partition keeps
    each reduce task well inside executor memory, and adaptive execution
    merges partitions that turn out smaller.
    """
    return max(1, int(input_bytes * shuffled_fraction // partition_bytes) + 1)


def build_session(app_name: str = "streamtally", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def streaming_session(spark: SparkSession) -> SparkSession:
    """A session on the same cluster with ``RECOMMENDED_CONF``, for a stream that a job runs within its own session.

    Explicit state needs the RocksDB state store, which the caller's session may not have set.
    """
    session = spark.newSession()
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        session.conf.set(key, value)
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, counter stores and lineage cuts go below it, so that
    they survive the loss of any executor or of the driver's machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS or S3)"
        )
    return root.rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors share, for tables that a job writes and reads again.

    The cluster names it in ``spark.checkpoint.dir``. A session without that
    setting, as in a local run, uses its warehouse folder, which is always set
    and shared as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")
