"""Saved topic positions: which records a job has already counted.

After each batch a job stores the next offset of every partition seen so far.
Where a partition's records first arrive in offset order, as a topic delivers
them, any record below its saved position is a redelivery. One number for each
partition therefore replaces a list of all record ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.sinks.batch_output import BatchCommitLog, read_if_present

_POSITION_SCHEMA = "topic string, partition int, next_offset long"
_BATCH_SCHEMA = "query_id string, batch_id long, attempt string"


def saved_positions(spark: SparkSession, path: str, commits: BatchCommitLog) -> DataFrame:
    """Next offset of each partition after all committed batches."""
    rows = read_if_present(spark, path, f"{_POSITION_SCHEMA}, {_BATCH_SCHEMA}", enforce=True)
    return commits.only_committed(rows).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def positions_before(spark: SparkSession, path: str, commits: BatchCommitLog, query_id: str, batch_id: int) -> DataFrame:
    """Next offset of each partition before this batch, as a local table with a row for each partition.

    The batch before holds them all. The first batch of a query, which may
    start over from a new checkpoint, looks at what every earlier query saved.
    """
    before = None
    if batch_id > 0 and commits.is_committed(query_id, batch_id - 1):
        folder = f"{path}/query_id={query_id}/batch_id={batch_id - 1}"
        before = read_if_present(spark, folder, _POSITION_SCHEMA, enforce=True).groupBy("topic", "partition")
        before = before.agg(F.max("next_offset").alias("next_offset")).collect()
    return spark.createDataFrame(before or saved_positions(spark, path, commits).collect(), _POSITION_SCHEMA)


def not_yet_counted(records: DataFrame, before: DataFrame) -> DataFrame:
    """Records at or after the saved position of their partition."""
    known = before.withColumnRenamed("next_offset", "_counted")
    fresh = F.col("_counted").isNull() | (F.col("offset") >= F.col("_counted"))
    return records.join(F.broadcast(known), ["topic", "partition"], "left").filter(fresh).drop("_counted")
