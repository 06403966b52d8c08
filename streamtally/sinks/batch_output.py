"""Replay-safe outputs of micro-batches, stored as Parquet under a shared folder.

``foreachBatch`` runs at least once per batch: after a failure Spark replays
the batch with the same id and the same input. Each attempt writes its rows
under the query id, the batch id and a fresh attempt id, appending and never
deleting; once all of a batch's outputs are written, the attempt is recorded
in a commit log. Readers take only committed attempts, one per batch, so a
failed or repeated attempt never shows and a replay never adds rows twice.
Query ids change when a query starts from a new checkpoint, where batch ids
restart at 0.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_KEYS = ["query_id", "batch_id", "attempt"]
# Commit marks are filed under query id and a bucket of this many batch ids, so
# the check a running stream makes every batch lists one small folder, however
# long the stream has run.
COMMIT_BUCKET_BATCHES = 1000
_MARK_SCHEMA = "batch_id long, attempt string, committed_at timestamp"
_COMMIT_SCHEMA = _MARK_SCHEMA + ", query_id string, bucket long"


def batch_query_id(batch: DataFrame, fallback: str) -> str:
    """Id of the streaming query running ``foreachBatch``, stable across restarts.

    Spark keeps the id in the checkpoint and exposes it to the batch's jobs;
    ``fallback`` names the job when the batch is processed outside a query.
    """
    try:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    except (AttributeError, NotImplementedError, PySparkNotImplementedError):
        query_id = None
    return query_id or fallback


def new_attempt() -> str:
    """A fresh attempt id; the letter prefix keeps it from reading as a number in folder names."""
    return "a" + uuid.uuid4().hex


def write_batch(df: DataFrame, path: str, query_id: str, batch_id: int, attempt: str) -> None:
    """Append one attempt's rows for a batch under ``path``."""
    (
        df.withColumns(
            {"query_id": F.lit(query_id), "batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)}
        )
        .write.mode("append")
        .partitionBy(*BATCH_KEYS)
        .parquet(path)
    )


def read_if_present(spark: SparkSession, path: str, schema: str, enforce: bool = False) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` before its first write.

    With ``enforce`` the table is read with ``schema``, which also fixes the
    types of partition columns instead of inferring them from folder names.
    """
    try:
        reader = spark.read.schema(schema) if enforce else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


class BatchCommitLog:
    """Which attempt of which batch counts, kept as a Parquet table.

    An attempt is recorded only after all of its batch's outputs are written.
    Should a batch ever be recorded twice, the earliest record wins.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _bucket_path(self, query_id: str, batch_id: int) -> str:
        return f"{self.path}/query_id={query_id}/bucket={int(batch_id) // COMMIT_BUCKET_BATCHES}"

    def committed(self) -> DataFrame:
        """``(query_id, batch_id, attempt)``: the attempt that counts for each committed batch."""
        log = read_if_present(self.spark, self.path, _COMMIT_SCHEMA, enforce=True)
        return log.groupBy("query_id", "batch_id").agg(F.min_by("attempt", "committed_at").alias("attempt"))

    def is_committed(self, query_id: str, batch_id: int) -> bool:
        """Whether the batch has a commit; reads only the batch's bucket folder."""
        marks = read_if_present(self.spark, self._bucket_path(query_id, batch_id), _MARK_SCHEMA, enforce=True)
        return marks.filter(F.col("batch_id") == F.lit(int(batch_id))).limit(1).count() > 0

    def mark(self, query_id: str, batch_id: int, attempt: str) -> None:
        row = [(int(batch_id), attempt, datetime.now(timezone.utc))]
        self.spark.createDataFrame(row, _MARK_SCHEMA).coalesce(1).write.mode("append").parquet(
            self._bucket_path(query_id, batch_id)
        )

    def only_committed(self, outputs: DataFrame) -> DataFrame:
        """Rows of ``outputs`` written by the committed attempt of their batch.

        The log grows by one row per batch, so the join is left to Spark's
        size-checked broadcast rather than forced.
        """
        return outputs.join(self.committed(), BATCH_KEYS, "left_semi")


def committed_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Committed rows of a per-batch output whose commit log is ``<path>/_commits``.

    Folders starting with an underscore are skipped when Spark reads ``path``.
    """
    rows = read_if_present(spark, path, schema + ", query_id string, batch_id long, attempt string", enforce=True)
    return BatchCommitLog(spark, f"{path}/_commits").only_committed(rows)
