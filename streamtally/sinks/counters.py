"""Additive click counters that survive replays and restarts.

Each micro-batch's increments are stored as one delta set under its query and
batch id and then marked committed; a batch already marked is skipped, so
replaying it changes no counter. A counter's value is its stored starting
value (0 when absent) plus every committed delta. Values are read with one
grouped sum, so neither side is broadcast and the store can grow without
bound. For streams that run for months, ``streaming.counters`` keeps the totals
as state instead, and reading them opens no increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.clickstream import add_to_counters
from streamtally.sinks.batch_output import BatchCommitLog, new_attempt, read_if_present, write_batch

_COUNTER_SCHEMA = "counter string, row_key string, clicks long"
_DELTA_SCHEMA = _COUNTER_SCHEMA + ", query_id string, batch_id long, attempt string"


class CounterStore:
    """Counter deltas and their commit marks under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = BatchCommitLog(spark, f"{self.root}/commits")

    @property
    def deltas_path(self) -> str:
        return f"{self.root}/deltas"

    def add_batch(self, deltas: DataFrame, query_id: str, batch_id: int, attempt: str | None = None) -> bool:
        """Store one batch's ``(counter, row_key, clicks)`` increments once.

        Returns False when the batch was already committed and is skipped.
        ``attempt`` ties the deltas to other outputs the caller wrote for the
        same attempt of the batch; committing it makes all of them count.
        """
        if self.commits.is_committed(query_id, batch_id):
            return False
        attempt = attempt or new_attempt()
        write_batch(deltas.select("counter", "row_key", "clicks"), self.deltas_path, query_id, batch_id, attempt)
        self.commits.mark(query_id, batch_id, attempt)
        return True

    def committed_deltas(self) -> DataFrame:
        """Increments of committed batches, with their query and batch ids."""
        return self.commits.only_committed(read_if_present(self.spark, self.deltas_path, _DELTA_SCHEMA, enforce=True))

    def totals(self, initial: DataFrame | None = None) -> DataFrame:
        """``(counter, row_key, clicks)``: the values stored before the first batch plus all committed increments."""
        start = initial if initial is not None else self.spark.createDataFrame([], _COUNTER_SCHEMA)
        return add_to_counters(start, self.committed_deltas())

    def read(self, keys: DataFrame, counter: str, initial: DataFrame | None = None) -> DataFrame:
        """Current value of each ``row_key`` in ``keys`` for ``counter``; 0 when never written."""
        values = self.totals(initial).filter(F.col("counter") == F.lit(counter)).select("row_key", "clicks")
        return keys.select("row_key").join(values, "row_key", "left").select(
            "row_key", F.coalesce(F.col("clicks"), F.lit(0).cast("long")).alias("clicks")
        )
