"""The streaming clickstream job: topic records in, two counter tables out.

Every micro-batch is rid of redelivered records, parsed once and kept in memory
while four outputs are written: rejected lines with their reason, the next
offsets per partition, a console preview of clean clicks, and the batch's
counter increments. The increments commit last; a batch already committed is
skipped, so a replay or a restart from the checkpoint neither loses nor
doubles a click. Late lines count on their own logged day: no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators import clickstream as ops
from streamtally.operators.records import RECORD_ID, next_offsets, once_per_record
from streamtally.sinks.batch_output import BatchCommitLog, batch_query_id, new_attempt, read_if_present, write_batch
from streamtally.sinks.console import print_preview
from streamtally.sinks.counters import CounterStore
from streamtally.streaming.positions import not_yet_counted, positions_before, saved_positions

BATCH_INTERVAL = "60 seconds"


class ClickstreamCounterJob:
    """Parses and cleans access-log records and adds their clicks to the counters.

    ``root`` is a shared folder (for example below ``spark.checkpoint.dir``)
    holding the counter store, the rejects table and the saved positions.

    ``dedup`` says how records are delivered:

    - ``"none"``: each offset once. A Kafka topic read with checkpointed
      offsets does that, so no shuffle is spent on copies.
    - ``"ordered"`` (default): copies may follow in the same batch or any later
      one, but the first delivery of each partition's records is in offset
      order over the batches. Records below the saved position are copies. A
      record that first arrives after a later one's batch would be lost.
    - ``"recent"``: in any order, with copies at most ``redelivery_delay`` of
      record time after the first delivery. The state store forgets older ids,
      so it stays as large as that span. In return, a record that first
      arrives later than the delay is dropped.
    - ``"stream"``: in any order; the stream keeps every record id in its state
      store (RocksDB) and drops later copies. State grows with the topic.

    ``on_error="fail"`` fails the batch on an unparsable line (it is then
    replayed, and fails again, until the line is dealt with) instead of
    quarantining it in the rejects table.
    """

    DEDUP_MODES = ("none", "ordered", "recent", "stream")

    def __init__(self, spark: SparkSession, root: str, preview_rows: int = 10, dedup: str = "ordered",
                 on_error: str = "reject", redelivery_delay: str = "1 day"):
        if dedup not in self.DEDUP_MODES:
            raise ValueError(f"dedup must be one of {self.DEDUP_MODES}")
        self.on_error = on_error
        self.redelivery_delay = redelivery_delay
        self.spark = spark
        self.root = root.rstrip("/")
        self.preview_rows = preview_rows
        self.dedup = dedup
        self.store = CounterStore(spark, f"{self.root}/counters")

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def positions_path(self) -> str:
        return f"{self.root}/positions"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to call again with the same batch id."""
        query_id = batch_query_id(batch, "clickstream-counters")
        if self.store.commits.is_committed(query_id, batch_id):
            return
        attempt = new_attempt()
        before = positions_before(self.spark, self.positions_path, self.store.commits, query_id, batch_id)
        narrow = batch.select(*RECORD_ID, "value", "timestamp")
        if self.dedup == "ordered":
            narrow = not_yet_counted(narrow, before)
        distinct = narrow if self.dedup == "none" else once_per_record(narrow)
        parsed = ops.parse_records(distinct, ["line", *ops.CLICK_COLUMNS], on_error=self.on_error).persist()
        try:
            rejects = parsed.filter(F.col("reject_reason").isNotNull()).select(
                "partition", "offset", "line", F.col("reject_reason").alias("reason")
            )
            write_batch(rejects, self.rejects_path, query_id, batch_id, attempt)
            write_batch(_furthest(next_offsets(parsed).unionByName(before)), self.positions_path, query_id, batch_id, attempt)
            clean = parsed.filter(F.col("reject_reason").isNull() & ops.is_clean())
            if self.preview_rows:
                print_preview(clean.select(*ops.CLICK_COLUMNS), batch_id, self.preview_rows)
            self.store.add_batch(ops.batch_counter_deltas(clean), query_id, batch_id, attempt)
        finally:
            parsed.unpersist()

    def start(
        self,
        records: DataFrame,
        checkpoint: str,
        processing_time: str | None = BATCH_INTERVAL,
        available_now: bool = False,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the query over a stream of topic records."""
        stream = records
        if self.dedup == "stream":
            stream = records.dropDuplicates(RECORD_ID)
        elif self.dedup == "recent":
            stream = records.withWatermark("timestamp", self.redelivery_delay).dropDuplicatesWithinWatermark(RECORD_ID)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def counters(self, course_counters: DataFrame, referrer_counters: DataFrame) -> DataFrame:
        """Both counter tables: stored values plus every committed increment."""
        return self.store.totals(ops.stored_counters(course_counters, referrer_counters))

    def rejects(self) -> DataFrame:
        """Rejected lines of committed batches."""
        schema = "partition int, offset long, line string, reason string, query_id string, batch_id long, attempt string"
        return self.store.commits.only_committed(read_if_present(self.spark, self.rejects_path, schema, enforce=True))

    def saved_positions(self) -> DataFrame:
        """Next offset per partition after the committed batches, for ``startingOffsets``."""
        return saved_positions(self.spark, self.positions_path, self.store.commits)


def _furthest(positions: DataFrame) -> DataFrame:
    return positions.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


class RecordCountJob:
    """Counts the distinct records of every non-empty micro-batch, resumable from its checkpoint.

    A record counts in the batch that first delivers it. Partitions have to
    arrive in offset order, see ``ClickstreamCounterJob`` (``"ordered"``).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = BatchCommitLog(spark, f"{self.root}/commits")

    @property
    def positions_path(self) -> str:
        return f"{self.root}/positions"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch in a single pass; safe to call again with the same batch id."""
        query_id = batch_query_id(batch, "record-count")
        if self.commits.is_committed(query_id, batch_id):
            return
        attempt = new_attempt()
        before = positions_before(self.spark, self.positions_path, self.commits, query_id, batch_id)
        counted = not_yet_counted(batch.select(*RECORD_ID), before).groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("next_offset"), F.count_distinct("offset").alias("records")
        )
        after = counted.unionByName(before.withColumn("records", F.lit(0).cast("long"))).groupBy("topic", "partition").agg(
            F.max("next_offset").alias("next_offset"), F.sum("records").alias("records")
        )
        write_batch(after, self.positions_path, query_id, batch_id, attempt)
        self.commits.mark(query_id, batch_id, attempt)

    def start(self, records: DataFrame, checkpoint: str, processing_time: str | None = "10 seconds",
              available_now: bool = False) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def counts(self) -> DataFrame:
        """``(query_id, batch_id, records)`` of every committed batch that brought new records."""
        schema = "records long, query_id string, batch_id long, attempt string"
        rows = self.commits.only_committed(read_if_present(self.spark, self.positions_path, schema, enforce=True))
        return rows.groupBy("query_id", "batch_id").agg(F.sum("records").alias("records")).filter(F.col("records") > 0)

    def saved_positions(self) -> DataFrame:
        """Next offset per partition after the committed batches, for ``startingOffsets``."""
        return saved_positions(self.spark, self.positions_path, self.commits)
