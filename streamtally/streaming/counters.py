"""Click counters as one streaming aggregate: its checkpoint holds the totals.

Spark stores the state with every batch, drops what a failed attempt did and
restores it after a restart, so counters need no increments, commit marks or
snapshots of their own. Reading them costs the same however long the stream
has run. Totals that change also leave with each batch, for a table that
dashboards read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators import clickstream as ops
from streamtally.operators.records import RECORD_ID
from streamtally.streaming.batches import BatchHandler, start_per_batch

#: Number of the aggregate among the stateful steps of the stream; what drops copies comes after it.
_AGGREGATE = 0


def click_totals(records: DataFrame) -> DataFrame:
    """Streaming clicks per ``counter`` and ``row_key`` since the stream began; a record delivered again adds nothing.

    ``records`` is a stream of topic records. Record ids are kept as state too;
    with a watermark on ``records``, ids older than it are forgotten.
    """
    clean = ops.clean_parsed(records.dropDuplicates(RECORD_ID))
    keyed = ops.with_click_keys(clean).select("host", "course_key", "referrer_key")
    return ops.counter_increments(keyed).groupBy("counter", "row_key").agg(F.count(F.lit(1)).alias("clicks"))


def start_click_totals(
    records: DataFrame, checkpoint: str, write: BatchHandler | None = None, processing_time: str | None = "60 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the totals of ``click_totals`` in ``checkpoint`` and hand those that changed to ``write``.

    ``write`` gets whole totals, never increments, so writing a batch twice, as
    an upsert does after a failure, changes nothing.
    """
    return start_per_batch(
        click_totals(records), write or (lambda changed, batch_id: changed.foreachPartition(lambda rows: None)), checkpoint,
        processing_time=processing_time, available_now=available_now, output_mode="update",
    )


def stored_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``counter``, ``row_key`` and ``clicks`` as of the last completed batch, read from the stream's state.

    The stream may run meanwhile. Every counter is read once, and nothing that it was made of.
    """
    state = spark.read.format("statestore").option("operatorId", _AGGREGATE).load(checkpoint)
    return state.select("key.counter", "key.row_key", F.col("value.count").alias("clicks"))
