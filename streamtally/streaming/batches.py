"""Running a function on every micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def start_per_batch(
    stream: DataFrame,
    handle: BatchHandler,
    checkpoint: str,
    processing_time: str | None = None,
    available_now: bool = False,
    output_mode: str = "append",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handle(batch, batch_id)`` for every micro-batch.

    The checkpoint keeps source positions (and any state), so a restarted
    query resumes after the last completed batch; ``handle`` must tolerate
    being called again for a batch that failed (see ``sinks.batch_output``).
    """
    writer = (
        stream.writeStream.foreachBatch(handle).outputMode(output_mode).option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def transform_each_batch(transform: Callable[[DataFrame], DataFrame], write: BatchHandler) -> BatchHandler:
    """A handler that applies ``transform`` to each batch and passes the result to ``write``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(transform(batch), batch_id)

    return handle
