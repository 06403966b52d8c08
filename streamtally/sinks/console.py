"""Console previews of streams and micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

DEFAULT_PREVIEW_ROWS = 10


def console_writer(stream: DataFrame, rows: int = DEFAULT_PREVIEW_ROWS, output_mode: str = "append") -> DataStreamWriter:
    """A writer that prints the first ``rows`` rows of every micro-batch."""
    return (
        stream.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", str(rows))
        .option("truncate", "false")
    )


def print_preview(batch: DataFrame, batch_id: int, rows: int = DEFAULT_PREVIEW_ROWS) -> None:
    """Inside ``foreachBatch``: print the batch id and the batch's first ``rows`` rows.

    Only those rows reach the driver.
    """
    print(f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------")
    batch.show(rows, truncate=False)


def print_each_batch(rows: int = DEFAULT_PREVIEW_ROWS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler printing each batch's first ``rows`` rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        print_preview(batch, batch_id, rows)

    return handle
