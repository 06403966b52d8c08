"""Streaming word counts: per batch, through SQL, running totals and sliding windows.

Per-batch counts are aggregated inside ``foreachBatch``, so nothing carries
over between batches. Running totals are a streaming aggregation whose state
lives in the checkpoint (use the RocksDB state store for large vocabularies):
``complete`` mode emits every word each batch, ``update`` mode only the words
that changed. Words never expire.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from streamtally.functions.text import line_tokens
from streamtally.operators import words as ops
from streamtally.sinks import jdbc
from streamtally.sinks.batch_output import BatchCommitLog, batch_query_id, new_attempt, write_batch
from streamtally.streaming.batches import BatchHandler

#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 1_000_000


def count_each_batch(write: BatchHandler, by: list[str] | None = None) -> BatchHandler:
    """Handler counting the words of each batch (per ``by`` columns) and passing them on."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(ops.count_words(batch, by or []), batch_id)

    return handle


def sql_each_batch(statement: str, write: BatchHandler, view: str = "words") -> BatchHandler:
    """Handler registering each batch's words as ``view`` and running ``statement`` on it.

    The view lives in the batch's own session, which is the one the statement
    runs in; the outer session does not see it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        ops.words(batch).createOrReplaceTempView(view)
        write(batch.sparkSession.sql(statement), batch_id)

    return handle


def write_each_batch(path: str, fallback_query: str) -> BatchHandler:
    """Handler storing each batch's result under its query and batch id, replay-safe.

    Read the stored rows with ``sinks.batch_output.committed_output``.
    """

    def handle(result: DataFrame, batch_id: int) -> None:
        query_id = batch_query_id(result, fallback_query)
        commits = BatchCommitLog(result.sparkSession, f"{path}/_commits")
        if commits.is_committed(query_id, batch_id):
            return
        attempt = new_attempt()
        write_batch(result, path, query_id, batch_id, attempt)
        commits.mark(query_id, batch_id, attempt)

    return handle


def running_totals(lines: DataFrame, line: str = "value") -> DataFrame:
    """Streaming total per word since the query started (64-bit)."""
    return ops.running_totals(lines, line)


def sliding_window_counts(lines: DataFrame, time: str, length_seconds: int = 30, slide_seconds: int = 10) -> DataFrame:
    """Streaming counts per sliding window of ``time`` and word; no watermark, so no line is late.

    One aggregate over overlapping windows, since a stream without a watermark
    can't chain two. It runs in ``complete`` and ``update`` mode;
    ``operators.words.sliding_word_counts`` gives the same rows for stored lines.
    """
    window = F.window(F.col(time), f"{length_seconds} seconds", f"{slide_seconds} seconds")
    placed = lines.select(window.alias("window"), F.explode(line_tokens(F.col("value"))).alias("word"))
    return placed.groupBy("window", "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "count"
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of one task with their counts: a row for each different word, now and then more."""
    schema = pa.schema({"word": pa.string(), "count": pa.int64()})
    counts: dict[str | None, int] = {}
    for batch in batches:
        for word in pc.value_counts(batch.column("word")).to_pylist():
            counts[word["values"]] = counts.get(word["values"], 0) + word["counts"]
        if len(counts) >= COUNTED_WORDS:
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], schema=schema)
            counts = {}
    yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], schema=schema)


class WordTotal(StatefulProcessor):
    """The running total of one word, which starts from a stored total where there is one."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._total = handle.getValueState("total", "total long")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues: object) -> None:
        self._total.update((int(initialState["wordcount"].max()),))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        total = self._total.get()[0] if self._total.exists() else 0
        total += int(sum(chunk["count"].sum() for chunk in rows))
        self._total.update((total,))
        yield pd.DataFrame({"word": [key[0]], "total": [total]})

    def close(self) -> None:
        """Nothing is held outside the state store."""


def running_totals_with_state(lines: DataFrame, line: str = "value", stored: DataFrame | None = None) -> DataFrame:
    """Running totals kept as explicit per-word state, emitting only words seen in the batch.

    Totals start from ``stored`` (``word``, ``wordcount``; the largest where a
    word is stored twice). They are taken at the first start only: a restart
    finds the state in its checkpoint. Every task counts its words before they
    are shuffled, so a very frequent word reaches its state as a few rows. The
    session needs the RocksDB state store, see ``session.streaming_session``.
    """
    counts = ops.words(lines, line).mapInArrow(_counted, "word string, count long")
    initial = None
    if stored is not None:
        initial = stored.groupBy("word").agg(F.max("wordcount").cast("long").alias("wordcount")).groupBy("word")
    return counts.groupBy("word").transformWithStateInPandas(
        WordTotal(), outputStructType="word string, total long", outputMode="update", timeMode="none", initialState=initial
    )


def upsert_each_batch(write: BatchHandler) -> BatchHandler:
    """Handler for update-mode running totals: hand the changed ``(word, wordcount)`` rows to ``write``.

    Totals are full running values, so applying them as upserts (replace the
    stored count, insert new words) leaves the table equal to the running
    totals however the stream was cut, and a replayed batch writes the same
    values again.
    """

    def handle(totals: DataFrame, batch_id: int) -> None:
        write(totals.select("word", F.col("total").alias("wordcount")), batch_id)

    return handle


def sync_totals_to_table(url: str, table: str, properties: dict[str, str], dialect: str = "standard") -> BatchHandler:
    """Upsert each batch's changed totals into a relational table over JDBC.

    Each batch is one staged write and one ``MERGE`` in one transaction; a
    database error fails the batch and Spark replays it.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        jdbc.upsert(rows, url, table, ["word"], ["wordcount"], properties, dialect)

    return upsert_each_batch(write)


def append_counts_to_table(url: str, table: str, properties: dict[str, str], dialect: str = "standard") -> BatchHandler:
    """Handler appending each batch's word counts with its query and batch id.

    The batch's earlier rows are deleted and its rows inserted in one
    transaction, so a replayed batch never adds rows twice.
    """
    def handle(counts: DataFrame, batch_id: int) -> None:
        jdbc.append_batch(counts, url, table, batch_query_id(counts, "word-counts"), batch_id, properties, dialect)

    return handle
