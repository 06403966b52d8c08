"""Word-count jobs over text streams, agent events and the relational word table.

Text lines arrive as files dropped into a watched folder or over a socket; the
stored ``text_lines`` table keeps both the file and the arrival time of every
line. Micro-batches are epoch-aligned intervals of the arrival time, standing
in for the processing-time batches of the streaming jobs in
``streamtally.streaming.words``, which compute the same results incrementally.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, trim_control
from streamtally.operators import words as ops
from streamtally.plans.common_sql import interval_start, line_tokens, utf8_text
from streamtally.session import shared_folder, streaming_session
from streamtally.sinks.batch_output import committed_output, read_if_present
from streamtally.sources.tables import read_table, table_path
from streamtally.streaming.batches import start_per_batch, transform_each_batch
from streamtally.streaming.words import running_totals_with_state, write_each_batch

TEXT_LINES = "text_lines"
SOCKET_BATCH_SECONDS = 5
SQL_BATCH_SECONDS = 2
AGENT_BATCH_SECONDS = 5
WINDOW_LENGTH_SECONDS = 30
WINDOW_SLIDE_SECONDS = 10
DEFAULT_MIN_COUNT = 100

# How much of a stored table a micro-batch takes: enough to keep a large cluster busy, and little enough to repeat.
MICRO_BATCH = {"maxBytesPerTrigger": str(256 << 30)}

# The statement run against each batch's view of words.
WORD_COUNT_STATEMENT = "SELECT batch_start, word, count(*) AS total FROM {view} GROUP BY batch_start, word"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEXT_LINES)


def _agent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_events")


def text_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every text line with its 1-based position."""
    return ops.tokens(_lines(spark, data_dir), keep=["line_id"]).select("line_id", "position", "word")


def socket_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per five-second batch of arrival time; nothing carries over."""
    return ops.windowed_word_counts(_lines(spark, data_dir), "arrived_at", SOCKET_BATCH_SECONDS)


def _line_stream(spark: SparkSession, data_dir: str, admit: dict[str, str] | None = None) -> DataFrame:
    """The stored lines as a stream; ``admit`` says how much of them a micro-batch may take."""
    # Written as a pattern, since a stream takes a table of one file only that way.
    source = table_path(data_dir, f"{{{TEXT_LINES}}}")
    return spark.readStream.schema(_lines(spark, data_dir).schema).options(**(admit or MICRO_BATCH)).parquet(source)


def _streamed(
    spark: SparkSession, data_dir: str, name: str, transform: Callable[[DataFrame], DataFrame], schema: str,
    admit: dict[str, str] | None = None,
) -> DataFrame:
    """What a stream over the stored lines appends when ``transform`` handles each micro-batch.

    Output and checkpoint go to a folder of this run below the shared folder.
    """
    run = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    handle = transform_each_batch(transform, write_each_batch(f"{run}/out", name))
    start_per_batch(_line_stream(spark, data_dir, admit), handle, f"{run}/checkpoint", available_now=True).awaitTermination()
    return committed_output(spark, f"{run}/out", schema)


def word_counts_append(spark: SparkSession, data_dir: str, admit: dict[str, str] | None = None) -> DataFrame:
    """The word counts of each five-second batch, appended by a stream to a table that a replay cannot double.

    Lines of one interval may come in several micro-batches, each of which
    appends its part; the parts are added up here. ``admit`` bounds a
    micro-batch, for example ``{"maxFilesPerTrigger": "100"}``.
    """
    schema = "batch_start timestamp, word string, count long"
    counts = _streamed(
        spark, data_dir, "word-counts", lambda lines: ops.windowed_word_counts(lines, "arrived_at", SOCKET_BATCH_SECONDS),
        schema, admit,
    )
    return counts.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def word_totals_continued(spark: SparkSession, data_dir: str, admit: dict[str, str] | None = None) -> DataFrame:
    """Running totals of all words, continued by a stream from the totals in the relational table.

    The stream keeps a total for each word as state and writes those that
    change; words that never occur keep their stored total.
    """
    session = streaming_session(spark)
    run = f"{shared_folder(spark)}/word-totals-{uuid.uuid4().hex}"
    stored = read_table(session, data_dir, "word_totals")
    totals = running_totals_with_state(_line_stream(session, data_dir, admit), stored=stored)

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(f"{run}/out")

    start_per_batch(totals, write, f"{run}/checkpoint", available_now=True, output_mode="update").awaitTermination()
    return ops.continued_totals(
        read_table(spark, data_dir, "word_totals"), read_if_present(spark, f"{run}/out", "word string, total long")
    )


def per_batch_transform(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None,
    schema: str = "word string, count long",
) -> DataFrame:
    """The result of a function on every micro-batch of the text stream, followed by the batch's id.

    ``transform`` gets a batch's lines and returns rows of ``schema``; the
    default counts words.
    """
    rows = _streamed(spark, data_dir, "per-batch", transform or (lambda lines: ops.count_words(lines, [])), schema)
    return rows.select(*rows.drop("query_id", "attempt", "batch_id").columns, "batch_id")


def file_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per file of the watched folder, one file per batch."""
    return ops.count_words(_lines(spark, data_dir), ["file_name"])


def sql_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per two-second batch, counted by a SQL statement over one view of all batches.

    ``streaming.words.sql_each_batch`` runs a statement over a view of each batch.
    """
    lines = _lines(spark, data_dir).withColumn(
        "batch_start", F.window("arrived_at", f"{SQL_BATCH_SECONDS} seconds").start
    )
    batch_words = ops.words(lines, keep=["batch_start"])
    view = "streamtally_batch_words"
    batch_words.createOrReplaceTempView(view)
    counts = spark.sql(WORD_COUNT_STATEMENT.format(view=view))
    spark.catalog.dropTempView(view)
    return counts


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total per word over the whole text stream."""
    return ops.running_totals(_lines(spark, data_dir))


def word_total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each five-second batch, the running totals of the words it contained."""
    per_batch = ops.windowed_word_counts(_lines(spark, data_dir), "arrived_at", SOCKET_BATCH_SECONDS)
    return ops.cumulative_totals(per_batch)


def sliding_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words over the last thirty seconds of arrival time, every ten seconds."""
    return ops.sliding_word_counts(_lines(spark, data_dir), "arrived_at", WINDOW_LENGTH_SECONDS, WINDOW_SLIDE_SECONDS)


def decode_agent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent event bodies as UTF-8 text, trimmed of control characters and spaces."""
    events = read_table(spark, data_dir, "agent_events")
    return events.select("event_id", trim_control(decode_utf8(F.col("body"))).alias("text"))


def agent_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of agent events per five-second batch of receipt time."""
    events = _agent_events(spark, data_dir).select(
        "received_at", trim_control(decode_utf8(F.col("body"))).alias("value")
    )
    return ops.windowed_word_counts(events, "received_at", AGENT_BATCH_SECONDS)


def split_existing_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's running total and whether the relational table already holds it."""
    totals = ops.running_totals(_lines(spark, data_dir))
    return ops.mark_stored(totals, read_table(spark, data_dir, "word_totals"))


def word_totals_scan(
    spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT, found: Observation | None = None
) -> DataFrame:
    """Rows of the relational word table with at least ``min_count``; the filter reaches the scan.

    The number of rows comes with the scan itself, without a second one: read
    ``found.get["rows"]`` once the result has been used.
    """
    rows = read_table(spark, data_dir, "word_totals").filter(F.col("wordcount") >= F.lit(min_count)).select("word", "wordcount")
    return rows.observe(found or Observation("word_totals_scan"), F.count(F.lit(1)).alias("rows"))


def word_totals_bulk_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word table after setting every stored word to its running total; nothing inserted."""
    totals = ops.running_totals(_lines(spark, data_dir))
    return ops.replace_stored_counts(read_table(spark, data_dir, "word_totals"), totals)


def word_totals_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word table kept equal to the running totals: stored words updated, new ones inserted."""
    totals = ops.running_totals(_lines(spark, data_dir))
    return ops.upsert_counts(read_table(spark, data_dir, "word_totals"), totals)


def _tokens_sql(time_expr: str | None, line: str, source: str, extra: str = "") -> str:
    batch = f"{time_expr} AS batch_start, " if time_expr else ""
    return f"SELECT {batch}{extra}unnest({line_tokens(line)}) AS word FROM {source}"


TEXT_LINE_TOKENS_SQL = f"""SELECT line_id, CAST(i AS INTEGER) AS position, toks[i] AS word FROM (
  SELECT line_id, toks, generate_subscripts(toks, 1) AS i
  FROM (SELECT line_id, {line_tokens('value')} AS toks FROM text_lines)
)"""

SOCKET_WORD_COUNT_SQL = f"""SELECT batch_start, word, count(*) AS count FROM (
  {_tokens_sql(interval_start('arrived_at', SOCKET_BATCH_SECONDS), 'value', 'text_lines')}
) GROUP BY ALL"""

WORD_COUNTS_APPEND_SQL = SOCKET_WORD_COUNT_SQL

FILE_WORD_COUNT_SQL = f"""SELECT file_name, word, count(*) AS count FROM (
  {_tokens_sql(None, 'value', 'text_lines', extra='file_name, ')}
) GROUP BY ALL"""

SQL_WORD_COUNT_SQL = f"""SELECT batch_start, word, count(*) AS total FROM (
  {_tokens_sql(interval_start('arrived_at', SQL_BATCH_SECONDS), 'value', 'text_lines')}
) GROUP BY ALL"""

_TOTALS_SQL = f"""totals AS (
  SELECT word, count(*) AS total FROM ({_tokens_sql(None, 'value', 'text_lines')}) GROUP BY word
)"""

RUNNING_WORD_COUNT_SQL = f"WITH {_TOTALS_SQL} SELECT word, total FROM totals"

WORD_TOTAL_UPDATES_SQL = f"""WITH per_batch AS (
  SELECT batch_start, word, count(*) AS n FROM (
    {_tokens_sql(interval_start('arrived_at', SOCKET_BATCH_SECONDS), 'value', 'text_lines')}
  ) GROUP BY ALL
)
SELECT batch_start, word,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM per_batch"""

SLIDING_WINDOW_WORD_COUNT_SQL = f"""WITH toks AS (
  SELECT epoch_us(arrived_at) AS us, unnest({line_tokens('value')}) AS word FROM text_lines
),
starts AS (
  SELECT (us // {WINDOW_SLIDE_SECONDS * 1_000_000}) * {WINDOW_SLIDE_SECONDS} AS first_start, word,
         unnest(range(0, {WINDOW_LENGTH_SECONDS // WINDOW_SLIDE_SECONDS})) AS k
  FROM toks
)
SELECT to_timestamp(first_start - k * {WINDOW_SLIDE_SECONDS}) AS window_start,
       to_timestamp(first_start - k * {WINDOW_SLIDE_SECONDS} + {WINDOW_LENGTH_SECONDS}) AS window_end, word,
       count(*) AS count
FROM starts GROUP BY ALL"""

_AGENT_TEXT_SQL = f"regexp_replace({utf8_text('body')}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

DECODE_AGENT_EVENTS_SQL = f"SELECT event_id, {_AGENT_TEXT_SQL} AS text FROM agent_events"

AGENT_WORD_COUNT_SQL = f"""SELECT batch_start, word, count(*) AS count FROM (
  SELECT {interval_start('received_at', AGENT_BATCH_SECONDS)} AS batch_start,
         unnest({line_tokens(_AGENT_TEXT_SQL)}) AS word
  FROM agent_events
) GROUP BY ALL"""

SPLIT_EXISTING_WORDS_SQL = f"""WITH {_TOTALS_SQL}
SELECT word, total, word IN (SELECT word FROM word_totals) AS stored FROM totals"""

WORD_TOTALS_SCAN_SQL = f"SELECT word, wordcount FROM word_totals WHERE wordcount >= {DEFAULT_MIN_COUNT}"

WORD_TOTALS_CONTINUED_SQL = f"""WITH {_TOTALS_SQL},
stored AS (SELECT word, max(wordcount) AS total FROM word_totals GROUP BY word)
SELECT word, CAST(coalesce(s.total, 0) + coalesce(t.total, 0) AS BIGINT) AS total
FROM stored s FULL JOIN totals t USING (word)"""

WORD_TOTALS_BULK_UPDATE_SQL = f"""WITH {_TOTALS_SQL}
SELECT w.word, coalesce(t.total, w.wordcount) AS wordcount
FROM word_totals w LEFT JOIN totals t ON t.word = w.word"""

WORD_TOTALS_SYNC_SQL = f"""WITH {_TOTALS_SQL}
SELECT w.word, coalesce(t.total, w.wordcount) AS wordcount
FROM word_totals w LEFT JOIN totals t ON t.word = w.word
UNION ALL
SELECT word, total FROM totals WHERE word NOT IN (SELECT word FROM word_totals)"""
