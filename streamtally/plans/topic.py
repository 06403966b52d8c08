"""Jobs over the access-log topic itself: records, positions and batch sizes.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The topic is read
as landed records (``access_records``), where a record delivered twice appears
twice; every job counts a record once by ``(topic, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators import records as rec
from streamtally.operators import words
from streamtally.plans.common_sql import interval_start, line_tokens, utf8_text
from streamtally.sources.tables import read_table

ACCESS_RECORDS = "access_records"
RECORD_COUNT_BATCH_SECONDS = 10
WORD_COUNT_BATCH_SECONDS = 5
DEFAULT_GROUP_ID = "record-count"
PREVIEW_BATCH_SECONDS = 60
PREVIEW_ROWS = 10


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCESS_RECORDS)


def topic_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record's position with its key and value decoded as text."""
    return rec.topic_preview(_records(spark, data_dir))


def record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, key and value sizes, time and headers of each distinct record."""
    return rec.record_metadata(_records(spark, data_dir))


def batch_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per non-empty ten-second interval of record time."""
    return rec.batch_record_counts(_records(spark, data_dir), RECORD_COUNT_BATCH_SECONDS)


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset to commit per partition once the whole topic is consumed."""
    return rec.next_offsets(_records(spark, data_dir))


def resume_from_commits(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP_ID) -> DataFrame:
    """Where ``group_id`` resumes in each partition and how many records remain."""
    return rec.remaining_after_commits(
        _records(spark, data_dir), read_table(spark, data_dir, "offset_commits"), group_id
    )


def topic_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of record values per five-second interval of record time."""
    records = _records(spark, data_dir)
    lines = (
        records.filter(F.col("value").isNotNull())
        .select(*rec.RECORD_ID, "timestamp", "value")
        .join(rec.redelivered(records), rec.RECORD_ID, "left")
        .select("timestamp", decode_utf8(F.col("value")).alias("value"), F.coalesce("copies", F.lit(1)).alias("copies"))
    )
    return words.windowed_counts_of_copies(lines, "timestamp", WORD_COUNT_BATCH_SECONDS)


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a console preview prints: the first ten records of each one-minute batch.

    Records are ordered by partition and offset within a batch and shown with
    key and value as text.
    """
    batch = rec.interval_start(F.col("timestamp"), PREVIEW_BATCH_SECONDS).alias("batch_start")
    records = _records(spark, data_dir).select(batch, "partition", "offset", "key", "value")
    first = rec.first_rows_per_batch(records, "batch_start", ["partition", "offset"], PREVIEW_ROWS)
    return first.select(
        "batch_start",
        "row",
        "partition",
        "offset",
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
    )


_DISTINCT_RECORDS_SQL = """distinct_records AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", timestamp_type, headers
  FROM access_records
)"""

TOPIC_PREVIEW_SQL = f"""WITH {_DISTINCT_RECORDS_SQL}
SELECT "partition", "offset", {utf8_text('key')} AS key, {utf8_text('value')} AS value
FROM distinct_records"""

RECORD_METADATA_SQL = f"""WITH {_DISTINCT_RECORDS_SQL}
SELECT topic, "partition", "offset",
       CAST(coalesce(octet_length(key), -1) AS INTEGER) AS key_size,
       CAST(coalesce(octet_length(value), -1) AS INTEGER) AS value_size,
       "timestamp", timestamp_type,
       CAST(coalesce(len(headers), 0) AS INTEGER) AS header_count, headers
FROM distinct_records"""

BATCH_RECORD_COUNTS_SQL = f"""WITH {_DISTINCT_RECORDS_SQL}
SELECT {interval_start('"timestamp"', RECORD_COUNT_BATCH_SECONDS)} AS batch_start, count(*) AS records
FROM distinct_records GROUP BY 1"""

RESUME_POSITIONS_SQL = """SELECT topic, "partition", max("offset") + 1 AS next_offset
FROM access_records GROUP BY ALL"""

RESUME_FROM_COMMITS_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
bounds AS (SELECT topic, "partition", min("offset") AS first_offset FROM distinct_records GROUP BY ALL),
starts AS (
  SELECT b.topic, b."partition",
         greatest(coalesce(c.committed_offset, b.first_offset), b.first_offset) AS start_offset
  FROM bounds b LEFT JOIN offset_commits c
    ON c.group_id = '{DEFAULT_GROUP_ID}' AND c.topic = b.topic AND c."partition" = b."partition"
)
SELECT s."partition", s.start_offset,
       (SELECT count(*) FROM distinct_records r
         WHERE r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.start_offset) AS records
FROM starts s"""

TOPIC_WORD_COUNT_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
toks AS (
  SELECT {interval_start('"timestamp"', WORD_COUNT_BATCH_SECONDS)} AS batch_start,
         unnest({line_tokens(utf8_text('value'))}) AS word
  FROM distinct_records WHERE value IS NOT NULL
)
SELECT batch_start, word, count(*) AS count FROM toks GROUP BY ALL"""

CONSOLE_PREVIEW_SQL = f"""WITH {_DISTINCT_RECORDS_SQL},
ranked AS (
  SELECT {interval_start('"timestamp"', PREVIEW_BATCH_SECONDS)} AS batch_start, "partition", "offset", key, value
  FROM distinct_records
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY "partition", "offset") AS row FROM ranked
)
SELECT batch_start, CAST(row AS INTEGER) AS row, "partition", "offset", {utf8_text('key')} AS key,
       {utf8_text('value')} AS value
FROM numbered WHERE row <= {PREVIEW_ROWS}"""
