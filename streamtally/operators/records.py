"""Operators over topic records: identity, projections, metadata and offsets.

A topic record has the columns a Kafka consumer sees: ``topic``, ``partition``,
``offset``, ``key`` and ``value`` (binary), ``timestamp``, ``timestamp_type``
and ``headers``. A record is identified by ``(topic, partition, offset)``; an
at-least-once delivery can hand over the same record twice, and every count in
this package counts a record once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8

RECORD_ID = ["topic", "partition", "offset"]


def once_per_record(records: DataFrame) -> DataFrame:
    """Keep one copy of each record.

    Redelivered copies are identical rows, and every other column here is
    derived from the stored row alone, so a ``distinct`` over the record id
    and those columns keeps exactly one row per record. Unlike a
    ``dropDuplicates`` on the id, it runs as a hash aggregate with a map-side
    partial step, and its shuffle hashes on the full row, so a partition that
    holds a large share of the topic still spreads evenly over tasks. Select
    only the columns a consumer needs first, so the shuffle carries narrow rows.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return records.distinct()


def redelivered(records: DataFrame) -> DataFrame:
    """Ids of the records that are stored more than once, with their number of ``copies``.

    Reads and shuffles ids only. Few records come twice, so the result is small
    next to the topic; Spark checks its size before it broadcasts it.
    """
    return records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def once_with_payload(records: DataFrame) -> DataFrame:
    """One copy of each record, keys and values included, without shuffling those that are stored once.

    The payloads of redelivered records alone meet in a shuffle; all others go
    straight from the scan to the result.
    """
    repeated = redelivered(records).select(*RECORD_ID)
    single = records.join(repeated, RECORD_ID, "left_anti")
    return single.unionByName(records.join(repeated, RECORD_ID, "left_semi").distinct())


def interval_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``.

    Stands in for the processing-time batch a record would have fallen into.
    """
    return F.window(ts, f"{seconds} seconds").start


def decoded_records(records: DataFrame) -> DataFrame:
    """Position, key and value of each record, key and value as UTF-8 text.

    Invalid byte sequences become U+FFFD; NULL keys and values stay NULL.
    """
    return records.select(
        "partition",
        "offset",
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
    )


def topic_preview(records: DataFrame) -> DataFrame:
    """Each distinct record's position with its key and value as text."""
    return decoded_records(once_with_payload(records.select(*RECORD_ID, "key", "value")))


def record_metadata(records: DataFrame) -> DataFrame:
    """Metadata of each distinct record: position, sizes, time and headers.

    Sizes are byte lengths, -1 for a NULL key or value, as a consumer reports
    them. ``header_count`` is 0 for NULL headers.
    """
    sized = records.select(
        *RECORD_ID,
        F.coalesce(F.octet_length("key"), F.lit(-1)).alias("key_size"),
        F.coalesce(F.octet_length("value"), F.lit(-1)).alias("value_size"),
        "timestamp",
        "timestamp_type",
        "headers",
    )
    return once_per_record(sized).select(
        *RECORD_ID,
        "key_size",
        "value_size",
        "timestamp",
        "timestamp_type",
        F.when(F.col("headers").isNull(), F.lit(0)).otherwise(F.size("headers")).alias("header_count"),
        "headers",
    )


def next_offsets(records: DataFrame) -> DataFrame:
    """Next position to commit per topic partition: one past its largest offset.

    ``max`` ignores repeated deliveries, so no deduplication is needed; the
    partial aggregate leaves one row per partition and task to shuffle.
    """
    return records.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("next_offset"))


def remaining_after_commits(
    records: DataFrame,
    commits: DataFrame,
    group_id: str,
) -> DataFrame:
    """Where a consumer group resumes in each partition, and what is left to read.

    ``start_offset`` is the group's committed offset, raised to the smallest
    offset present when the commit is missing or older than the retained
    records (the ``earliest`` reset policy). ``records`` counts the distinct
    records at or after ``start_offset``; 0 when the commit lies past the end.

    The commits of one group hold one row per partition, so the join side is
    as small as the partition count; Spark's size-checked broadcast picks it.
    """
    group_commits = commits.filter(F.col("group_id") == F.lit(group_id)).select(
        "topic", "partition", "committed_offset"
    )
    positioned = records.select("topic", "partition", "offset").join(
        group_commits, ["topic", "partition"], "left"
    )
    # A record counts when it lies at or after the commit; with no commit every
    # record counts. Copies share an offset, so distinct offsets count records.
    after_commit = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    per_partition = positioned.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("committed_offset").alias("committed_offset"),
        F.count_distinct(F.when(after_commit, F.col("offset"))).alias("records"),
    )
    return per_partition.select(
        "partition",
        F.greatest(F.coalesce("committed_offset", "first_offset"), F.col("first_offset")).alias("start_offset"),
        "records",
    )


def batch_record_counts(records: DataFrame, batch_seconds: int = 10) -> DataFrame:
    """Number of distinct records per non-empty interval of record time.

    Tombstones (NULL values) count like any other record.
    """
    distinct = once_per_record(records.select(*RECORD_ID, "timestamp"))
    return distinct.groupBy(interval_start(F.col("timestamp"), batch_seconds).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("records")
    )


def first_rows_per_batch(rows: DataFrame, batch: str, order: list[str], n: int) -> DataFrame:
    """The first ``n`` different rows of each batch by ``order``: what a console preview prints.

    Copies share a rank, so they need no deduplication before. The filter on
    the rank lets every task keep only its own first ranks of each batch before
    the shuffle, so a large batch never gathers in one task.
    """
    ranked = rows.withColumn("row", F.dense_rank().over(Window.partitionBy(batch).orderBy(*order)))
    return ranked.filter(F.col("row") <= F.lit(n)).distinct()
