"""Text lines from files dropped into a watched folder, from a socket, or from agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from streamtally.functions.text import decode_utf8, trim_control

AGENT_EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), False),
        StructField("received_at", TimestampType(), False),
        StructField(
            "headers", ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())]))
        ),
        StructField("body", BinaryType(), False),
    ]
)


def read_text_files_stream(spark: SparkSession, directory: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of every file in ``directory``, new files oldest first, ``max_files_per_trigger`` per batch.

    Files already present when the query starts are read too. Each line comes
    with the file it came from and that file's modification time. A restarted
    query skips files its checkpoint has already seen.
    """
    stream = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("latestFirst", "false")
        .load(directory)
    )
    return stream.select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )


def read_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Backfill: the same lines, read once as a table."""
    return spark.read.format("text").load(directory).select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited lines from a TCP socket, stamped with their arrival time.

    A socket cannot replay, so a restarted query loses what arrived while it
    was down; land the lines in files or a topic where that matters.
    """
    stream = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
    )
    return stream.select("value", F.col("timestamp").alias("arrived_at"))


def read_agent_events_stream(spark: SparkSession, directory: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Events that log-collection agents landed as Parquet files, pushed or polled alike."""
    return (
        spark.readStream.schema(AGENT_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(directory)
    )


def agent_event_text(events: DataFrame) -> DataFrame:
    """Agent events as text lines: body decoded as UTF-8 and trimmed at both ends."""
    return events.select("event_id", "received_at", trim_control(decode_utf8(F.col("body"))).alias("value"))


def agent_events_from_records(records: DataFrame) -> DataFrame:
    """Agent events delivered through a topic, in the shape agents land them in files.

    The record value is the body and the record time the receipt time; header
    values are decoded as UTF-8. ``event_id`` is the offset, unique within a
    partition, and ``partition`` is kept so that the pair identifies an event.
    """
    headers = F.transform(
        "headers", lambda h: F.struct(h["key"].alias("key"), decode_utf8(h["value"]).alias("value"))
    )
    return records.select(
        "partition",
        F.col("offset").alias("event_id"),
        F.col("timestamp").alias("received_at"),
        headers.alias("headers"),
        F.coalesce(F.col("value"), F.lit(b"").cast("binary")).alias("body"),
    )
