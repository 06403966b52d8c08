"""Readers for the access-log topic, live from Kafka or landed as files.

Both readers return the same columns: ``topic``, ``partition``, ``offset``,
``key``, ``value``, ``timestamp``, ``timestamp_type`` and ``headers``, so every
operator runs unchanged on either. The Kafka connector must be on the
classpath (``spark-sql-kafka-0-10``); landed records need nothing extra.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType(), False),
        StructField("partition", IntegerType(), False),
        StructField("offset", LongType(), False),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("timestamp", TimestampType(), False),
        StructField("timestamp_type", IntegerType(), False),
        StructField(
            "headers",
            ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())])),
            True,
        ),
    ]
)

RECORD_COLUMNS = [field.name for field in RECORD_SCHEMA.fields]


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        F.col("timestampType").alias("timestamp_type"), "headers",
    )


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    include_headers: bool = True,
) -> dict[str, str]:
    """Reader options subscribing to exactly ``topic`` (a comma list subscribes to each)."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "includeHeaders": str(include_headers).lower(),
        "failOnDataLoss": "true",
    }


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the topic's records, from ``earliest``, ``latest`` or saved positions.

    Offsets are tracked in the query's checkpoint, so a restarted query resumes
    where it stopped; ``starting_offsets`` applies only to a new checkpoint.
    """
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _kafka_records(reader.load())


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """Read a range of the topic as a table, for backfills and checks."""
    options = kafka_options(bootstrap_servers, topic, starting_offsets)
    options["endingOffsets"] = ending_offsets
    return _kafka_records(spark.read.format("kafka").options(**options).load())


def read_landed_records_stream(
    spark: SparkSession,
    directory: str,
    max_files_per_trigger: int | None = 1,
    file_pattern: str | None = None,
) -> DataFrame:
    """Stream topic records landed as Parquet files in ``directory``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each batch.
    ``file_pattern`` keeps only matching file names, so one folder may hold
    several tables.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(directory).select(*RECORD_COLUMNS)


EARLIEST = -2


def starting_offsets_from_positions(positions: DataFrame, first_offsets: DataFrame) -> str | None:
    """``startingOffsets`` JSON from saved next positions ``(topic, partition, next_offset)``.

    The reader wants every partition of the topic named, so the caller passes
    them all with the smallest offset that each still holds (``topic``,
    ``partition``, ``first_offset``). A partition without a saved position, or
    with one whose records have expired, starts at the earliest offset. Both
    tables hold one row per partition, which bounds what the driver receives.
    """
    known = first_offsets.join(positions, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        F.when(F.col("next_offset") >= F.col("first_offset"), F.col("next_offset")).otherwise(EARLIEST).alias("start"),
    )
    offsets: dict[str, dict[str, int]] = {}
    for row in known.toLocalIterator():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start"])
    return json.dumps(offsets, sort_keys=True) if offsets else None


def starting_offsets_from_commits(commits: DataFrame, group_id: str, first_offsets: DataFrame) -> str | None:
    """``startingOffsets`` JSON from a consumer group's committed offsets.

    See ``starting_offsets_from_positions`` for ``first_offsets`` and for
    partitions that the group never committed. No checkpoint is needed to
    resume this way; the job saves the next positions after each batch (see
    ``streaming.clickstream.RecordCountJob``).
    """
    positions = commits.filter(F.col("group_id") == F.lit(group_id)).select(
        "topic", "partition", F.col("committed_offset").alias("next_offset")
    )
    return starting_offsets_from_positions(positions, first_offsets)
