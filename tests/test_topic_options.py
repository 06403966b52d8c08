"""Topic reader and writer settings (the transport itself needs a broker)."""

from __future__ import annotations
from streamtally.sources.topic import RECORD_COLUMNS, kafka_options


def test_reader_subscribes_to_the_given_topic_from_earliest():
    options = kafka_options("broker-1:9092,broker-2:9092", "course-access-log")
    assert options["subscribe"] == "course-access-log"
    assert options["startingOffsets"] == "earliest"
    assert options["includeHeaders"] == "true"
    assert options["kafka.bootstrap.servers"] == "broker-1:9092,broker-2:9092"


def test_record_columns_match_the_stored_topic(spark, small_dir):
    import os

    stored = spark.read.parquet(os.path.join(small_dir, "access_records.parquet"))
    assert stored.columns == RECORD_COLUMNS
