"""Ready-made streaming applications over landed files."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from streamtally.sources.topic import starting_offsets_from_commits

KEYED_SCHEMA = "line_id long, arrived_at timestamp, value string"


def test_starting_offsets_name_every_partition(spark):
    # Positions made up for the test: partition 1 was never committed, and what follows 2's commit has expired.
    commits = spark.createDataFrame(
        [("stats", "log", 0, 70), ("stats", "log", 2, 5), ("other", "log", 1, 9)],
        "group_id string, topic string, partition int, committed_offset long",
    )
    first = spark.createDataFrame([("log", 0, 10), ("log", 1, 10), ("log", 2, 10)], "topic string, partition int, first_offset long")
    assert json.loads(starting_offsets_from_commits(commits, "stats", first)) == {"log": {"0": 70, "1": -2, "2": -2}}
    assert json.loads(starting_offsets_from_commits(commits, "none", first)) == {"log": {"0": -2, "1": -2, "2": -2}}
    assert starting_offsets_from_commits(commits, "stats", first.limit(0)) is None


def test_agent_events_from_topic_records(spark):
    from datetime import datetime

    from streamtally.sources.text_files import agent_event_text, agent_events_from_records

    # Records made up for the test: one with a header and a tab-wrapped body, one tombstone.
    records = spark.createDataFrame(
        [
            ("agents", 0, 5, None, b"\tx y\r\n", datetime(2026, 3, 2), 0, [("host", b"agent-01")]),
            ("agents", 1, 5, None, None, datetime(2026, 3, 2), 0, None),
        ],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, "
        "timestamp_type int, headers array<struct<key:string,value:binary>>",
    )
    events = agent_events_from_records(records)
    rows = agent_event_text(events).orderBy("event_id", "value").collect()
    assert sorted(r["value"] for r in rows) == ["", "x y"]
    assert events.filter("partition = 0").first()["headers"][0]["value"] == "agent-01"
