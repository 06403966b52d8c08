"""Whole-line parsing, rejects and cleaning on small records built here."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from streamtally.operators import clickstream as ops

SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
# A made-up access-log line; the tests derive broken variants from it.
GOOD = '2026-03-02 00:09:06\t10.0.0.1\t"GET /class/12.html HTTP/1.1"\thttps://a.example.com/s?q=1\t200\t512\tpc\t1.005'


def _records(spark, lines):
    ts = datetime(2026, 3, 2, 0, 9, 7)
    rows = [
        ("t", 0, i, b"k", None if line is None else line.encode("utf-8"), ts) for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_good_line_gives_thirteen_columns(spark):
    row = ops.parsed_clicks(_records(spark, [GOOD])).first().asDict()
    assert row == {
        "partition": 0,
        "offset": 0,
        "ip": "10.0.0.1",
        "time": "2026-03-02 00:09:06",
        "time_compact": "20260302000906",
        "method": "GET",
        "url": "/class/12.html",
        "course_type": "class",
        "course_id": 12,
        "protocol": "HTTP/1.1",
        "status": 200,
        "referrer": "https://a.example.com/s?q=1",
        "traffic": 512,
        "client": "pc",
        "response_time": 1.01,
    }


def test_reject_reasons_follow_field_order(spark):
    fields = GOOD.split("\t")

    def with_field(i, text):
        changed = list(fields)
        changed[i] = text
        return "\t".join(changed)

    lines = {
        None: "value",
        "a\tb": "fields",
        with_field(0, "2026-02-30 00:00:00"): "time",
        with_field(2, '"GET /class/1'): "request",
        with_field(2, '"GET /class/1 X'): "request",
        with_field(2, '"GET /class/list HTTP/1.1"'): "course",
        with_field(4, " 200"): "status",
        with_field(5, "-"): "traffic",
        with_field(7, "fast"): "response_time",
        with_field(0, "junk").replace("\t200\t", "\t2.0\t"): "time",
    }
    got = ops.rejected_records(_records(spark, list(lines))).orderBy("offset").collect()
    assert [r["reason"] for r in got] == list(lines.values())
    assert got[0]["line"] is None


def test_extra_fields_are_ignored_and_invalid_bytes_replaced(spark):
    # A made-up line with a stray invalid byte in the address and a ninth field.
    raw = GOOD.replace("10.0.0.1", "\udcff10.0.0.1") + "\textra"
    records = spark.createDataFrame(
        [("t", 0, 0, None, raw.encode("utf-8", "surrogateescape"), datetime(2026, 3, 2))], SCHEMA
    )
    row = ops.parsed_clicks(records).first()
    assert row["ip"] == "�10.0.0.1" and row["response_time"] == 1.01


def test_clean_clicks_drop_only_500_and_course_zero(spark):
    fields = GOOD.split("\t")
    variants = []
    for status in ["-", "404", "502", "500"]:
        changed = list(fields)
        changed[4] = status
        variants.append("\t".join(changed))
    variants.append(GOOD.replace("/class/12.html", "/class/0"))
    variants.append(GOOD.replace("/class/12.html", "/class/-3"))
    clean = ops.clean_clicks(_records(spark, variants)).orderBy("offset").collect()
    assert [(r["status"], r["course_id"]) for r in clean] == [(0, 12), (404, 12), (502, 12), (200, -3)]


def test_copies_count_once(spark):
    records = _records(spark, [GOOD])
    twice = records.unionByName(records)
    daily = ops.daily_course_clicks(twice).collect()
    assert [(r["day"], r["course_type"], r["course_id"], r["clicks"]) for r in daily] == [("20260302", "class", 12, 1)]


def test_counters_add_to_stored_values(spark):
    stored_course = spark.createDataFrame([("20260302_class_12", 20), ("20260301_class_9", 5)], "row_key string, clicks long")
    stored_referrer = spark.createDataFrame([], "row_key string, clicks long")
    records = _records(spark, [GOOD, GOOD.replace("https://a.example.com/s?q=1", "-")])
    result = ops.add_to_counters(ops.stored_counters(stored_course, stored_referrer), ops.counter_deltas(records))
    got = {(r["counter"], r["row_key"]): r["clicks"] for r in result.collect()}
    assert got == {
        ("course", "20260302_class_12"): 22,
        ("course", "20260301_class_9"): 5,
        ("referrer", "20260302_a.example.com_class_12"): 1,
    }


def test_lookup_reports_zero_for_unwritten_keys(spark):
    keys = spark.createDataFrame([("20260304_lab_31",), ("20260304_class_31",)], "row_key string")
    counters = spark.createDataFrame([("20260304_class_31", 30)], "row_key string, clicks long")
    got = {r["row_key"]: r["clicks"] for r in ops.lookup_counters(keys, counters).collect()}
    assert got == {"20260304_lab_31": 0, "20260304_class_31": 30}


def test_parse_runs_once_per_row(spark):
    """The reject filter stays above the parse, so the scan filter holds no parse."""
    plan = ops.clean_clicks(_records(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("makeValid") == 1


def test_clean_clicks_stored_by_day_give_the_same_daily_counts(spark, small_dir, scratch_dir):
    import os

    from pyspark.sql import functions as F

    records = spark.read.parquet(os.path.join(small_dir, "access_records.parquet"))
    path = os.path.join(scratch_dir, "clean_by_day")
    ops.write_clean_clicks_by_day(records, path)
    stored = ops.read_clean_clicks_by_day(spark, path)
    one_day = stored.filter(F.col("day") == "20260303")
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString()
    from_table = {tuple(r) for r in ops.daily_course_clicks_from_clean(stored).collect()}
    direct = {tuple(r) for r in ops.daily_course_clicks(records).collect()}
    assert from_table == direct


def test_large_day_is_split_over_files(spark, scratch_dir):
    import os

    good = GOOD if isinstance(GOOD, str) else GOOD.decode()
    records = _records(spark, [good] * 4000)
    # Small targets stand for a day that exceeds the advisory size many times.
    settings = {"advisoryPartitionSizeInBytes": "8k", "coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", value)
    try:
        ops.write_clean_clicks_by_day(records, f"{scratch_dir}/days")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    (day,) = [d for d in os.listdir(f"{scratch_dir}/days") if d.startswith("day=")]
    assert len([f for f in os.listdir(f"{scratch_dir}/days/{day}") if f.endswith(".parquet")]) > 1
    assert ops.read_clean_clicks_by_day(spark, f"{scratch_dir}/days").count() == 4000


def test_upsert_replaces_and_counter_store_adds(spark):
    from streamtally.operators import words

    stored = spark.createDataFrame([("a", 2), ("b", 1)], "word string, wordcount long")
    batch = spark.createDataFrame([("b", 2), ("c", 1)], "word string, total long")
    assert {tuple(r) for r in words.upsert_counts(stored, batch).collect()} == {("a", 2), ("b", 2), ("c", 1)}
    assert {tuple(r) for r in words.replace_stored_counts(stored, batch).collect()} == {("a", 2), ("b", 2)}
    counters = stored.selectExpr("'course' AS counter", "word AS row_key", "wordcount AS clicks")
    deltas = batch.selectExpr("'course' AS counter", "word AS row_key", "total AS clicks")
    added = {(r["row_key"], r["clicks"]) for r in ops.add_to_counters(counters, deltas).collect()}
    assert added == {("a", 2), ("b", 3), ("c", 1)}


def test_sliding_windows_hold_a_row_three_times(spark):
    from streamtally.operators import words

    lines = spark.createDataFrame([(datetime(2026, 3, 2, 0, 0, 10), "w")], "arrived_at timestamp, value string")
    starts = sorted(r["window_start"] for r in words.sliding_word_counts(lines, "arrived_at", 30, 10).collect())
    assert starts == [datetime(2026, 3, 1, 23, 59, 50), datetime(2026, 3, 2, 0, 0, 0), datetime(2026, 3, 2, 0, 0, 10)]


@pytest.mark.parametrize("block_seconds", [7, 10, 60, 86_400])
def test_sliding_windows_equal_a_plain_count(spark, block_seconds):
    from streamtally.operators import words

    first = datetime(2026, 3, 1, 23, 58)
    lines = [(first + timedelta(seconds=i * i % 241), f"w{i % 3} w{i % 7}") for i in range(60)]
    expected = Counter()
    for at, value in lines:
        slice_start = at - timedelta(seconds=at.second % 10)
        expected.update((slice_start - timedelta(seconds=back), word) for back in (0, 10, 20, 30) for word in value.split(" "))
    table = spark.createDataFrame(lines, "arrived_at timestamp, value string")
    found = words.sliding_word_counts(table, "arrived_at", 40, 10, block_seconds=block_seconds).collect()
    assert len(found) == len(expected)
    assert {(r["window_start"], r["word"]): r["count"] for r in found} == expected
    assert {r["window_end"] - r["window_start"] for r in found} == {timedelta(seconds=40)}


def test_counts_exclude_lines_bad_only_in_fields_they_do_not_read(spark):
    bad_traffic = GOOD.replace("\t512\t", "\t-\t")
    bad_response = GOOD.replace("\t1.005", "\tslow")
    records = _records(spark, [GOOD, bad_traffic, bad_response])
    assert [r["clicks"] for r in ops.daily_course_clicks(records).collect()] == [1]
    assert ops.counter_deltas(records).groupBy().sum("clicks").first()[0] == 2


def test_daily_reports_from_one_parse_equal_the_direct_jobs(spark, small_dir, scratch_dir):
    import os

    from streamtally.plans import clickstream

    paths = clickstream.write_daily_reports(spark, small_dir, os.path.join(scratch_dir, "reports"))
    for name in ("daily_course_clicks", "daily_referrer_clicks"):
        stored = spark.read.parquet(paths[name])
        direct = getattr(clickstream, name)(spark, small_dir)
        assert {tuple(r) for r in stored.select(*direct.columns).collect()} == {tuple(r) for r in direct.collect()}


def test_fail_mode_stops_on_a_bad_line_and_passes_good_ones(spark):
    import pytest

    good = _records(spark, [GOOD, GOOD])
    parsed = ops.parse_records(good, ["course_id"], on_error="fail")
    assert parsed.filter(F.col("reject_reason").isNull()).count() == 2
    bad = _records(spark, [GOOD, "junk"])
    with pytest.raises(Exception, match="unparsable access-log line at partition 0 offset 1: fields"):
        ops.parse_records(bad, ["course_id"], on_error="fail").filter(F.col("reject_reason").isNull()).count()
