"""Streaming jobs end to end on small files: batch answers, restarts and replays."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtally.operators import clickstream as click_ops
from streamtally.plans import clickstream, topic
from streamtally.sinks.batch_output import committed_output
from streamtally.sources.text_files import read_text_files_stream
from streamtally.sources.topic import read_landed_records_stream, starting_offsets_from_positions
from streamtally.streaming.batches import start_per_batch
from streamtally.streaming.clickstream import ClickstreamCounterJob, RecordCountJob
from streamtally.streaming.words import (
    count_each_batch,
    running_totals,
    running_totals_with_state,
    sql_each_batch,
    write_each_batch,
)
from tests.compare import spark_rows


def _drop_text_file(directory: str, name: str, text: str, age: int) -> None:
    path = os.path.join(directory, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    stamp = time.time() - 1000 + age
    os.utime(path, (stamp, stamp))


def _collector(store: dict):
    def handle(batch, batch_id):
        store[batch_id] = {(r["word"], r[1]) for r in batch.collect()}

    return handle


def test_three_batches_per_batch_running_and_updates(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    for age, (name, text) in enumerate([("f0.txt", "a b a\n"), ("f1.txt", "b c\n")]):
        _drop_text_file(incoming, name, text, age)

    per_batch, complete, updates = {}, {}, {}

    def run_all():
        lines = read_text_files_stream(spark, incoming, max_files_per_trigger=1)
        queries = [
            start_per_batch(lines, count_each_batch(_collector(per_batch)), f"{scratch_dir}/ck1", available_now=True),
            start_per_batch(
                running_totals(lines), _collector(complete), f"{scratch_dir}/ck2",
                available_now=True, output_mode="complete",
            ),
            start_per_batch(
                running_totals_with_state(lines), _collector(updates), f"{scratch_dir}/ck3",
                available_now=True, output_mode="update",
            ),
        ]
        for query in queries:
            query.awaitTermination(120)
            assert query.exception() is None

    run_all()
    # Restart from the checkpoints after a third file arrives.
    _drop_text_file(incoming, "f2.txt", "a\n", 2)
    run_all()

    assert per_batch == {0: {("a", 2), ("b", 1)}, 1: {("b", 1), ("c", 1)}, 2: {("a", 1)}}
    assert complete[2] == {("a", 3), ("b", 2), ("c", 1)}
    assert updates == {0: {("a", 2), ("b", 1)}, 1: {("b", 2), ("c", 1)}, 2: {("a", 3)}}


def test_sql_on_each_batch_and_file_counts(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    _drop_text_file(incoming, "f0.txt", "x y x\n\n", 0)
    _drop_text_file(incoming, "f1.txt", "y\n", 1)
    results = {}

    def keep(result, batch_id):
        results[batch_id] = sorted((r["word"], r["total"]) for r in result.collect())

    lines = read_text_files_stream(spark, incoming)
    statement = "SELECT word, count(*) AS total FROM words GROUP BY word"
    query = start_per_batch(lines, sql_each_batch(statement, keep), f"{scratch_dir}/ck", available_now=True)
    query.awaitTermination(120)
    assert results == {0: [("", 1), ("x", 2), ("y", 1)], 1: [("y", 1)]}

    out = f"{scratch_dir}/per_file"
    handler = count_each_batch(write_each_batch(out, "file-word-count"), by=["file_name"])
    query = start_per_batch(lines, handler, f"{scratch_dir}/ck-files", available_now=True)
    query.awaitTermination(120)
    stored = committed_output(spark, out, "file_name string, word string, count long")
    counts = {(os.path.basename(r["file_name"]), r["word"]): r["count"] for r in stored.collect()}
    assert counts == {("f0.txt", "x"): 2, ("f0.txt", "y"): 1, ("f0.txt", ""): 1, ("f1.txt", "y"): 1}


def _land_topic_in_files(small_dir: str, target: str, parts: int, only: list[int] | None = None) -> None:
    table = pq.read_table(os.path.join(small_dir, "access_records.parquet"))
    os.makedirs(target, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in only if only is not None else range(parts):
        path = os.path.join(target, f"records-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def test_clickstream_job_equals_batch_job(spark, small_dir, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    _land_topic_in_files(small_dir, landed, 3)
    job = ClickstreamCounterJob(spark, f"{scratch_dir}/store", preview_rows=0, dedup="stream")
    query = job.start(read_landed_records_stream(spark, landed), f"{scratch_dir}/ck", available_now=True)
    query.awaitTermination(300)
    assert query.exception() is None

    stored_course = spark.read.parquet(os.path.join(small_dir, "course_counters.parquet"))
    stored_referrer = spark.read.parquet(os.path.join(small_dir, "referrer_counters.parquet"))
    streamed = set(spark_rows(job.counters(stored_course, stored_referrer))[1])
    batch = set(spark_rows(clickstream.clickstream_counters(spark, small_dir))[1])
    assert streamed == batch

    rejects = {(r["partition"], r["offset"]) for r in job.rejects().collect()}
    expected = {(r["partition"], r["offset"]) for r in clickstream.access_log_rejects(spark, small_dir).collect()}
    assert rejects == expected

    positions = set(spark_rows(job.saved_positions())[1])
    assert positions == set(spark_rows(topic.resume_positions(spark, small_dir))[1])
    first = job.saved_positions().selectExpr("topic", "partition", "0L AS first_offset")
    offsets = starting_offsets_from_positions(job.saved_positions(), first)
    assert offsets.startswith('{"course-access-log": {')


def test_replayed_batch_changes_no_counter(spark, small_dir, scratch_dir):
    records = spark.read.parquet(os.path.join(small_dir, "access_records.parquet"))
    job = ClickstreamCounterJob(spark, f"{scratch_dir}/store", preview_rows=0)
    job.process_batch(records, 0)
    empty = spark.createDataFrame([], "row_key string, clicks long")
    first = set(spark_rows(job.counters(empty, empty))[1])
    job.process_batch(records, 0)
    assert set(spark_rows(job.counters(empty, empty))[1]) == first
    total = sum(r[2] for r in first if r[0] == click_ops.COURSE_COUNTER)
    assert total == clickstream.clean_clicks(spark, small_dir).count()


def test_record_counts_resume_from_checkpoint(spark, small_dir, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    _land_topic_in_files(small_dir, landed, 3, only=[0, 1])
    job = RecordCountJob(spark, f"{scratch_dir}/counts")
    for run in range(2):
        query = job.start(read_landed_records_stream(spark, landed), f"{scratch_dir}/ck", available_now=True)
        query.awaitTermination(300)
        assert query.exception() is None
        if run == 0:
            # The third file arrives while the job is stopped.
            _land_topic_in_files(small_dir, landed, 3, only=[2])
    counts = job.counts().orderBy("batch_id").collect()
    assert [r["batch_id"] for r in counts] == [0, 1, 2]
    saved = set(spark_rows(job.saved_positions())[1])
    assert saved == set(spark_rows(topic.resume_positions(spark, small_dir))[1])
    records = spark.read.parquet(os.path.join(small_dir, "access_records.parquet"))
    total = records.select("topic", "partition", "offset").distinct().count()
    assert total < records.count()
    assert sum(r["records"] for r in counts) == total

    job.process_batch(records, 3)
    assert job.counts().groupBy().sum("records").first()[0] == total


def test_counters_resume_and_ignore_later_redeliveries(spark, small_dir, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    expected = {tuple(r) for r in click_ops.counter_deltas(spark.read.parquet(f"{small_dir}/access_records.parquet")).collect()}
    for run in range(3):
        # One more file arrives while the job is stopped; the last one holds every record again.
        if run < 2:
            _land_topic_in_files(small_dir, landed, 2, only=[run])
        else:
            again = f"{landed}/records-again.parquet"
            pq.write_table(pq.read_table(f"{small_dir}/access_records.parquet"), again)
        job = ClickstreamCounterJob(spark, f"{scratch_dir}/store", preview_rows=0)
        query = job.start(read_landed_records_stream(spark, landed), f"{scratch_dir}/ck", available_now=True)
        query.awaitTermination(300)
        assert query.exception() is None
    assert job.store.commits.committed().count() == 3
    assert set(spark_rows(job.store.totals())[1]) == expected

    # A new checkpoint reads the topic from its start; nothing counts twice.
    query = job.start(read_landed_records_stream(spark, landed), f"{scratch_dir}/new-ck", available_now=True)
    query.awaitTermination(300)
    assert set(spark_rows(job.store.totals())[1]) == expected


def test_click_totals_live_in_the_checkpoint(spark, small_dir, scratch_dir):
    """Totals survive a restart, ignore records that come again, and can be read without the increments."""
    from streamtally.streaming.counters import start_click_totals, stored_totals

    landed, changed = os.path.join(scratch_dir, "landed"), {}

    def keep(batch, batch_id):
        changed.update({(r["counter"], r["row_key"]): r["clicks"] for r in batch.collect()})

    for run in range(3):
        _land_topic_in_files(small_dir, landed, 2, only=[run]) if run < 2 else None
        if run == 2:
            pq.write_table(pq.read_table(f"{small_dir}/access_records.parquet"), f"{landed}/records-again.parquet")
        query = start_click_totals(read_landed_records_stream(spark, landed), f"{scratch_dir}/ck", keep, available_now=True)
        query.awaitTermination(300)
        assert query.exception() is None
    expected = {tuple(r) for r in click_ops.counter_deltas(spark.read.parquet(f"{small_dir}/access_records.parquet")).collect()}
    assert set(spark_rows(stored_totals(spark, f"{scratch_dir}/ck"))[1]) == expected
    assert {(*key, clicks) for key, clicks in changed.items()} == expected


def test_a_failed_write_leaves_the_table_as_it_was(spark, scratch_dir):
    from streamtally.sinks.catalog_tables import replace_table

    old = spark.createDataFrame([("a", 1)], "row_key string, clicks long")
    assert spark_rows(replace_table(old, "repaired_counters", scratch_dir))[1] == [("a", 1)]
    broken = old.withColumn("clicks", F.raise_error(F.lit("fails on purpose for this test")).cast("long"))
    with pytest.raises(Exception, match="fails on purpose"):
        replace_table(broken, "repaired_counters", scratch_dir)
    assert spark_rows(spark.table("repaired_counters"))[1] == [("a", 1)]
    replace_table(spark.createDataFrame([("b", 2)], old.schema), "repaired_counters", scratch_dir)
    assert spark_rows(spark.table("repaired_counters"))[1] == [("b", 2)]


def test_any_function_runs_on_each_batch_of_stored_lines(spark, small_dir):
    from streamtally.plans import text

    counted = text.per_batch_transform(spark, small_dir).groupBy("word").agg(F.sum("count").alias("total"))
    assert set(spark_rows(counted)[1]) == set(spark_rows(text.running_word_count(spark, small_dir))[1])
    lengths = text.per_batch_transform(spark, small_dir, lambda lines: lines.agg(F.count("*").alias("n")), "n long")
    assert lengths.agg(F.sum("n")).first()[0] == spark.read.parquet(f"{small_dir}/text_lines.parquet").count()


def test_replayed_word_counts_are_appended_once(spark, scratch_dir):
    from streamtally.sinks.batch_output import write_batch

    out = f"{scratch_dir}/out"
    counts = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count long")
    write_batch(counts, out, "word-counts", 0, "failed")
    for _ in range(2):
        write_each_batch(out, "word-counts")(counts, 0)
    stored = committed_output(spark, out, "word string, count long").collect()
    assert sorted((r["word"], r["count"]) for r in stored) == [("a", 2), ("b", 1)]


def test_attempt_that_died_before_commit_is_invisible(spark, scratch_dir):
    from streamtally.sinks.batch_output import write_batch
    from streamtally.sinks.counters import CounterStore

    store = CounterStore(spark, f"{scratch_dir}/store")
    deltas = spark.createDataFrame([("course", "a", 4)], "counter string, row_key string, clicks long")
    write_batch(deltas, store.deltas_path, "q", 0, "first-attempt")
    assert store.totals().count() == 0
    assert store.add_batch(deltas, "q", 0)
    assert set(spark_rows(store.totals())[1]) == {("course", "a", 4)}


def test_synced_word_table_equals_batch_upsert(spark, scratch_dir):
    from streamtally.operators.words import upsert_counts
    from streamtally.streaming.words import upsert_each_batch

    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    for age, (name, text) in enumerate([("f0.txt", "a b a\n"), ("f1.txt", "b c\n"), ("f2.txt", "a\n")]):
        _drop_text_file(incoming, name, text, age)
    # The stored table: a word to update, one stored twice, and one the stream never sees.
    table = {"rows": spark.createDataFrame([("a", 9), ("c", 7), ("c", 8), ("z", 1)], "word string, wordcount long")}

    def apply(rows, batch_id):
        totals = rows.select("word", F.col("wordcount").alias("total"))
        table["rows"] = spark.createDataFrame(upsert_counts(table["rows"], totals).collect(), "word string, wordcount long")

    lines = read_text_files_stream(spark, incoming, max_files_per_trigger=1)
    query = start_per_batch(
        running_totals(lines), upsert_each_batch(apply), f"{scratch_dir}/ck", available_now=True, output_mode="update"
    )
    query.awaitTermination(120)
    assert query.exception() is None
    assert sorted(map(tuple, table["rows"].collect())) == [("a", 3), ("b", 2), ("c", 1), ("c", 1), ("z", 1)]


def test_streamed_running_totals_equal_batch_totals(spark, small_dir, scratch_dir):
    from streamtally.plans import text

    landed = os.path.join(scratch_dir, "lines")
    stored = spark.read.parquet(os.path.join(small_dir, "text_lines.parquet"))
    stored.select("value").repartition(3).write.text(landed)
    final = {}

    def keep(batch, batch_id):
        final["rows"] = {tuple(r) for r in batch.collect()}

    lines = read_text_files_stream(spark, landed, max_files_per_trigger=1)
    query = start_per_batch(running_totals(lines), keep, f"{scratch_dir}/ck", available_now=True, output_mode="complete")
    query.awaitTermination(300)
    assert query.exception() is None
    assert final["rows"] == {tuple(r) for r in text.running_word_count(spark, small_dir).collect()}


def test_dedup_modes_agree_on_their_inputs(spark, small_dir, scratch_dir):
    records = spark.read.parquet(os.path.join(small_dir, "access_records.parquet"))
    empty = spark.createDataFrame([], "row_key string, clicks long")
    expected = {tuple(r) for r in click_ops.counter_deltas(records).select("counter", "row_key", "clicks").collect()}

    per_batch = ClickstreamCounterJob(spark, f"{scratch_dir}/batch", preview_rows=0)
    per_batch.process_batch(records.unionByName(records), 0)
    assert set(spark_rows(per_batch.counters(empty, empty))[1]) == expected

    trusting = ClickstreamCounterJob(spark, f"{scratch_dir}/none", preview_rows=0, dedup="none")
    trusting.process_batch(records.dropDuplicates(["topic", "partition", "offset"]), 0)
    assert set(spark_rows(trusting.counters(empty, empty))[1]) == expected


def test_numeric_looking_ids_stay_text(spark, scratch_dir):
    from streamtally.sinks.batch_output import BatchCommitLog, committed_output, new_attempt, write_batch

    path = f"{scratch_dir}/out"
    rows = spark.createDataFrame([("w", 1)], "word string, count long")
    write_batch(rows, path, "007", 3, "12e3")
    BatchCommitLog(spark, f"{path}/_commits").mark("007", 3, "12e3")
    stored = committed_output(spark, path, "word string, count long").collect()
    assert [(r["word"], r["query_id"], r["attempt"]) for r in stored] == [("w", "007", "12e3")]
    assert new_attempt()[0].isalpha()


def test_recent_ids_leave_the_state_and_copies_within_the_delay_count_once(spark, scratch_dir):
    """Made-up lines, one a minute for each of four hours; each hour's file holds copies of the hour before."""
    from datetime import datetime, timedelta

    schema = "topic string, partition int, offset long, value binary, timestamp timestamp"
    start, landed = datetime(2026, 3, 2), f"{scratch_dir}/landed"

    def hour(number: int) -> list[tuple]:
        minutes = [start + timedelta(minutes=60 * number + i) for i in range(60)]
        line = '{}\t1.2.3.4\t"GET /class/7.html HTTP/1.1"\t-\t200\t10\tpc\t0.100'
        return [("t", 0, 60 * number + i, line.format(at).encode(), at) for i, at in enumerate(minutes)]

    held = []
    for number in range(4):
        rows = hour(number) + (hour(number - 1)[30:] if number else [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landed)
        job = ClickstreamCounterJob(spark, f"{scratch_dir}/store", preview_rows=0, dedup="recent", redelivery_delay="1 hour")
        stream = spark.readStream.schema(schema).parquet(landed)
        query = job.start(stream, f"{scratch_dir}/ck", available_now=True)
        query.awaitTermination(300)
        assert query.exception() is None
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert spark_rows(job.store.totals())[1] == [("course", "20260302_class_7", 240)]
    assert max(held) < 240 and held[-1] <= held[1]
