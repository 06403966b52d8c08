"""Streaming word counts against the same counts over stored lines: windows, continued totals, several micro-batches."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Observation

from streamtally.operators import words as ops
from streamtally.plans import text
from streamtally.streaming.batches import start_per_batch
from streamtally.streaming.words import running_totals_with_state, sliding_window_counts
from tests.compare import assert_same_rows, spark_rows

LINES = "arrived_at timestamp, value string"


@pytest.fixture()
def several_files(spark, small_dir, scratch_dir):
    """The small tables, with the text lines in three files instead of one, so that intervals span micro-batches."""
    target = os.path.join(scratch_dir, "tables")
    os.makedirs(target)
    shutil.copy(f"{small_dir}/word_totals.parquet", target)
    spark.read.parquet(f"{small_dir}/text_lines.parquet").repartition(3).write.parquet(f"{target}/text_lines.parquet")
    return target


def _land(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("mode", ["complete", "update"])
def test_sliding_windows_over_three_batches(spark, scratch_dir, mode):
    from datetime import datetime, timedelta

    start, landed, latest = datetime(2026, 3, 2, 12), f"{scratch_dir}/lines", {}

    def keep(batch, batch_id):
        rows = {(r["window_start"], r["window_end"], r["word"]): r["count"] for r in batch.collect()}
        if mode == "complete":
            latest.clear()
        latest.update(rows)

    # The last batch is older than the others: no line is late.
    for batch in (["a b a", "b"], ["a", ""], ["a late line"]):
        offset = 0 if "late" in batch[0] else 25
        _land(spark, landed, [(start + timedelta(seconds=offset + 7 * i), line) for i, line in enumerate(batch)])
        lines = spark.readStream.schema(LINES).parquet(landed)
        query = start_per_batch(
            sliding_window_counts(lines, "arrived_at"), keep, f"{scratch_dir}/ck", available_now=True, output_mode=mode
        )
        query.awaitTermination(120)
        assert query.exception() is None
    stored = ops.sliding_word_counts(spark.read.parquet(landed), "arrived_at", 30, 10)
    assert {(*key, count) for key, count in latest.items()} == set(spark_rows(stored)[1])


def test_totals_start_from_stored_ones_and_survive_a_restart(spark, scratch_dir):
    from datetime import datetime

    landed, batches = f"{scratch_dir}/lines", []
    stored = spark.createDataFrame([("a", 100), ("b", 5), ("b", 7), ("never", 3)], "word string, wordcount long")
    for line in ("a b a", "b c", "a"):
        _land(spark, landed, [(datetime(2026, 3, 2), line)] * 2)
        lines = spark.readStream.schema(LINES).parquet(landed)
        totals = running_totals_with_state(lines, stored=stored)
        query = start_per_batch(
            totals, lambda batch, _: batches.append({tuple(r) for r in batch.collect()}), f"{scratch_dir}/ck",
            available_now=True, output_mode="update",
        )
        query.awaitTermination(120)
        assert query.exception() is None
    seen = [batch for batch in batches if batch]
    assert seen == [{("a", 104), ("b", 9)}, {("b", 11), ("c", 2)}, {("a", 106)}]


def test_a_frequent_word_reaches_its_state_as_few_rows():
    import pyarrow as pa

    from streamtally.streaming.words import _counted

    batches = [pa.RecordBatch.from_pydict({"word": ["the"] * 1000 + ["end"]})] * 50
    assert [row for batch in _counted(iter(batches)) for row in batch.to_pylist()] == [
        {"word": "the", "count": 50_000},
        {"word": "end", "count": 50},
    ]


def test_counts_over_several_micro_batches(spark, several_files):
    one_file = {"maxFilesPerTrigger": "1"}
    appended = text.word_counts_append(spark, several_files, one_file)
    assert set(spark_rows(appended)[1]) == set(spark_rows(text.socket_word_count(spark, several_files))[1])
    assert appended.count() == appended.select("batch_start", "word").distinct().count()
    batches = text._streamed(spark, several_files, "lines", lambda lines: lines.select("line_id"), "line_id long", one_file)
    assert batches.select("batch_id").distinct().count() == 3
    continued = set(spark_rows(text.word_totals_continued(spark, several_files, one_file))[1])
    assert continued == set(spark_rows(text.word_totals_continued(spark, several_files))[1])


def test_running_totals_in_blocks_of_any_length(spark, small_dir):
    """Short blocks make many words cross them."""
    counts = ops.windowed_word_counts(spark.read.parquet(f"{small_dir}/text_lines.parquet"), "arrived_at", 5)
    for seconds in (60, 86_400 * 400):
        totals = ops.cumulative_totals(counts, seconds)
        assert assert_same_rows(totals, small_dir, text.WORD_TOTAL_UPDATES_SQL) > 0


def test_a_scan_reports_its_row_count(spark, small_dir):
    found = Observation()
    rows = text.word_totals_scan(spark, small_dir, 50, found).collect()
    assert found.get["rows"] == len(rows) > 0
