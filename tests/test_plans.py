"""Shapes of the physical plans: JVM-only expressions, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from streamtally.plans import clickstream, text, topic
from streamtally.plans.catalog import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


#: Keeps explicit state per word, which Spark offers in Python only.
STATEFUL_JOBS = {"word_totals_continued"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - STATEFUL_JOBS))
def test_jobs_run_without_python(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_record_dedup_is_a_hash_aggregate(spark, small_dir):
    plan = _plan(clickstream.daily_course_clicks(spark, small_dir))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_parse_reads_only_the_columns_it_needs(spark, small_dir):
    plan = _plan(clickstream.daily_course_clicks(spark, small_dir))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in plan


def test_both_counter_tables_come_from_one_scan_of_the_topic(spark, small_dir):
    plan = _plan(clickstream.clickstream_counters(spark, small_dir))
    assert plan.count("access_records.parquet") == 1


def test_word_table_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(text.word_totals_scan(spark, small_dir))
    assert "GreaterThanOrEqual(wordcount,100)" in plan


# Hash shuffles each job needs: record dedup plus one grouping for the topic
# counts; one grouping for word counts; one more for the running window.
SHUFFLES = {
    "daily_course_clicks": 2,
    "daily_referrer_clicks": 2,
    "clickstream_counters": 2,
    "counter_deltas_per_batch": 2,
    "referrer_hosts": 2,
    "lookup_course_counters": 1,
    "running_word_count": 1,
    "socket_word_count": 1,
    "resume_positions": 1,
}


@pytest.mark.parametrize("name", sorted(SHUFFLES))
def test_hash_shuffles_per_job(spark, small_dir, name):
    assert _plan(JOBS[name](spark, small_dir)).count("Exchange hashpartitioning") == SHUFFLES[name]


def test_sizes_are_taken_before_the_dedup(spark, small_dir):
    plan = topic.record_metadata(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    dedup = [line for line in plan.splitlines() if "Aggregate [" in line][-1]
    assert "offset#" in dedup and " value#" not in dedup and " key#" not in dedup


def _final_plan(df) -> str:
    """The plan as it was run, with every change made at run time."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_running_totals_read_the_text_once(spark, small_dir):
    plan = _final_plan(text.word_total_updates(spark, small_dir))
    assert "ReusedExchange" in plan and plan.count("FileScan parquet") == 1


def test_sliding_windows_do_not_group_copies_of_counts(spark, small_dir):
    plan = _plan(text.sliding_window_word_count(spark, small_dir))
    assert plan.count("HashAggregate(") == 2  # the count of words per slice, before and after its shuffle


def test_no_window_spans_all_batches_of_a_word(spark, small_dir):
    windows = [line for line in _plan(text.word_total_updates(spark, small_dir)).splitlines() if "Window [" in line]
    assert len(windows) == 2
    assert all("block#" in line for line in windows)


def test_a_preview_reads_the_topic_once_and_keeps_first_ranks_before_the_shuffle(spark, small_dir):
    plan = _plan(topic.console_preview(spark, small_dir))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
    assert plan.index("WindowGroupLimit", plan.index("Exchange hashpartitioning")) > 0


def _shuffled_payloads(df) -> list[int]:
    """Rows that each shuffle of record values wrote, from the plan as it was run."""
    df.collect()
    written = []

    def visit(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return visit(node.plan())
        if kind == "ShuffleExchangeExec" and " value#" in f" {node.output().mkString(' ')}":
            written.append(node.metrics().apply("shuffleRecordsWritten").value())
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    visit(df._jdf.queryExecution().executedPlan())
    return written


def test_payloads_of_records_stored_once_are_not_shuffled(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/access_records.parquet")
    repeated = records.groupBy("topic", "partition", "offset").count().filter("count > 1").agg({"count": "sum"}).first()[0]
    assert 0 < repeated < records.count() / 10
    assert _shuffled_payloads(topic.topic_word_count(spark, small_dir)) == []
    # Copies that one task reads are already one row there.
    assert 0 < sum(_shuffled_payloads(topic.topic_preview(spark, small_dir))) <= repeated
