"""Every job equals its DuckDB check statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from streamtally.operators.reports import related_courses
from streamtally.plans import activity, clickstream, reports, text, topic
from streamtally.sources.tables import read_table
from tests.compare import assert_same_rows

JOBS = [
    (clickstream, "parse_access_log"),
    (clickstream, "access_log_rejects"),
    (clickstream, "clean_clicks"),
    (clickstream, "daily_course_clicks"),
    (clickstream, "daily_referrer_clicks"),
    (clickstream, "referrer_hosts"),
    (clickstream, "lookup_course_counters"),
    (clickstream, "lookup_referrer_counters"),
    (clickstream, "counter_deltas_per_batch"),
    (clickstream, "clickstream_counters"),
    (clickstream, "republish_clean_lines"),
    (clickstream, "rejects_by_reason"),
    (clickstream, "click_lateness"),
    (reports, "traffic_sources"),
    (reports, "service_quality"),
    (reports, "course_ranking"),
    (reports, "counter_recount"),
    (reports, "counter_compaction"),
    (reports, "client_peaks"),
    (reports, "returning_visitors"),
    (reports, "search_terms"),
    (reports, "related_courses"),
    (topic, "topic_preview"),
    (topic, "record_metadata"),
    (topic, "batch_record_counts"),
    (topic, "resume_positions"),
    (topic, "resume_from_commits"),
    (topic, "topic_word_count"),
    (topic, "console_preview"),
    (activity, "key_lines_by_field"),
    (activity, "blocklist_filter"),
    (activity, "keyless_lines"),
    (text, "text_line_tokens"),
    (text, "socket_word_count"),
    (text, "word_counts_append"),
    (text, "file_word_count"),
    (text, "sql_word_count"),
    (text, "running_word_count"),
    (text, "word_total_updates"),
    (text, "sliding_window_word_count"),
    (text, "decode_agent_events"),
    (text, "agent_word_count"),
    (text, "split_existing_words"),
    (text, "word_totals_scan"),
    (text, "word_totals_bulk_update"),
    (text, "word_totals_sync"),
    (text, "word_totals_continued"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[name for _, name in JOBS])
def test_job_matches_its_sql(spark, medium_dir, module, name):
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    rows = assert_same_rows(job(spark, medium_dir), medium_dir, sql)
    assert rows > 0


@pytest.mark.parametrize("paired", [0, 3])
def test_related_courses_are_the_same_however_visitors_are_counted(spark, small_dir, paired):
    related = related_courses(read_table(spark, small_dir, "access_records"), paired=paired)
    assert assert_same_rows(related, small_dir, reports.RELATED_COURSES_SQL) > 0


def test_flagship_counts_every_clean_click(spark, medium_dir):
    """Daily course clicks add up to the number of clean clicks."""
    daily = clickstream.daily_course_clicks(spark, medium_dir)
    clean = clickstream.clean_clicks(spark, medium_dir)
    assert daily.groupBy().sum("clicks").first()[0] == clean.count()


def test_parsed_and_rejected_records_cover_the_topic(spark, medium_dir):
    """Every distinct record is either parsed or rejected, never both."""
    parsed = clickstream.parse_access_log(spark, medium_dir).select("partition", "offset")
    rejected = clickstream.access_log_rejects(spark, medium_dir).select("partition", "offset")
    records = topic.topic_preview(spark, medium_dir).select("partition", "offset")
    assert parsed.join(rejected, ["partition", "offset"]).count() == 0
    assert parsed.count() + rejected.count() == records.count()


SESSION_SENSITIVE = ["parse_access_log", "access_log_rejects", "counter_deltas_per_batch", "batch_record_counts",
                     "click_lateness", "rejects_by_reason", "sliding_window_word_count", "traffic_sources",
                     "course_ranking", "counter_recount", "counter_compaction", "client_peaks", "returning_visitors"]


@pytest.mark.parametrize("setting,value", [("spark.sql.session.timeZone", "America/New_York"),
                                           ("spark.sql.ansi.enabled", "false")])
def test_results_do_not_depend_on_session_settings(spark, small_dir, setting, value):
    previous = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        for module, name in JOBS:
            if name in SESSION_SENSITIVE:
                sql = getattr(module, name.upper() + "_SQL")
                assert_same_rows(getattr(module, name)(spark, small_dir), small_dir, sql)
    finally:
        spark.conf.set(setting, previous)
