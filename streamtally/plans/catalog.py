"""Every stored-table job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamtally.plans import activity, clickstream, reports, text, topic

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "clickstream_counters": clickstream.clickstream_counters,
    "parse_access_log": clickstream.parse_access_log,
    "access_log_rejects": clickstream.access_log_rejects,
    "clean_clicks": clickstream.clean_clicks,
    "daily_course_clicks": clickstream.daily_course_clicks,
    "daily_referrer_clicks": clickstream.daily_referrer_clicks,
    "referrer_hosts": clickstream.referrer_hosts,
    "lookup_course_counters": clickstream.lookup_course_counters,
    "lookup_referrer_counters": clickstream.lookup_referrer_counters,
    "counter_deltas_per_batch": clickstream.counter_deltas_per_batch,
    "republish_clean_lines": clickstream.republish_clean_lines,
    "rejects_by_reason": clickstream.rejects_by_reason,
    "click_lateness": clickstream.click_lateness,
    "traffic_sources": reports.traffic_sources,
    "service_quality": reports.service_quality,
    "course_ranking": reports.course_ranking,
    "counter_recount": reports.counter_recount,
    "counter_compaction": reports.counter_compaction,
    "client_peaks": reports.client_peaks,
    "returning_visitors": reports.returning_visitors,
    "search_terms": reports.search_terms,
    "related_courses": reports.related_courses,
    "topic_preview": topic.topic_preview,
    "record_metadata": topic.record_metadata,
    "batch_record_counts": topic.batch_record_counts,
    "resume_from_commits": topic.resume_from_commits,
    "resume_positions": topic.resume_positions,
    "topic_word_count": topic.topic_word_count,
    "console_preview": topic.console_preview,
    "key_lines_by_field": activity.key_lines_by_field,
    "keyless_lines": activity.keyless_lines,
    "blocklist_filter": activity.blocklist_filter,
    "line_tokens": text.text_line_tokens,
    "socket_word_count": text.socket_word_count,
    "file_word_count": text.file_word_count,
    "sql_word_count": text.sql_word_count,
    "running_word_count": text.running_word_count,
    "word_total_updates": text.word_total_updates,
    "sliding_window_word_count": text.sliding_window_word_count,
    "decode_agent_events": text.decode_agent_events,
    "agent_word_count": text.agent_word_count,
    "split_existing_words": text.split_existing_words,
    "word_totals_scan": text.word_totals_scan,
    "word_totals_bulk_update": text.word_totals_bulk_update,
    "word_totals_sync": text.word_totals_sync,
    "word_totals_continued": text.word_totals_continued,
    "word_counts_append": text.word_counts_append,
    "per_batch_transform": text.per_batch_transform,
}
