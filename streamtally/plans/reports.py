"""Report jobs over the access-log topic and the stored counters, each with its check statement for DuckDB."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import reports as ops
from streamtally.operators.clickstream import COURSE_COUNTER, REFERRER_COUNTER, add_to_counters, stored_counters
from streamtally.plans.clickstream import ACCESS_RECORDS, CLICKSTREAM_COUNTERS_SQL, FIELDS_SQL, INCREMENTS_SQL
from streamtally.plans.common_sql import utf8_text
from streamtally.session import shared_folder, streaming_session
from streamtally.sinks.catalog_tables import replace_table
from streamtally.sources.tables import read_table, table_path
from streamtally.streaming.counters import start_click_totals, stored_totals

BATCH_SECONDS = 60
COUNTER_TABLES = {COURSE_COUNTER: "course_counters", REFERRER_COUNTER: "referrer_counters"}


def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_counters(read_table(spark, data_dir, "course_counters"), read_table(spark, data_dir, "referrer_counters"))


def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which referring hosts bring visits on each day, and how much those visitors look at."""
    return ops.traffic_sources(read_table(spark, data_dir, ACCESS_RECORDS))


def service_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, server errors, bytes and response times per hour and course type."""
    return ops.service_quality(read_table(spark, data_dir, ACCESS_RECORDS))


def course_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten most clicked courses, with their rank on the day before."""
    return ops.course_ranking(read_table(spark, data_dir, "course_counters"), read_table(spark, data_dir, ACCESS_RECORDS))


def counter_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both counter tables with every day that the topic still holds in full counted anew, and stored in their place.

    The repaired counters become the catalog tables ``course_counters`` and
    ``referrer_counters``; those change only once all repaired rows are written.
    """
    folder = f"{shared_folder(spark)}/counters"
    path = f"{folder}/recount-{uuid.uuid4().hex}"
    ops.recounted_counters(_counters(spark, data_dir), read_table(spark, data_dir, ACCESS_RECORDS)).write.parquet(path)
    repaired = spark.read.parquet(path)
    for counter, table in COUNTER_TABLES.items():
        replace_table(repaired.filter(F.col("counter") == counter).select("row_key", "clicks"), table, folder)
    return repaired


def counter_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both counter tables as a stored snapshot that has absorbed the topic's clicks.

    A stream over the topic keeps each counter's clicks as state, so no list of
    increments grows with its batches. The snapshot adds the state to the
    stored values; ``last_batch`` is the start of the last one-minute batch absorbed.
    """
    session = streaming_session(spark)
    run = f"{shared_folder(spark)}/counters/stream-{uuid.uuid4().hex}"
    records = read_table(spark, data_dir, ACCESS_RECORDS)
    # Written as a pattern, since a stream takes a table of one file only that way.
    stream = session.readStream.schema(records.schema).parquet(table_path(data_dir, f"{{{ACCESS_RECORDS}}}"))
    start_click_totals(stream, f"{run}/checkpoint", available_now=True).awaitTermination()
    last = records.agg(F.floor(F.unix_seconds(F.max("timestamp")) / BATCH_SECONDS) * BATCH_SECONDS).first()[0]
    totals = _counters(session, data_dir)
    if last is not None:
        totals = add_to_counters(totals, stored_totals(session, f"{run}/checkpoint"))
    totals.withColumn("last_batch", F.timestamp_seconds(F.lit(last).cast("long"))).write.parquet(f"{run}/snapshot")
    return spark.read.parquet(f"{run}/snapshot")


def client_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests each client address sends in its busiest ten minutes, to tell crawlers from people."""
    return ops.client_peaks(read_table(spark, data_dir, ACCESS_RECORDS))


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visitors who first came on a day come back on each later day."""
    return ops.returning_visitors(read_table(spark, data_dir, ACCESS_RECORDS))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which search terms bring visitors to which courses, from the search pages that refer them."""
    return ops.search_terms(read_table(spark, data_dir, ACCESS_RECORDS))


def related_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten other courses that each course's visitors look at most, to recommend them."""
    return ops.related_courses(read_table(spark, data_dir, ACCESS_RECORDS))


TRAFFIC_SOURCES_SQL = f"""WITH {FIELDS_SQL},
timed AS (SELECT *, CAST(time AS TIMESTAMP) AS moment FROM clean),
marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER visitor > INTERVAL 30 MINUTE, true) AS starts
  FROM timed WINDOW visitor AS (PARTITION BY ip ORDER BY moment, "partition", "offset")
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY ip ORDER BY moment, "partition", "offset") AS visit FROM marked
),
visits AS (
  SELECT ip, visit, count(*) AS clicks, any_value(day) FILTER (starts) AS day, any_value(host) FILTER (starts) AS host
  FROM numbered GROUP BY ip, visit
)
SELECT v.day, v.host, count(*) FILTER (n.starts) AS visits,
       count(*) FILTER (n.starts AND v.clicks = 1) AS single_click_visits, count(*) AS clicks,
       count(DISTINCT (n.course_type, n.course_id)) AS courses
FROM numbered n JOIN visits v USING (ip, visit) GROUP BY v.day, v.host"""

SERVICE_QUALITY_SQL = f"""WITH {FIELDS_SQL},
placed AS (
  SELECT left(time_compact, 10) AS hour, course_type, status, traffic, response_time,
         row_number() OVER (PARTITION BY left(time_compact, 10), course_type ORDER BY response_time) AS place,
         count(*) OVER (PARTITION BY left(time_compact, 10), course_type) AS n
  FROM ok
)
SELECT hour, course_type, count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       sum(traffic)::BIGINT AS bytes, min(response_time) FILTER (place * 2 >= n) AS median_response,
       min(response_time) FILTER (place * 100 >= n * 95) AS p95_response
FROM placed GROUP BY hour, course_type"""

COURSE_RANKING_SQL = f"""WITH counters AS ({CLICKSTREAM_COUNTERS_SQL}),
dated AS (
  SELECT left(row_key, 8) AS day, try_strptime(left(row_key, 8), '%Y%m%d')::DATE AS date, substr(row_key, 10) AS course, clicks
  FROM counters WHERE counter = 'course' AND clicks >= 1 AND regexp_matches(row_key, '^[0-9]{{8}}_')
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY date ORDER BY clicks DESC) AS INTEGER) AS rank FROM dated WHERE date IS NOT NULL
)
SELECT r.day, r.rank, r.course, r.clicks, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.course = r.course AND p.date = r.date - 1 WHERE r.rank <= 10"""

COUNTER_RECOUNT_SQL = f"""WITH {FIELDS_SQL}{INCREMENTS_SQL},
span AS (
  SELECT max(low) AS low, max(high) AS high FROM (
    SELECT min(epoch_us("timestamp")) AS low, max(epoch_us("timestamp")) AS high FROM access_records GROUP BY topic, "partition"
  )
),
stored AS (
  SELECT 'course' AS counter, row_key, clicks FROM course_counters
  UNION ALL SELECT 'referrer', row_key, clicks FROM referrer_counters
),
counted AS (SELECT counter, row_key, count(*) AS clicks FROM increments GROUP BY ALL),
merged AS (
  SELECT counter, row_key, s.clicks AS stored, c.clicks AS counted,
         coalesce(regexp_matches(row_key, '^[0-9]{{8}}_')
           AND epoch_us(try_strptime(left(row_key, 8), '%Y%m%d')) BETWEEN low AND high, false) AS whole
  FROM stored s FULL JOIN counted c USING (counter, row_key) CROSS JOIN span
)
SELECT counter, row_key, coalesce(stored, 0) AS stored_clicks, CASE WHEN whole THEN coalesce(counted, 0) ELSE stored END AS clicks
FROM merged WHERE whole OR stored IS NOT NULL"""

COUNTER_COMPACTION_SQL = f"""SELECT *, (
  SELECT to_timestamp(max(epoch_us("timestamp")) // {BATCH_SECONDS * 1_000_000} * {BATCH_SECONDS}) FROM access_records
) AS last_batch FROM ({CLICKSTREAM_COUNTERS_SQL})"""


CLIENT_PEAKS_SQL = f"""WITH {FIELDS_SQL},
ahead AS (
  SELECT ip, CAST(time AS TIMESTAMP) AS t, count(*) OVER (
    PARTITION BY ip ORDER BY CAST(time AS TIMESTAMP) RANGE BETWEEN CURRENT ROW AND INTERVAL 599 SECOND FOLLOWING
  ) AS n FROM ok
)
SELECT ip, count(*) AS requests, max(n) AS peak_requests, to_timestamp(epoch(min_by(t, (-n, t)))) AS peak_start
FROM ahead GROUP BY ip"""

RETURNING_VISITORS_SQL = f"""WITH {FIELDS_SQL},
days AS (SELECT DISTINCT ip, day, strptime(day, '%Y%m%d')::DATE AS date FROM clean),
first_days AS (SELECT *, min(date) OVER (PARTITION BY ip) AS first_date, min(day) OVER (PARTITION BY ip) AS first_day FROM days)
SELECT first_day, CAST(date - first_date AS INTEGER) AS days_later, count(*) AS visitors FROM first_days GROUP BY ALL"""

SEARCH_TERMS_SQL = f"""WITH {FIELDS_SQL},
raw AS (
  SELECT ip, course_type, course_id, replace(substr(list_filter(
    string_split(regexp_extract(referrer, '^[^?]*\\?([^#]*)', 1), '&'), lambda p: starts_with(p, 'q='))[1], 3), '+', ' ') AS q
  FROM clean
),
bytes AS (
  SELECT *, unhex(array_to_string(list_transform(regexp_extract_all(q, '%[0-9A-Fa-f]{{2}}|[^%]+|%'),
    lambda t: CASE WHEN regexp_full_match(t, '%[0-9A-Fa-f]{{2}}') THEN upper(t[2:3]) ELSE hex(t) END), '')) AS term_bytes
  FROM raw WHERE q <> ''
),
terms AS (SELECT ip, course_type, course_id, trim({utf8_text('term_bytes')}, ' ') AS term FROM bytes)
SELECT term, course_type, course_id, count(*) AS clicks, count(DISTINCT ip) AS visitors FROM terms WHERE term <> '' GROUP BY ALL"""

RELATED_COURSES_SQL = f"""WITH {FIELDS_SQL},
seen AS (SELECT DISTINCT ip, course_type, course_id FROM clean),
courses AS (SELECT course_type, course_id, count(*) AS visitors FROM seen GROUP BY ALL),
pairs AS (
  SELECT a.course_type, a.course_id, b.course_type AS other_type, b.course_id AS other_id, count(*) AS shared_visitors
  FROM seen a JOIN seen b ON a.ip = b.ip AND (a.course_type, a.course_id) <> (b.course_type, b.course_id) GROUP BY ALL
),
ranked AS (
  SELECT p.*, c.visitors AS other_visitors, CAST(row_number() OVER (
    PARTITION BY p.course_type, p.course_id ORDER BY shared_visitors DESC, c.visitors DESC, other_type, other_id
  ) AS INTEGER) AS rank
  FROM pairs p JOIN courses c ON c.course_type = p.other_type AND c.course_id = p.other_id
)
SELECT course_type, course_id, rank, other_type, other_id, shared_visitors, other_visitors FROM ranked WHERE rank <= 10"""
