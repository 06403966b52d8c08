"""Clickstream jobs over the access-log topic and the two stored counter tables.

Each job takes ``(spark, data_dir)``, reads the stored tables it needs from
``data_dir`` and returns a DataFrame without running an action. The topic is
read as landed records (``access_records``); the streaming form of the same
work lives in ``streamtally.streaming.clickstream``.

Next to each job is a DuckDB statement that states the same result over the
same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import clickstream as ops
from streamtally.operators.records import once_per_record
from streamtally.plans.common_sql import interval_start, utf8_text
from streamtally.sources.tables import read_table

ACCESS_RECORDS = "access_records"
COUNTER_DELTA_BATCH_SECONDS = 60


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCESS_RECORDS)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen click columns of every distinct record whose line parses."""
    return ops.parsed_clicks(_records(spark, data_dir))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record whose line does not parse, with the first failing field."""
    return ops.rejected_records(_records(spark, data_dir))


def clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed clicks that are not server errors and name a non-zero course."""
    return ops.clean_clicks(_records(spark, data_dir))


def daily_course_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean clicks each course got on each logged day."""
    return ops.daily_course_clicks(_records(spark, data_dir))


def daily_referrer_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks per logged day, referring host and course."""
    return ops.daily_referrer_clicks(_records(spark, data_dir))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct referrer of the parsed clicks with its host and click count."""
    return ops.referrer_hosts(_records(spark, data_dir))


def lookup_course_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored day-and-course counter of every key the clean clicks produce; 0 if unwritten."""
    keys = ops.course_counter_keys(_records(spark, data_dir))
    return ops.lookup_counters(keys, read_table(spark, data_dir, "course_counters"))


def lookup_referrer_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored day, host and course counter of every referred-click key; 0 if unwritten."""
    keys = ops.referrer_counter_keys(_records(spark, data_dir))
    return ops.lookup_counters(keys, read_table(spark, data_dir, "referrer_counters"))


def counter_deltas_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-minute interval of record time, the increments for both counter tables."""
    return ops.counter_deltas(_records(spark, data_dir), COUNTER_DELTA_BATCH_SECONDS).select(
        "batch_start", "counter", "row_key", "clicks"
    )


def clickstream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both counter tables after every clean click of the topic has been added."""
    stored = ops.stored_counters(
        read_table(spark, data_dir, "course_counters"), read_table(spark, data_dir, "referrer_counters")
    )
    return ops.counters_after_clicks(stored, _records(spark, data_dir))


def republish_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and raw line of every clean click, as text, ready to publish to a topic."""
    distinct = once_per_record(ops.clean_lines_as_text(_records(spark, data_dir)))
    return distinct.select("partition", "offset", "key", "value")


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per record date and reason, to watch the quality of the feed."""
    return ops.rejects_by_reason(_records(spark, data_dir))


def click_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks per record date and lag in days behind their logged date."""
    return ops.click_lateness(_records(spark, data_dir))


def write_daily_reports(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Parse the topic once, store its clean clicks by day, and write both daily reports from them.

    Returns the folder of each output. Every folder must be new; nothing
    stored is replaced. Later reports over chosen days read only those days'
    folders of the clean-click table.
    """
    out = out_dir.rstrip("/")
    paths = {
        "clean_clicks": f"{out}/clean_clicks",
        "daily_course_clicks": f"{out}/daily_course_clicks",
        "daily_referrer_clicks": f"{out}/daily_referrer_clicks",
    }
    ops.write_clean_clicks_by_day(_records(spark, data_dir), paths["clean_clicks"])
    clean = ops.read_clean_clicks_by_day(spark, paths["clean_clicks"])
    ops.daily_course_clicks_from_clean(clean).write.mode("errorifexists").parquet(paths["daily_course_clicks"])
    ops.daily_referrer_clicks_from_clean(clean).write.mode("errorifexists").parquet(paths["daily_referrer_clicks"])
    return paths


# Decoded and split lines, one row per stored record (copies included).
FIELDS_SQL = f"""
fields AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, line,
         string_split(line, chr(9)) AS f
  FROM (SELECT *, {utf8_text('value')} AS line FROM access_records)
),
pieces AS (
  SELECT *, f[1] AS time, f[2] AS ip, string_split(f[3], ' ') AS req, f[4] AS referrer,
         f[5] AS status_text, f[6] AS traffic_text, f[7] AS client,
         regexp_replace(f[8], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS rt_text
  FROM fields
),
typed AS (
  SELECT *, substr(req[1], 2) AS method, req[2] AS url,
         left(req[3], length(req[3]) - 1) AS protocol,
         string_split(req[2], '/')[2] AS course_type,
         CASE WHEN NOT ends_with(string_split(req[2], '/')[3], 'html') THEN string_split(req[2], '/')[3]
              WHEN strpos(string_split(req[2], '/')[3], '.') > 0
              THEN left(string_split(req[2], '/')[3],
                        length(string_split(req[2], '/')[3])
                        - length(string_split(string_split(req[2], '/')[3], '.')[-1]) - 1)
         END AS id_text,
         CASE WHEN status_text = '-' THEN 0
              WHEN regexp_full_match(status_text, '[+-]?[0-9]+') THEN try_cast(status_text AS INTEGER) END AS status,
         CASE WHEN regexp_full_match(traffic_text, '[+-]?[0-9]+') THEN try_cast(traffic_text AS INTEGER) END AS traffic,
         CASE WHEN regexp_full_match(rt_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(round(CAST(rt_text AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS response_time,
         regexp_replace(time, '[- :]', '', 'g') AS time_compact
  FROM pieces
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN try_cast(id_text AS INTEGER) END AS course_id,
         CASE
           WHEN value IS NULL THEN 'value'
           WHEN len(f) < 8 THEN 'fields'
           WHEN NOT coalesce(regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                             AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'time'
           WHEN len(req) < 3 OR coalesce(length(protocol) = 0, true) THEN 'request'
           WHEN course_type IS NULL
                OR NOT coalesce(regexp_full_match(id_text, '[+-]?[0-9]+') AND try_cast(id_text AS INTEGER) IS NOT NULL, false)
             THEN 'course'
           WHEN status IS NULL THEN 'status'
           WHEN traffic IS NULL THEN 'traffic'
           WHEN response_time IS NULL THEN 'response_time'
         END AS reason
  FROM typed
),
ok AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value, line, ip, time, time_compact, method, url,
         course_type, course_id, protocol, status, referrer, traffic, client, response_time
  FROM parsed WHERE reason IS NULL
),
clean AS (
  SELECT *, substr(time_compact, 1, 8) AS day,
         split_part(replace(referrer, '//', '/'), '/', 2) AS host
  FROM ok WHERE status <> 500 AND course_id <> 0
)"""

_CLICK_COLUMNS_SQL = (
    "ip, time, time_compact, method, url, course_type, course_id, protocol, status, "
    "referrer, traffic, client, response_time"
)

PARSE_ACCESS_LOG_SQL = f"""WITH {FIELDS_SQL}
SELECT "partition", "offset", {_CLICK_COLUMNS_SQL} FROM ok"""

ACCESS_LOG_REJECTS_SQL = f"""WITH {FIELDS_SQL}
SELECT DISTINCT "partition", "offset", line, reason FROM parsed WHERE reason IS NOT NULL"""

CLEAN_CLICKS_SQL = f"""WITH {FIELDS_SQL}
SELECT "partition", "offset", {_CLICK_COLUMNS_SQL} FROM clean"""

DAILY_COURSE_CLICKS_SQL = f"""WITH {FIELDS_SQL}
SELECT day, course_type, course_id, count(*) AS clicks FROM clean GROUP BY ALL"""

DAILY_REFERRER_CLICKS_SQL = f"""WITH {FIELDS_SQL}
SELECT day, host, course_type, course_id, count(*) AS clicks FROM clean WHERE host <> '' GROUP BY ALL"""

REFERRER_HOSTS_SQL = f"""WITH {FIELDS_SQL}
SELECT referrer, split_part(replace(referrer, '//', '/'), '/', 2) AS host, count(*) AS clicks
FROM ok GROUP BY referrer"""

_KEYS_SQL = """,
course_keys AS (
  SELECT DISTINCT day || '_' || course_type || '_' || CAST(course_id AS VARCHAR) AS row_key FROM clean
),
referrer_keys AS (
  SELECT DISTINCT day || '_' || host || '_' || course_type || '_' || CAST(course_id AS VARCHAR) AS row_key
  FROM clean WHERE host <> ''
)"""

LOOKUP_COURSE_COUNTERS_SQL = f"""WITH {FIELDS_SQL}{_KEYS_SQL}
SELECT k.row_key, coalesce(c.clicks, 0) AS clicks
FROM course_keys k LEFT JOIN course_counters c ON c.row_key = k.row_key"""

LOOKUP_REFERRER_COUNTERS_SQL = f"""WITH {FIELDS_SQL}{_KEYS_SQL}
SELECT k.row_key, coalesce(c.clicks, 0) AS clicks
FROM referrer_keys k LEFT JOIN referrer_counters c ON c.row_key = k.row_key"""

INCREMENTS_SQL = """,
increments AS (
  SELECT "timestamp", 'course' AS counter,
         day || '_' || course_type || '_' || CAST(course_id AS VARCHAR) AS row_key FROM clean
  UNION ALL
  SELECT "timestamp", 'referrer' AS counter,
         day || '_' || host || '_' || course_type || '_' || CAST(course_id AS VARCHAR) AS row_key
  FROM clean WHERE host <> ''
)"""

COUNTER_DELTAS_PER_BATCH_SQL = f"""WITH {FIELDS_SQL}{INCREMENTS_SQL}
SELECT {interval_start('"timestamp"', COUNTER_DELTA_BATCH_SECONDS)} AS batch_start, counter, row_key,
       count(*) AS clicks
FROM increments GROUP BY ALL"""

CLICKSTREAM_COUNTERS_SQL = f"""WITH {FIELDS_SQL}{INCREMENTS_SQL}
SELECT counter, row_key, sum(clicks)::BIGINT AS clicks FROM (
  SELECT 'course' AS counter, row_key, clicks FROM course_counters
  UNION ALL SELECT 'referrer', row_key, clicks FROM referrer_counters
  UNION ALL SELECT counter, row_key, 1 FROM increments
) GROUP BY ALL"""

REPUBLISH_CLEAN_LINES_SQL = f"""WITH {FIELDS_SQL}
SELECT "partition", "offset", {utf8_text('key')} AS key, line AS value FROM clean"""

_UTC_DATE_SQL = """DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER)"""

REJECTS_BY_REASON_SQL = f"""WITH {FIELDS_SQL},
rejected AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", reason FROM parsed WHERE reason IS NOT NULL)
SELECT {_UTC_DATE_SQL} AS record_date, reason, count(*) AS records FROM rejected GROUP BY ALL"""

CLICK_LATENESS_SQL = f"""WITH {FIELDS_SQL},
dated AS (
  SELECT {_UTC_DATE_SQL} AS record_date, CAST(substr(time, 1, 10) AS DATE) AS logged_date FROM clean
)
SELECT record_date, CAST(date_diff('day', logged_date, record_date) AS INTEGER) AS lag_days, count(*) AS clicks
FROM dated GROUP BY ALL"""
