"""Clickstream operators: parse access-log records, clean them and count clicks.

The flow is narrow until the first count: ``parse_records`` decodes and splits
each line and derives one ``reject_reason`` over all fields; ``parsed_clicks``
and ``rejected_records`` split on it. Cleaning is a filter. Every count first
narrows rows to the columns it needs, then keeps one copy per record id, then
groups, so the only wide shuffle carries a few short columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions import access_log as log
from streamtally.functions.text import decode_utf8
from streamtally.operators.records import RECORD_ID, interval_start, once_per_record

CLICK_COLUMNS = [
    "ip",
    "time",
    "time_compact",
    "method",
    "url",
    "course_type",
    "course_id",
    "protocol",
    "status",
    "referrer",
    "traffic",
    "client",
    "response_time",
]

# Reject reasons, in the order the fields are checked.
REJECT_REASONS = ["value", "fields", "time", "request", "course", "status", "traffic", "response_time"]

SERVER_ERROR_STATUS = 500
COURSE_COUNTER = "course"
REFERRER_COUNTER = "referrer"


ON_ERROR_MODES = ("reject", "fail")


def parse_records(records: DataFrame, columns: list[str] | None = None, on_error: str = "reject") -> DataFrame:
    """Add the thirteen click columns, ``line`` and ``reject_reason`` to records.

    ``line`` is the value decoded as UTF-8 with U+FFFD for invalid bytes.
    ``reject_reason`` is NULL for a line that parses, else the first failing
    field in the order of ``REJECT_REASONS``. Click columns of a rejected line
    are undefined. Fields after the eighth are ignored.

    ``columns`` limits the parsed columns returned (the record's own columns
    other than ``value`` and ``reject_reason`` always come back); every field
    is still checked.

    ``on_error="fail"`` makes the job fail on the first line that does not
    parse, naming its position and reason, instead of marking it for the
    rejects table; the check runs inside the tasks.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    fields = F.split(F.col("line"), log.FIELD_SEPARATOR)

    def field(i: int) -> Column:
        return F.get(F.col("_fields"), i)

    staged = records.withColumn("line", decode_utf8(F.col("value"))).withColumn("_fields", fields)
    staged = staged.withColumn("_request", log.request_tokens(field(2)))
    staged = staged.withColumns(
        {
            "time": field(0),
            "ip": field(1),
            "method": log.request_method(F.col("_request")),
            "url": log.request_url(F.col("_request")),
            "protocol": log.request_protocol(F.col("_request")),
            "referrer": field(3),
            "status": log.status_code(field(4)),
            "traffic": log.traffic_bytes(field(5)),
            "client": field(6),
            "response_time": log.response_seconds(field(7)),
        }
    )
    staged = staged.withColumns(
        {
            "time_compact": log.log_time_to_compact(F.col("time")),
            "course_type": log.course_type(F.col("url")),
            "course_id": log.course_id(F.col("url")),
        }
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("value"))
        .when(F.size("_fields") < F.lit(log.FIELD_COUNT), F.lit("fields"))
        .when(~log.valid_log_time(F.col("time")), F.lit("time"))
        .when(
            (F.size("_request") < F.lit(3)) | F.coalesce(F.length("protocol") == F.lit(0), F.lit(True)),
            F.lit("request"),
        )
        .when(F.col("course_type").isNull() | F.col("course_id").isNull(), F.lit("course"))
        .when(F.col("status").isNull(), F.lit("status"))
        .when(F.col("traffic").isNull(), F.lit("traffic"))
        .when(F.col("response_time").isNull(), F.lit("response_time"))
    )
    if on_error == "fail":
        failure = F.raise_error(
            F.concat(
                F.lit("unparsable access-log line at partition "), F.col("partition").cast("string"),
                F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), reason,
            )
        )
        reason = F.when(reason.isNotNull(), failure.cast("string"))
    parsed = staged.withColumn("reject_reason", reason)
    if columns is None:
        kept = [*records.columns, "line", *CLICK_COLUMNS]
    else:
        kept = [c for c in records.columns if c != "value"] + list(columns)
    return materialize_columns(parsed.select(*dict.fromkeys([*kept, "reject_reason"])))


def materialize_columns(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once before later filters.

    Without this, the optimizer pushes a filter on a derived column (such as
    ``reject_reason``) below the projection that derives it, inlining the
    whole parse into the filter once per use. Passing the row through a
    one-element ``inline`` keeps the filter above the parse.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parsed_clicks(records: DataFrame) -> DataFrame:
    """One parsed click per distinct record whose line parses."""
    parsed = parse_records(records.select(*RECORD_ID, "value"), CLICK_COLUMNS)
    return once_per_record(parsed.filter(F.col("reject_reason").isNull()).select(*RECORD_ID, *CLICK_COLUMNS)).drop(
        "topic"
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """One row per distinct record whose line does not parse, with its reason."""
    parsed = parse_records(records.select(*RECORD_ID, "value"), ["line"]).filter(F.col("reject_reason").isNotNull())
    return once_per_record(parsed.select(*RECORD_ID, "line", "reject_reason")).select(
        "partition", "offset", "line", F.col("reject_reason").alias("reason")
    )


def is_clean(status: str = "status", course: str = "course_id") -> Column:
    """Not a server error (status 500 only) and a non-zero course id."""
    return (F.col(status) != F.lit(SERVER_ERROR_STATUS)) & (F.col(course) != F.lit(0))


# Parsed columns that counting needs: the day, the course, the referrer and
# the status that cleaning tests.
KEY_COLUMNS = ["time_compact", "course_type", "course_id", "referrer", "status"]


def clean_parsed(records: DataFrame, carry: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Parsed lines (not yet deduplicated) that are clean clicks.

    ``carry`` names record columns to keep besides the record id; ``columns``
    the parsed columns to return (default: those counting needs).
    """
    narrow = records.select(*dict.fromkeys([*RECORD_ID, "value", *(carry or [])]))
    wanted = list(dict.fromkeys([*(columns or KEY_COLUMNS), "status", "course_id"]))
    return parse_records(narrow, wanted).filter(F.col("reject_reason").isNull() & is_clean())


def clean_clicks(records: DataFrame) -> DataFrame:
    """Distinct parsed clicks that are not server errors and have a course id."""
    return once_per_record(clean_parsed(records, columns=CLICK_COLUMNS).select(*RECORD_ID, *CLICK_COLUMNS)).drop(
        "topic"
    )


def with_day_and_host(clicks: DataFrame) -> DataFrame:
    """Add the logged ``day`` and the referring ``host`` to parsed clicks."""
    return clicks.withColumns(
        {"day": log.compact_to_day(F.col("time_compact")), "host": log.referrer_host(F.col("referrer"))}
    )


def with_row_keys(clicks: DataFrame) -> DataFrame:
    """Add both counter row keys to clicks that carry ``day``, ``host``, type and id."""
    return clicks.withColumns(
        {
            "course_key": log.course_row_key(F.col("day"), F.col("course_type"), F.col("course_id")),
            "referrer_key": log.referrer_row_key(
                F.col("day"), F.col("host"), F.col("course_type"), F.col("course_id")
            ),
        }
    )


def with_click_keys(clicks: DataFrame) -> DataFrame:
    """Add ``day``, ``host`` and both counter row keys to parsed clicks."""
    return with_row_keys(with_day_and_host(clicks))


def daily_course_clicks(records: DataFrame) -> DataFrame:
    """Clean clicks per logged day, course type and course id.

    The day is that of the logged time, so a late line counts on its own day.
    A hot course is collapsed by the partial aggregate before the shuffle.
    """
    keyed = with_click_keys(clean_parsed(records))
    distinct = once_per_record(keyed.select(*RECORD_ID, "day", "course_type", "course_id"))
    return distinct.groupBy("day", "course_type", "course_id").agg(F.count(F.lit(1)).alias("clicks"))


def daily_referrer_clicks(records: DataFrame) -> DataFrame:
    """Clean clicks per logged day, referring host, course type and course id.

    Clicks whose referrer yields no host are skipped.
    """
    keyed = with_click_keys(clean_parsed(records)).filter(F.col("host") != F.lit(""))
    distinct = once_per_record(keyed.select(*RECORD_ID, "day", "host", "course_type", "course_id"))
    return distinct.groupBy("day", "host", "course_type", "course_id").agg(F.count(F.lit(1)).alias("clicks"))


def referrer_hosts(records: DataFrame) -> DataFrame:
    """Each distinct referrer of the parsed clicks, its host and its click count.

    Counted before any status or course filter.
    """
    parsed = parse_records(records.select(*RECORD_ID, "value"), ["referrer"]).filter(F.col("reject_reason").isNull())
    distinct = once_per_record(parsed.select(*RECORD_ID, "referrer"))
    return distinct.groupBy("referrer").agg(F.count(F.lit(1)).alias("clicks")).select(
        "referrer", log.referrer_host(F.col("referrer")).alias("host"), "clicks"
    )


def counter_increments(keyed_clicks: DataFrame) -> DataFrame:
    """One ``(counter, row_key)`` row per counter a clean click increments.

    Every clean click increments its course counter; one with a referring host
    also increments its referrer counter. Both counters come out of one pass,
    so both tables are fed by a single shuffle.
    """
    course = F.struct(F.lit(COURSE_COUNTER).alias("counter"), F.col("course_key").alias("row_key"))
    referrer = F.struct(F.lit(REFERRER_COUNTER).alias("counter"), F.col("referrer_key").alias("row_key"))
    targets = F.when(F.col("host") == F.lit(""), F.array(course)).otherwise(F.array(course, referrer))
    return keyed_clicks.select("*", F.inline(targets))


def click_increments(records: DataFrame, batch_seconds: int | None = None) -> DataFrame:
    """One ``(counter, row_key)`` row per counter a distinct clean click increments.

    With ``batch_seconds`` each row also carries ``batch_start``, the
    epoch-aligned interval of the record timestamp that stands in for the
    micro-batch the streaming job would have seen the record in.
    """
    dated = with_day_and_host(clean_parsed(records, carry=["timestamp"] if batch_seconds is not None else None))
    columns = [*RECORD_ID, "day", "host", "course_type", "course_id"]
    if batch_seconds is not None:
        dated = dated.withColumn("batch_start", interval_start(F.col("timestamp"), batch_seconds))
        columns.append("batch_start")
    # The dedup shuffle carries the short key parts; the row-key strings, which
    # repeat day, type and id, are built after it.
    return counter_increments(with_row_keys(once_per_record(dated.select(*columns))))


def counter_deltas(records: DataFrame, batch_seconds: int | None = None) -> DataFrame:
    """Click increments per counter row key, optionally per interval of record time."""
    groups = (["batch_start"] if batch_seconds is not None else []) + ["counter", "row_key"]
    increments = click_increments(records, batch_seconds)
    return increments.groupBy(*groups).agg(F.count(F.lit(1)).alias("clicks"))


def counters_after_clicks(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Stored counters plus every distinct clean click of ``records``.

    Each click contributes a row of 1 to the same grouped sum that adds the
    stored values, so counting and adding share one shuffle; the partial
    aggregate collapses a hot key before it.
    """
    ones = click_increments(records).select("counter", "row_key", F.lit(1).cast("long").alias("clicks"))
    return add_to_counters(stored, ones)


def batch_counter_deltas(clean_batch: DataFrame) -> DataFrame:
    """Increments of one micro-batch of distinct clean clicks, per counter row key."""
    keyed = with_click_keys(clean_batch).select("host", "course_key", "referrer_key")
    return counter_increments(keyed).groupBy("counter", "row_key").agg(F.count(F.lit(1)).alias("clicks"))


def stored_counters(course_counters: DataFrame, referrer_counters: DataFrame) -> DataFrame:
    """Both stored counter tables as one ``(counter, row_key, clicks)`` table."""
    return course_counters.select(F.lit(COURSE_COUNTER).alias("counter"), "row_key", "clicks").unionByName(
        referrer_counters.select(F.lit(REFERRER_COUNTER).alias("counter"), "row_key", "clicks")
    )


def add_to_counters(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Counters after adding deltas: stored value (0 when absent) plus the deltas.

    A union and one grouped sum, so neither side is broadcast and neither side's
    size matters; stored keys without deltas keep their value.
    """
    return (
        stored.select("counter", "row_key", "clicks")
        .unionByName(deltas.select("counter", "row_key", "clicks"))
        .groupBy("counter", "row_key")
        .agg(F.sum("clicks").alias("clicks"))
    )


def lookup_counters(keys: DataFrame, counters: DataFrame) -> DataFrame:
    """Stored clicks for every key, 0 for keys never written (never NULL).

    ``keys`` holds distinct ``row_key`` values; ``counters`` holds at most one
    row per ``row_key``.
    """
    return keys.join(counters.select("row_key", "clicks"), "row_key", "left").select(
        "row_key", F.coalesce(F.col("clicks"), F.lit(0).cast("bigint")).alias("clicks")
    )


def course_counter_keys(records: DataFrame) -> DataFrame:
    """Distinct course counter keys produced by the clean clicks.

    Copies of a record yield the same key, so no per-record deduplication is
    needed before taking distinct keys.
    """
    return with_click_keys(clean_parsed(records)).select(F.col("course_key").alias("row_key")).distinct()


def referrer_counter_keys(records: DataFrame) -> DataFrame:
    """Distinct referrer counter keys produced by clean clicks with a host."""
    keyed = with_click_keys(clean_parsed(records)).filter(F.col("host") != F.lit(""))
    return keyed.select(F.col("referrer_key").alias("row_key")).distinct()


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def rejects_by_reason(records: DataFrame) -> DataFrame:
    """Distinct rejected records per record date (UTC) and reason.

    Watches the quality of the feed: a new reason or a jump in one shows a
    producer writing lines the counters cannot use.
    """
    narrow = records.select(*RECORD_ID, "value", "timestamp")
    parsed = parse_records(narrow, []).filter(F.col("reject_reason").isNotNull())
    distinct = once_per_record(parsed.select(*RECORD_ID, utc_date(F.col("timestamp")).alias("record_date"), "reject_reason"))
    return distinct.groupBy("record_date", F.col("reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("records")
    )


def click_lateness(records: DataFrame) -> DataFrame:
    """Clean clicks per record date (UTC) and days between logged date and record date.

    A click logged days before it reached the topic still adds to its logged
    day's counter, so this shows how far back counters keep changing.
    """
    clean = clean_parsed(records, carry=["timestamp"], columns=["time"])
    dated = clean.select(
        *RECORD_ID,
        utc_date(F.col("timestamp")).alias("record_date"),
        F.to_date(F.substring(F.col("time"), 1, 10)).alias("logged_date"),
    )
    distinct = once_per_record(dated)
    return distinct.groupBy(
        "record_date", F.datediff(F.col("record_date"), F.col("logged_date")).alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("clicks"))


def write_clean_clicks_by_day(records: DataFrame, path: str) -> None:
    """Parse and clean the records once and store the clean clicks partitioned by logged day.

    Daily reports then read only the days they need (partition pruning) and
    skip the parse. A day with many clicks is split over several tasks and files. Each distinct record is stored once; the write fails if
    ``path`` already holds data, so nothing stored is replaced.
    """
    clicks = clean_clicks(records).withColumn("day", log.compact_to_day(F.col("time_compact")))
    clicks.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)


CLEAN_CLICKS_BY_DAY_SCHEMA = (
    "partition int, offset long, ip string, time string, time_compact string, method string, url string, "
    "course_type string, course_id int, protocol string, status int, referrer string, traffic int, "
    "client string, response_time double, day string"
)


def read_clean_clicks_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean clicks, with ``day`` kept as ``yyyyMMdd`` text for pruning."""
    return spark.read.schema(CLEAN_CLICKS_BY_DAY_SCHEMA).parquet(path)


def daily_course_clicks_from_clean(clean: DataFrame) -> DataFrame:
    """Daily course clicks from a stored clean-click table (already one row per record)."""
    return clean.groupBy("day", "course_type", "course_id").agg(F.count(F.lit(1)).alias("clicks"))


def daily_referrer_clicks_from_clean(clean: DataFrame) -> DataFrame:
    """Daily referrer clicks from a stored clean-click table; clicks without a host are skipped."""
    hosted = clean.withColumn("host", log.referrer_host(F.col("referrer"))).filter(F.col("host") != F.lit(""))
    return hosted.groupBy("day", "host", "course_type", "course_id").agg(F.count(F.lit(1)).alias("clicks"))


def clean_lines_as_text(records: DataFrame) -> DataFrame:
    """``(partition, offset, key, value)`` text of each clean click's record, per stored copy.

    The key is decoded as UTF-8 (NULL stays NULL) and the value is the line as
    decoded; deduplicate with ``once_per_record`` where copies may occur.
    """
    clean = clean_parsed(records, carry=["key"], columns=["line"])
    return clean.select(*RECORD_ID, decode_utf8(F.col("key")).alias("key"), F.col("line").alias("value"))
