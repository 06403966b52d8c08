"""Reports over the access log: visits, service quality, course ranks and counter repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions import access_log as log
from streamtally.functions.text import decode_utf8
from streamtally.operators import clickstream as clicks
from streamtally.operators.records import RECORD_ID, once_per_record

VISIT_GAP_SECONDS = 30 * 60
PEAK_SECONDS = 10 * 60
#: Courses of a visitor up to which they are paired with each other.
PAIRED_COURSES = 100
_DAY_SECONDS = 86_400
_DAY_MICROS = 86_400_000_000


def traffic_sources(records: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits, their clicks and their distinct courses per day and referring host.

    A visitor's click more than ``gap_seconds`` after the one before starts a
    visit; day and host are those of its first click ('' is no host).

    Clicks are first grouped by visitor and slots of ``gap_seconds``. No visit
    can start inside a slot except at its first click, so only slots have to be
    put in order: one row for each, however many clicks a busy address sends.
    """
    seconds = (log.log_time_to_epoch_millis(F.col("time")) / 1000).cast("long")
    clean = clicks.clean_parsed(records, columns=["ip", "time", *clicks.KEY_COLUMNS])
    distinct = once_per_record(
        clicks.with_day_and_host(clean).select(
            *RECORD_ID, "ip", seconds.alias("at"), "day", "host", F.struct("course_type", "course_id").alias("course")
        )
    )
    slots = distinct.groupBy("ip", F.floor(F.col("at") / gap_seconds).alias("slot")).agg(
        F.min(F.struct("at", "partition", "offset", "day", "host")).alias("first"),
        F.max("at").alias("last_at"),
        F.count("*").alias("clicks"),
        F.collect_set("course").alias("courses"),
    )
    in_order = Window.partitionBy("ip").orderBy("slot")
    gap_before = F.col("first.at") - F.lag("last_at").over(in_order)
    gap_after = F.lead("first.at").over(in_order) - F.col("last_at")
    visits = slots.withColumns(
        {
            "starts": F.coalesce(gap_before > gap_seconds, F.lit(True)),
            "ends": F.coalesce(gap_after > gap_seconds, F.lit(True)),
        }
    ).withColumn(
        "origin", F.last(F.when(F.col("starts"), F.struct("first.day", "first.host")), ignorenulls=True).over(in_order)
    )
    # One row for each course of a slot; the first one carries the slot's numbers.
    numbers = F.col("pos") == 0
    return (
        visits.select("origin.*", "starts", "ends", "clicks", F.posexplode("courses").alias("pos", "course"))
        .groupBy("day", "host")
        .agg(
            F.count_if(numbers & F.col("starts")).alias("visits"),
            F.count_if(numbers & F.col("starts") & F.col("ends") & (F.col("clicks") == 1)).alias("single_click_visits"),
            F.sum(F.when(numbers, F.col("clicks")).otherwise(0)).alias("clicks"),
            F.count_distinct("course").alias("courses"),
        )
    )


def service_quality(records: DataFrame) -> DataFrame:
    """Requests, server errors, bytes and response times per logged hour and course type.

    The median and the 95th percentile are response times that occur. They are
    taken from counts per value, so a busy hour shuffles no single requests.
    """
    parsed = clicks.parse_records(
        records.select(*RECORD_ID, "value"), ["time_compact", "course_type", "status", "traffic", "response_time"]
    ).filter(F.col("reject_reason").isNull())
    distinct = once_per_record(
        parsed.select(
            *RECORD_ID, F.left("time_compact", F.lit(10)).alias("hour"), "course_type", "status", "traffic", "response_time"
        )
    )

    def response(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY response_time)")

    return distinct.groupBy("hour", "course_type").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.sum("traffic").alias("bytes"),
        response(0.5).alias("median_response"),
        response(0.95).alias("p95_response"),
    )


def course_ranking(course_counters: DataFrame, records: DataFrame, top: int = 10) -> DataFrame:
    """Each day's ``top`` courses by stored and new clicks, with their rank on the day before.

    Equal clicks share a rank. Ranking works on one row per day and course, not on clicks.
    """
    new = clicks.daily_course_clicks(records).select(
        log.course_row_key(F.col("day"), F.col("course_type"), F.col("course_id")).alias("row_key"), "clicks"
    )
    totals = course_counters.select("row_key", "clicks").unionByName(new).groupBy("row_key").agg(F.sum("clicks").alias("clicks"))
    day = F.left("row_key", F.lit(8))
    dated = totals.filter((F.col("clicks") >= 1) & F.col("row_key").rlike("^[0-9]{8}_")).select(
        day.alias("day"),
        F.to_date(F.try_to_timestamp(day, F.lit("yyyyMMdd"))).alias("date"),
        F.substring("row_key", 10, 1 << 30).alias("course"),
        "clicks",
    )
    ranked = dated.filter(F.col("date").isNotNull()).withColumn(
        "rank", F.rank().over(Window.partitionBy("date").orderBy(F.desc("clicks")))
    )
    earlier = Window.partitionBy("course").orderBy("date")
    day_before = F.lag("date").over(earlier) == F.date_sub("date", 1)
    return (
        ranked.withColumn("previous_rank", F.when(day_before, F.lag("rank").over(earlier)))
        .filter(F.col("rank") <= top)
        .select("day", "rank", "course", "clicks", "previous_rank")
    )


def whole_days(records: DataFrame) -> DataFrame:
    """Days (``yyyyMMdd``, UTC) whose midnight every partition of the topic still reaches back to."""
    span = (
        records.groupBy("topic", "partition")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .agg(F.max("first").alias("first"), F.max("last").alias("last"))
        .select(
            F.ceil(F.unix_micros("first") / _DAY_MICROS).cast("int").alias("first"),
            F.floor(F.unix_micros("last") / _DAY_MICROS).cast("int").alias("last"),
        )
    )
    days = span.filter(F.col("first") <= F.col("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.select(F.translate(F.date_from_unix_date("day").cast("string"), "-", "").alias("day"))


def recounted_counters(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Stored counters with the keys of whole days recounted from the topic.

    A stored key of a whole day without any clean click becomes 0; keys of
    other days keep their value.
    """
    nothing = F.lit(None).cast("long")
    both = stored.select("counter", "row_key", F.col("clicks").alias("stored"), nothing.alias("counted")).unionByName(
        clicks.counter_deltas(records).select("counter", "row_key", nothing.alias("stored"), F.col("clicks").alias("counted"))
    )
    totals = both.groupBy("counter", "row_key").agg(F.sum("stored").alias("stored"), F.sum("counted").alias("counted"))
    # One row for each day that the topic is kept.
    whole = F.broadcast(whole_days(records).select(F.concat("day", F.lit("_")).alias("prefix"), F.lit(True).alias("whole")))
    return (
        totals.withColumn("prefix", F.left("row_key", F.lit(9)))
        .join(whole, "prefix", "left")
        .filter(F.col("whole") | F.col("stored").isNotNull())
        .select(
            "counter",
            "row_key",
            F.coalesce("stored", F.lit(0)).cast("long").alias("stored_clicks"),
            F.when(F.col("whole"), F.coalesce("counted", F.lit(0))).otherwise(F.col("stored")).cast("long").alias("clicks"),
        )
    )


def client_peaks(records: DataFrame, seconds: int = PEAK_SECONDS) -> DataFrame:
    """Each address's requests, most requests within ``seconds``, and when that first begins.

    Requests are counted per second first. Days are looked at apart; the first
    ``seconds`` of a day count with the day before too, whose spans reach into
    them. So a crawler with a large share of all requests is many small groups.
    """
    parsed = clicks.parse_records(records.select(*RECORD_ID, "value"), ["ip", "time"]).filter(F.col("reject_reason").isNull())
    at = (log.log_time_to_epoch_millis(F.col("time")) / 1000).cast("long").alias("at")
    requests = once_per_record(parsed.select(*RECORD_ID, "ip", at)).groupBy("ip", "at").agg(F.count("*").alias("n"))
    day = F.floor(F.col("at") / _DAY_SECONDS)
    days = F.when(F.col("at") % _DAY_SECONDS < seconds, F.array(day, day - 1)).otherwise(F.array(day))
    ahead = Window.partitionBy("ip", "day").orderBy("at").rangeBetween(0, seconds - 1)
    spans = requests.withColumn("day", F.explode(days)).withColumn("ahead", F.sum("n").over(ahead)).filter(F.col("day") == day)
    peak = F.max(F.struct("ahead", (-F.col("at")).alias("before")))
    return spans.groupBy("ip").agg(F.sum("n").alias("requests"), peak.alias("peak")).select(
        "ip", "requests", F.col("peak.ahead").alias("peak_requests"), F.timestamp_seconds(-F.col("peak.before")).alias("peak_start")
    )


def returning_visitors(records: DataFrame) -> DataFrame:
    """Visitors by the day of their first clean click and the number of days to a day on which they click again.

    A visitor's days are gathered in one row, at most one entry for each day of the topic.
    """
    dated = clicks.clean_parsed(records, columns=["ip", "time_compact"])
    date = F.to_date(log.compact_to_day(F.col("time_compact")), "yyyyMMdd")
    visitors = dated.select("ip", date.alias("date")).groupBy("ip").agg(F.collect_set("date").alias("dates"))
    first = F.array_min("dates")
    days = visitors.select(first.alias("first"), F.explode(F.transform("dates", lambda d: F.datediff(d, first))).alias("days_later"))
    return days.groupBy("first", "days_later").agg(F.count("*").alias("visitors")).select(
        F.date_format("first", "yyyyMMdd").alias("first_day"), "days_later", "visitors"
    )


def _percent_decoded(text: Column) -> Column:
    """``text`` with each percent sign and two hex digits read as a byte of UTF-8; other percent signs stay."""
    pieces = F.split(text, "(?=%[0-9A-Fa-f]{2})")
    in_hex = F.transform(
        pieces,
        lambda p: F.when(p.rlike("^%[0-9A-Fa-f]{2}"), F.concat(F.substring(p, 2, 2), F.hex(F.substring(p, 4, 1 << 30)))).otherwise(F.hex(p)),
    )
    return decode_utf8(F.unhex(F.array_join(in_hex, "")))


def search_terms(records: DataFrame, name: str = "q") -> DataFrame:
    """Clean clicks and their visitors per search term and course; ``name`` is the search page's parameter."""
    query = F.regexp_extract("referrer", r"^[^?]*\?([^#]*)", 1)
    found = F.get(F.filter(F.split(query, "&"), lambda piece: piece.startswith(f"{name}=")), F.lit(0))
    term = F.btrim(_percent_decoded(F.translate(F.substring(found, len(name) + 2, 1 << 30), "+", " ")), F.lit(" "))
    clean = clicks.clean_parsed(records, columns=["referrer", "ip", "course_type", "course_id"])
    terms = clean.select(*RECORD_ID, "ip", "course_type", "course_id", term.alias("term")).filter(F.col("term") != "")
    return once_per_record(terms).groupBy("term", "course_type", "course_id").agg(
        F.count("*").alias("clicks"), F.count_distinct("ip").alias("visitors")
    )


def related_courses(records: DataFrame, top: int = 10, paired: int = PAIRED_COURSES) -> DataFrame:
    """The ``top`` other courses that share most visitors with each course.

    Only visitors of at most ``paired`` courses have their courses paired.
    Pairs of a crawler that looks at everything would grow with the square of
    the catalogue, so busy visitors are counted by classes instead: courses
    seen by the same busy visitors form a class, and share as many of them with
    any given course. Without a common quiet visitor, only the ``top`` + 1 most
    visited courses of a class can be among a course's best (one may be the
    course itself), so no others are looked at.
    """
    course = F.struct("course_type", "course_id").alias("course")
    seen = clicks.clean_parsed(records, columns=["ip", "course_type", "course_id"]).select("ip", course).distinct()
    busy = seen.groupBy("ip").agg(F.count("*").alias("n")).select("ip", (F.col("n") > paired).alias("busy"))
    visits = seen.join(busy, "ip")

    quiet = visits.where(~F.col("busy")).select("ip", "course")
    shared = (
        quiet.join(quiet.withColumnRenamed("course", "other"), "ip")
        .where("course <> other")
        .groupBy("course", "other")
        .agg(F.count("*").alias("quiet"))
    )

    courses = visits.groupBy("course").agg(
        F.count("*").alias("visitors"), F.array_sort(F.collect_set(F.when(F.col("busy"), F.col("ip")))).alias("class")
    )
    place = F.row_number().over(Window.partitionBy("class").orderBy(F.desc("visitors"), "course"))
    leaders = courses.withColumn("place", place).where(F.col("place") <= top + 1)
    members = courses.select("class").distinct().select("class", F.explode("class").alias("ip"))
    linked = members.join(members.withColumnRenamed("class", "other_class"), "ip").select("class", "other_class").distinct()
    led = (
        courses.join(linked, "class")
        .join(leaders.select(F.col("class").alias("other_class"), F.col("course").alias("other")), "other_class")
        .where("course <> other")
        .select("course", "other", F.lit(0).cast("long").alias("quiet"))
    )

    other = courses.select(F.col("course").alias("other"), F.col("visitors").alias("other_visitors"), F.col("class").alias("other_class"))
    pairs = (
        shared.unionByName(led)
        .groupBy("course", "other")
        .agg(F.sum("quiet").alias("quiet"))
        .join(courses.select("course", "class"), "course")
        .join(other, "other")
        .withColumn("shared_visitors", F.col("quiet") + F.size(F.array_intersect("class", "other_class")))
    )
    best = Window.partitionBy("course").orderBy(F.desc("shared_visitors"), F.desc("other_visitors"), "other")
    return (
        pairs.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select(
            "course.*",
            "rank",
            F.col("other.course_type").alias("other_type"),
            F.col("other.course_id").alias("other_id"),
            "shared_visitors",
            "other_visitors",
        )
    )
