"""Column expressions for the fields of a tab-separated access-log line.

A line carries eight fields: time, ip, request, referrer, status, traffic,
client and response time. Each function here maps raw field text to a typed
value, or to NULL when the text does not have the required shape, so that one
reject reason can later be derived from the NULLs (see
``streamtally.operators.clickstream``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.text import trim_control

FIELD_SEPARATOR = "\t"
FIELD_COUNT = 8

# Log time as written by the web servers.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_LOG_TIME_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
_INTEGER_SHAPE = "^[+-]?[0-9]+\\z"
_NUMBER_SHAPE = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def parse_int(text: Column) -> Column:
    """Sign and ASCII digits within 32 bits, else NULL. No inner or outer spaces."""
    return F.when(text.rlike(_INTEGER_SHAPE), text.try_cast("int"))


def valid_log_time(text: Column) -> Column:
    """True when ``text`` is a real date-time written exactly ``yyyy-MM-dd HH:mm:ss``.

    Unpadded parts, a leading byte-order mark and impossible dates such as
    30 February are all false. NULL input gives false.
    """
    return F.coalesce(
        text.rlike(_LOG_TIME_SHAPE)
        & F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)).isNotNull(),
        F.lit(False),
    )


def log_time_to_compact(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as ``yyyyMMddHHmmss``, seconds kept.

    A pure text rewrite of a validated time, so no time zone can shift it.
    """
    return F.translate(text, "- :", "")


def compact_to_day(compact: Column) -> Column:
    """The ``yyyyMMdd`` day of a compact time."""
    return F.substring(compact, 1, 8)


def log_time_to_epoch_millis(text: Column) -> Column:
    """Epoch milliseconds of a log time read as UTC; NULL when invalid."""
    return F.when(
        valid_log_time(text),
        F.unix_millis(F.to_timestamp(F.concat(text, F.lit("Z")), LOG_TIME_FORMAT + "X")),
    )


def request_tokens(request: Column) -> Column:
    """The request field split on single spaces (trailing empty tokens stay)."""
    return F.split(request, " ")


def request_method(tokens: Column) -> Column:
    """First token without its first character (the opening quote)."""
    return F.substring(F.get(tokens, 0), 2, 1 << 30)


def request_url(tokens: Column) -> Column:
    """Second token of the request: the path requested."""
    return F.get(tokens, 1)


def request_protocol(tokens: Column) -> Column:
    """Third token without its last character (the closing quote)."""
    third = F.get(tokens, 2)
    return F.left(third, F.length(third) - F.lit(1))


def course_type(url: Column) -> Column:
    """Second ``/``-separated piece of the url, ``class`` in ``/class/12.html``."""
    return F.get(F.split(url, "/"), 1)


def course_id_text(url: Column) -> Column:
    """Third ``/``-separated piece, cut at its last dot when it ends in ``html``.

    ``12.html`` and ``12.shtml`` give ``12``; ``12html`` (no dot) gives NULL.
    """
    piece = F.get(F.split(url, "/"), 2)
    after_last_dot = F.substring_index(piece, ".", -1)
    cut = F.left(piece, F.length(piece) - F.length(after_last_dot) - F.lit(1))
    return F.when(~piece.endswith("html"), piece).when(F.instr(piece, ".") > 0, cut)


def course_id(url: Column) -> Column:
    """Course id as a 32-bit integer, or NULL when the url carries none."""
    return parse_int(course_id_text(url))


def status_code(text: Column) -> Column:
    """``-`` means no status and becomes 0; anything else must be an integer."""
    return F.when(text == F.lit("-"), F.lit(0)).otherwise(parse_int(text))


def traffic_bytes(text: Column) -> Column:
    """Bytes sent, an integer; ``-`` and anything else non-numeric give NULL."""
    return parse_int(text)


def response_seconds(text: Column) -> Column:
    """Response time rounded half up to two decimals; outer whitespace ignored.

    ``round`` on a double rounds its shortest decimal form, so 1.005 gives 1.01
    exactly as the text reads.
    """
    trimmed = trim_control(text)
    return F.when(trimmed.rlike(_NUMBER_SHAPE), F.round(trimmed.try_cast("double"), 2))


def referrer_host(referrer: Column) -> Column:
    """Host part of a referrer as the referrer counters key it.

    Every ``//`` becomes ``/`` and the second ``/``-separated piece is taken;
    ``''`` when there is none. Ports, case and query text stay, so
    ``http://a.example.com:8080/x`` gives ``a.example.com:8080`` and
    ``http://a.example.com?q=1`` gives ``a.example.com?q=1``.
    """
    return F.split_part(F.replace(referrer, F.lit("//"), F.lit("/")), F.lit("/"), F.lit(2))


def course_row_key(day: Column, ctype: Column, cid: Column) -> Column:
    """Row key ``day_type_id`` of the day-and-course counters."""
    return F.concat_ws("_", day, ctype, cid.cast("string"))


def referrer_row_key(day: Column, host: Column, ctype: Column, cid: Column) -> Column:
    """Row key ``day_host_type_id`` of the referrer counters."""
    return F.concat_ws("_", day, host, ctype, cid.cast("string"))
