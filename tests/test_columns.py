"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamtally.functions import access_log as log
from streamtally.functions.text import decode_utf8, line_tokens, split_dropping_trailing, trim_control


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line,expected",
    [
        ("a b a", ["a", "b", "a"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a b  ", ["a", "b"]),
        ("", [""]),
        ("   ", []),
        ("a\tb A", ["a\tb", "A"]),
        ("x y z　w", ["x y", "z　w"]),
        ("Word word.", ["Word", "word."]),
    ],
)
def test_line_tokens(spark, line, expected):
    assert _one(spark, line, line_tokens) == expected


@pytest.mark.parametrize(
    "line,expected",
    [("1,ab,x", ["1", "ab", "x"]), ("9,ab,,,", ["9", "ab"]), ("8,", ["8"]), (",,", []), ("", [""]), (",a", ["", "a"])],
)
def test_split_dropping_trailing(spark, line, expected):
    assert _one(spark, line, lambda c: split_dropping_trailing(c, ",")) == expected


def test_decode_and_trim(spark):
    # Bytes made up for the test: an invalid byte inside text, and control characters around it.
    rows = spark.createDataFrame(
        [(bytearray(b"a\xffb"),), (bytearray(b"\t a \r\n"),), (bytearray(b""),), (bytearray(b"\x00\x01\tx y\r\n\x0b"),)],
        "b binary",
    )
    got = [r[0] for r in rows.select(trim_control(decode_utf8(F.col("b")))).collect()]
    assert got == ["a�b", "a", "", "x y"]


@pytest.mark.parametrize(
    "url,ctype,cid",
    [
        ("/class/12.html", "class", 12),
        ("/class/12", "class", 12),
        ("/class/12.shtml", "class", 12),
        ("/class/012", "class", 12),
        ("/class/12/x", "class", 12),
        ("/class/-3", "class", -3),
        ("/class/+7", "class", 7),
        ("/class", None, None),
        ("/class/list", "class", None),
        ("/class/12html", "class", None),
        ("/class/12.htm", "class", None),
        ("/class/12.html?x=1", "class", None),
        ("/class/1.2.html", "class", None),
        ("/class/2147483648", "class", None),
        ("/class/", "class", None),
    ],
)
def test_course_from_url(spark, url, ctype, cid):
    row = spark.createDataFrame([(url,)], "u string").select(
        log.course_type(F.col("u")).alias("t"), log.course_id(F.col("u")).alias("i")
    ).first()
    if ctype is None:
        assert row["i"] is None
    else:
        assert row["t"] == ctype and row["i"] == cid


@pytest.mark.parametrize(
    "text,expected", [("-", 0), ("200", 200), ("404", 404), ("502", 502), (" 200", None), ("2.0", None), ("", None)]
)
def test_status_code(spark, text, expected):
    assert _one(spark, text, log.status_code) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1.005", 1.01), ("0.125", 0.13), ("0.285", 0.29), ("-1.005", -1.01), ("0.640\r\n", 0.64), (" 2 ", 2.0), ("x", None), ("", None)],
)
def test_response_seconds(spark, text, expected):
    assert _one(spark, text, log.response_seconds) == expected


@pytest.mark.parametrize(
    "referrer,host",
    [
        ("https://a.example.com/s?q=1", "a.example.com"),
        ("http://a.example.com:8080/x", "a.example.com:8080"),
        ("http://a.example.com?q=1", "a.example.com?q=1"),
        ("a.example.com/path", "path"),
        ("/local/page", "local"),
        ("HTTP://A.Example.com/", "A.Example.com"),
        ("-", ""),
        ("", ""),
        ("http://", ""),
        ("file:///x/y", ""),
    ],
)
def test_referrer_host(spark, referrer, host):
    assert _one(spark, referrer, log.referrer_host) == host


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2026-03-02 00:09:06", True),
        ("2024-02-29 23:59:59", True),
        ("2026-02-30 00:00:00", False),
        ("2018-1-2 3:4:5", False),
        ("﻿2026-03-02 00:09:06", False),
        ("2026-03-02 24:00:00", False),
        ("junk", False),
        ("2026-03-02 00:09:06 ", False),
    ],
)
def test_valid_log_time(spark, text, ok):
    assert _one(spark, text, log.valid_log_time) is ok


def test_compact_time_keeps_seconds(spark):
    assert _one(spark, "2026-03-09 07:58:31", log.log_time_to_compact) == "20260309075831"


def test_epoch_millis_is_utc(spark):
    assert _one(spark, "1970-01-01 00:00:01", log.log_time_to_epoch_millis) == 1000
    assert _one(spark, "junk", log.log_time_to_epoch_millis) is None
