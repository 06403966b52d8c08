"""Column functions against plain-Python versions of the same rules, on generated strings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions import access_log as log
from streamtally.functions.text import line_tokens, split_dropping_trailing


def jvm_split(text: str, separator: str) -> list[str]:
    """Split keeping leading and inner empty pieces and dropping trailing ones."""
    if text == "":
        return [""]
    pieces = text.split(separator)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def host_of(referrer: str) -> str:
    pieces = jvm_split(referrer.replace("//", "/"), "/")
    return pieces[1] if len(pieces) >= 2 else ""


def course_id_of(url: str):
    pieces = url.split("/")
    if len(pieces) < 3:
        return None
    piece = pieces[2]
    if piece.endswith("html"):
        if "." not in piece:
            return None
        piece = piece[: piece.rindex(".")]
    digits = piece[1:] if piece[:1] in "+-" else piece
    if not digits or not all("0" <= c <= "9" for c in digits):
        return None
    value = int(piece)
    return value if -(2**31) <= value < 2**31 else None


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
texts = st.lists(st.text(alphabet=[" ", "a", "B", "\t", "　", " ", ","], max_size=10), min_size=1, max_size=40)
urls = st.lists(
    st.text(alphabet=["/", "1", "0", "9", ".", "h", "t", "m", "l", "s", "-", "+", "x"], max_size=14), min_size=1, max_size=40
)


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@SETTINGS
@given(values=texts)
def test_line_tokens_match_brute_force(spark, values):
    assert _apply(spark, values, line_tokens) == [jvm_split(v, " ") for v in values]


@SETTINGS
@given(values=texts)
def test_comma_split_matches_brute_force(spark, values):
    got = _apply(spark, values, lambda c: split_dropping_trailing(c, ","))
    assert got == [jvm_split(v, ",") for v in values]


@SETTINGS
@given(values=urls)
def test_referrer_host_matches_brute_force(spark, values):
    assert _apply(spark, values, log.referrer_host) == [host_of(v) for v in values]


@SETTINGS
@given(values=urls)
def test_course_id_matches_brute_force(spark, values):
    assert _apply(spark, values, log.course_id) == [course_id_of(v) for v in values]


byte_strings = st.lists(
    st.binary(max_size=12).map(lambda b: b.replace(b"\x00", b"")) | st.sampled_from(
        [b"\xe2\x82", b"\xed\xa0\x80x", b"\xc0\xaf", b"\xf0\x9f\x98", b"ok\xe2\x82\xac", b"a\xffb", b"\xf4\x90\x80\x80"]
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(values=byte_strings)
def test_utf8_repair_matches_python_on_both_engines(spark, values):
    import duckdb

    from streamtally.functions.text import decode_utf8
    from streamtally.plans.common_sql import utf8_text

    expected = [v.decode("utf-8", "replace") for v in values]
    df = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "i int, b binary")
    got = [r["t"] for r in df.select("i", decode_utf8(F.col("b")).alias("t")).orderBy("i").collect()]
    assert got == expected

    con = duckdb.connect()
    con.execute("CREATE TABLE blobs (i INTEGER, b BLOB)")
    con.executemany("INSERT INTO blobs VALUES (?, ?)", [(i, v) for i, v in enumerate(values)])
    rows = con.execute(f"SELECT {utf8_text('b')} FROM blobs ORDER BY i").fetchall()
    assert [r[0] for r in rows] == expected
