"""Column expressions for raw text: decoding bytes, trimming and tokenizing.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set that Java's String.trim()
# strips from both ends of a string.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def decode_utf8(data: Column) -> Column:
    """Decode binary as UTF-8, turning each invalid byte sequence into U+FFFD.

    NULL stays NULL. Valid text comes back unchanged, tabs and line breaks
    included.
    """
    return F.make_valid_utf8(data.cast("string"))


def trim_control(text: Column) -> Column:
    """Strip every leading and trailing character at or below U+0020."""
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))


def split_dropping_trailing(text: Column, separator: str) -> Column:
    """Split on a literal separator, dropping trailing empty pieces.

    Leading and inner empty pieces stay. The empty string gives one empty
    piece; a string made only of separators gives none. This is the usual
    JVM ``String.split`` contract, which log formats written by JVM services
    rely on.
    """
    quoted = "\\Q" + separator + "\\E"
    stripped = F.regexp_replace(text, "(?:" + quoted + ")+\\z", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted))
    )


def line_tokens(line: Column) -> Column:
    """Words of a line: split on U+0020 only, keeping case and punctuation.

    ``'a  b'`` gives ``[a, '', b]``, ``' a'`` gives ``['', a]``, ``'a b  '``
    gives ``[a, b]``, ``''`` gives ``['']`` and ``'   '`` gives ``[]``. Tabs,
    no-break spaces and ideographic spaces stay inside words.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )
