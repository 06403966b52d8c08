"""SQL pieces shared by the DuckDB check statements of the plans.

Each plan module states, next to its Spark job, a DuckDB statement over the
same stored tables that computes the same result by an independent route. The
tests run both and compare. These helpers keep the repeated parts of those
statements in one place.
"""

from __future__ import annotations

# Well-formed UTF-8 sequences (Unicode table 3-7), as hex digit pairs.
_VALID_UTF8_HEX = (
    "[0-7][0-9A-F]"
    "|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-C][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|E[EF][89AB][0-9A-F][89AB][0-9A-F]"
    "|F0(9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)

# Truncated prefixes of well-formed sequences; each becomes one U+FFFD.
_TRUNCATED_UTF8_HEX = (
    "E0[AB][0-9A-F]"
    "|E[1-9A-C][89AB][0-9A-F]"
    "|ED[89][0-9A-F]"
    "|E[EF][89AB][0-9A-F]"
    "|F0(9[0-9A-F]|[AB][0-9A-F])([89AB][0-9A-F])?"
    "|F[1-3][89AB][0-9A-F]([89AB][0-9A-F])?"
    "|F48[0-9A-F]([89AB][0-9A-F])?"
)


def utf8_text(blob: str) -> str:
    """DuckDB expression decoding ``blob`` as UTF-8 with U+FFFD replacement.

    The bytes are cut, as hex, into well-formed sequences, maximal truncated
    prefixes and single bytes; everything but a well-formed sequence becomes
    EF BF BD.
    """
    tokens = f"regexp_extract_all(hex({blob}), '({_VALID_UTF8_HEX}|{_TRUNCATED_UTF8_HEX}|[0-9A-F]{{2}})')"
    repaired = (
        f"list_transform({tokens}, lambda t: CASE WHEN regexp_full_match(t, '{_VALID_UTF8_HEX}') "
        f"THEN t ELSE 'EFBFBD' END)"
    )
    return f"CASE WHEN {blob} IS NULL THEN NULL ELSE decode(unhex(array_to_string({repaired}, ''))) END"


def interval_start(ts: str, seconds: int) -> str:
    """DuckDB expression: start of the epoch-aligned interval holding ``ts``."""
    micros = seconds * 1_000_000
    return f"to_timestamp((epoch_us({ts}) // {micros}) * {seconds})"


def line_tokens(line: str) -> str:
    """DuckDB list of the words of ``line``: split on spaces, trailing empties dropped."""
    trimmed = f"rtrim({line}, ' ')"
    return (
        f"CASE WHEN {line} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({trimmed}, ' ') END"
    )
