"""Operators over comma-separated activity lines and a static blocklist.

A line reads ``user_id,handle,action``; its key is the second field, taken as
written. Lines without a second field cannot be keyed and go to a rejects
output instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import split_dropping_trailing

KEY_FIELD = 1
FIELD_SEPARATOR = ","


def with_key(lines: DataFrame, line: str = "value") -> DataFrame:
    """Add ``key``: the second comma-separated field, NULL when there is none.

    Trailing empty fields are dropped first, so ``'9,ab,,,'`` is keyed ``ab``
    while ``'8,'`` has no key. No trimming, case change or quote removal.
    """
    fields = split_dropping_trailing(F.col(line), FIELD_SEPARATOR)
    return lines.withColumn("key", F.get(fields, KEY_FIELD))


def keyed_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, key, value)`` for every line that has a key; repeats stay."""
    return with_key(lines).filter(F.col("key").isNotNull()).select("line_id", "key", "value")


def unkeyed_lines(lines: DataFrame) -> DataFrame:
    """Lines without a second field, with the reason they cannot be keyed."""
    return (
        with_key(lines)
        .filter(F.col("key").isNull())
        .select("line_id", "value", F.lit("no second field").alias("reason"))
    )


def drop_blocked(keyed: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Keyed lines whose key is not on the blocklist; every other line stays whole.

    Matching is exact. Spark checks the list's size itself: a short one is
    broadcast, a long one joined by key with large partitions split.
    """
    return keyed.join(blocklist.select("key").distinct(), "key", "left_anti")
