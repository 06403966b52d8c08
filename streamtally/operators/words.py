"""Word-count operators over lines of text.

A word is a token of ``streamtally.functions.text.line_tokens``: lines split on
U+0020 only, case and punctuation kept, ``''`` a word of its own. Counting
explodes tokens (narrow) and groups; the partial aggregate collapses frequent
words before the shuffle, so a Zipf-shaped vocabulary does not skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import line_tokens


def tokens(lines: DataFrame, line: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``keep`` columns, 1-based ``position`` and ``word``."""
    return lines.select(*(keep or []), F.posexplode(line_tokens(F.col(line))).alias("position", "word")).withColumn(
        "position", F.col("position") + F.lit(1)
    )


def words(lines: DataFrame, line: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token with ``keep`` columns and ``word``, without positions."""
    return lines.select(*(keep or []), F.explode(line_tokens(F.col(line))).alias("word"))


def count_words(lines: DataFrame, by: list[str], line: str = "value", name: str = "count") -> DataFrame:
    """Token counts per ``by`` columns and word."""
    exploded = lines.select(*by, F.explode(line_tokens(F.col(line))).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias(name))


def windowed_word_counts(lines: DataFrame, time: str, seconds: int, line: str = "value") -> DataFrame:
    """Token counts per epoch-aligned interval of ``time`` and word.

    The interval stands in for the processing-time batch a line fell into, so
    nothing carries over between intervals.
    """
    exploded = lines.select(
        F.window(F.col(time), f"{seconds} seconds").start.alias("batch_start"),
        F.explode(line_tokens(F.col(line))).alias("word"),
    )
    return exploded.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def windowed_counts_of_copies(lines: DataFrame, time: str, seconds: int, line: str = "value") -> DataFrame:
    """``windowed_word_counts`` of lines that may be there several times, each in ``copies`` equal rows.

    All copies of a line are counted, and counts are divided by their number.
    Copies therefore need not meet, and no line is shuffled, only counts.
    """
    placed = lines.select(
        F.window(F.col(time), f"{seconds} seconds").start.alias("batch_start"), "copies",
        F.explode(line_tokens(F.col(line))).alias("word"),
    )
    counts = placed.groupBy("batch_start", "word", "copies").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("batch_start", "word").agg(F.sum(F.expr("n div copies")).alias("count"))


def sliding_word_counts(
    lines: DataFrame, time: str, length_seconds: int, slide_seconds: int, line: str = "value", block_seconds: int = 86_400
) -> DataFrame:
    """Token counts per sliding window of ``time`` and word; no line is late.

    Words are counted once per slice of ``slide_seconds``. A running sum over a
    word's slices then gives its windows, so counts are not copied to every
    window and grouped again, which would hold several times as many rows in
    memory. The sums are built in blocks of time, as in ``cumulative_totals``.
    ``length_seconds`` must be a multiple of ``slide_seconds``.
    """
    if length_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    reach = length_seconds - slide_seconds
    second = F.unix_seconds("batch_start")

    def block(at: Column) -> Column:
        return F.floor(at / block_seconds)

    # A slice takes part in every block in which one of its windows starts.
    slices = windowed_word_counts(lines, time, slide_seconds, line).select(
        "batch_start", "word", "count", second.alias("second"), F.explode(F.sequence(block(second - reach), block(second))).alias("block")
    )
    ordered = Window.partitionBy("word", "block").orderBy("second")
    backs = range(0, length_seconds, slide_seconds)
    summed = slices.select(
        "batch_start", "word", "second", "block", F.lag("second").over(ordered).alias("previous"),
        *(F.sum("count").over(ordered.rangeBetween(0, reach - back)).alias(f"count_{back}") for back in backs),
    )
    # A window that starts before the slice is taken from the first slice in it.
    windows = F.array(*(F.struct(F.lit(back).alias("back"), F.col(f"count_{back}").alias("count")) for back in backs))
    start = F.col("second") - F.col("back")
    return (
        summed.select("batch_start", "word", "second", "block", "previous", F.inline(windows))
        .where((block(start) == F.col("block")) & (F.col("previous").isNull() | (start > F.col("previous"))))
        .select(
            (F.col("batch_start") - F.make_dt_interval(secs=F.col("back"))).alias("window_start"),
            (F.col("batch_start") + F.make_dt_interval(secs=F.lit(length_seconds) - F.col("back"))).alias("window_end"),
            "word",
            "count",
        )
    )


def running_totals(lines: DataFrame, line: str = "value") -> DataFrame:
    """Total tokens per word over all lines (64-bit)."""
    exploded = lines.select(F.explode(line_tokens(F.col(line))).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def cumulative_totals(batch_counts: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Running total of each word as of every batch in which it occurs.

    ``batch_counts`` holds ``(batch_start, word, count)``. The sums are built in
    blocks of time: what a word reached before a block is a running sum over
    its blocks, and only the batches inside a block are added up one by one. So
    no task holds all batches of a frequent word, however long the stream ran.
    """
    placed = batch_counts.withColumn("block", F.floor(F.unix_micros("batch_start") / (block_seconds * 1_000_000)))
    earlier = Window.partitionBy("word").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("word", "block")
        .agg(F.sum("count").alias("added"))
        .select(
            F.col("word").alias("_word"), F.col("block").alias("_block"),
            F.coalesce(F.sum("added").over(earlier), F.lit(0)).alias("before"),
        )
    )
    # Compared null-safe, so that Spark adds no filter to one side only and both share one count of the words.
    same = F.col("word").eqNullSafe(F.col("_word")) & F.col("block").eqNullSafe(F.col("_block"))
    inside = Window.partitionBy("word", "block").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.join(before, same).select(
        "batch_start", "word", (F.col("before") + F.sum("count").over(inside)).alias("total")
    )


def continued_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """The latest total of every word in ``stored`` (``word``, ``wordcount``) or ``totals`` (``word``, ``total``).

    Running totals only grow, so the largest value of a word is its latest,
    and a value that was written twice does no harm.
    """
    every = stored.select("word", F.col("wordcount").alias("total")).unionByName(totals.select("word", "total"))
    return every.groupBy("word").agg(F.max("total").cast("long").alias("total"))


def mark_stored(totals: DataFrame, stored_words: DataFrame) -> DataFrame:
    """Add ``stored``: whether ``stored_words`` holds the word (exact match).

    Stored words are reduced to distinct words first, so a word stored twice
    still yields one row.
    """
    present = stored_words.select("word").distinct().withColumn("stored", F.lit(True))
    return totals.join(present, "word", "left").select(
        "word", "total", F.coalesce(F.col("stored"), F.lit(False)).alias("stored")
    )


def replace_stored_counts(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Stored rows with ``wordcount`` replaced by the word's total where it has one.

    No row is added or removed; rows of other words keep their values. Totals
    hold one row per word; a word stored many times is a skewed key on the
    stored side, which adaptive execution splits in a shuffle join.
    """
    return stored.join(totals.select("word", "total"), "word", "left").select(
        "word", F.coalesce(F.col("total"), F.col("wordcount")).alias("wordcount")
    )


def upsert_counts(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Stored rows updated to their totals plus one new row per unstored word.

    One full outer join does both, so the totals are computed once. A word
    stored twice has both rows updated.
    """
    return stored.join(totals.select("word", "total"), "word", "full").select(
        "word", F.coalesce("total", "wordcount").alias("wordcount")
    )
