"""Line dedup with log templates.

Lines are parsed to a fixed depth: by their number of words, separated by
single spaces, then by their first words. A word that holds a digit counts as a
variable field. Lines that agree so far are compared in equal parts; those that
agree in most of them share a template, and the parts that differ are variable
too. A template that stands in different documents is boilerplate or a copied
passage.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.work import join_grouped, stored

#: Shorter lines recur by chance: they are compared by their exact text and must recur more often.
MIN_WORDS = 5
#: Share of all different texts, and their least number, in which a short line recurs.
SHORT_SHARE, SHORT_TEXTS = 0.005, 6
LEADING_WORDS = 3
#: A line is compared in so many parts, and shares a template if at least 3 of 4 agree.
PARTS = 8
#: Lines that differ in at most two parts agree in at least one of these stretches.
STRETCHES = [range(0, 4), range(4, 6), range(6, 8)]


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a letter or digit: ``doc_id``, ``line`` (its place), ``whole`` (a hash of the document's text) and ``key``.

    Lines with equal keys have the same words but for variable fields. ``free``
    is how many ``parts`` may differ in a template, so that half of its words
    stay constant. Where variable fields alone are more than half, as in rows
    of a table, and in short lines, the key stands for the exact text.
    """
    value = F.col("value")
    masked = F.when(value.rlike(r"\d"), F.regexp_replace(value, r"(?<![^ ])[^ \d]*+\d[^ ]*+", "<*>")).otherwise(value)
    parsed = (
        docs.select("doc_id", F.xxhash64("text").alias("whole"), F.posexplode(F.split("text", "\n")).alias("line", "value"))
        .where(value.rlike(r"[\p{L}\p{N}]"))
        .withColumn("masked", masked)
        .withColumn("words", F.split("masked", " "))
        .withColumn("n", F.size("words"))
        .withColumn("leaf", F.xxhash64("n", F.slice("words", 1, LEADING_WORDS)))
        .withColumn("constant", F.when(F.col("n") >= MIN_WORDS, F.regexp_count("masked", F.lit(r"(?<![^ ])[^ \p{L}]*+\p{L}[^ ]*+"))))
    )
    n, constant, filled = F.col("n"), F.col("constant"), F.least("n", F.lit(PARTS))
    bounds = [F.floor(n * i / PARTS).cast("int") for i in range(PARTS + 1)]
    parts = F.array(*[F.hash("leaf", F.slice("words", low + 1, high - low)) for low, high in zip(bounds, bounds[1:])])
    general = constant * 2 >= n
    free = F.least(F.floor(filled / 4), F.floor((constant - n / 2) * filled / n))
    return _keyed(
        stored(
            parsed.select(
                "doc_id",
                "line",
                "whole",
                (n < MIN_WORDS).alias("short"),
                F.when(general, free).otherwise(0).cast("int").alias("free"),
                F.when(general, parts).alias("parts"),
                F.when(general, None).otherwise(F.xxhash64("value")).alias("exact"),
            ),
            "lines",
        )
    )


def _keyed(lines: DataFrame) -> DataFrame:
    """``lines`` with ``key``, which follows from the other columns and so needn't be stored."""
    return lines.withColumn("key", F.coalesce("exact", F.xxhash64("parts")))


def _variants(groups: DataFrame) -> DataFrame:
    """``key`` and ``first`` of the ``groups`` that share a template with another one in a different text.

    A group stands under each template that leaves out as many parts as may
    differ, so variants meet whatever else begins with the same words. Only
    groups that agree with another one in a stretch are taken that far.
    """
    part = [F.get("parts", F.lit(i)) for i in range(PARTS)]
    stretches = F.array(*[F.xxhash64(F.lit(i), *[part[p] for p in places]) for i, places in enumerate(STRETCHES)])
    open_groups = groups.where("free > 0")
    placed = open_groups.select("key", F.explode(stretches).alias("stretch"))
    met = placed.groupBy("stretch").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    near = open_groups.join(join_grouped(placed, met, "stretch", "left_semi").select("key").distinct(), "key", "left_semi")
    left_out = [*combinations(range(PARTS), 1), *combinations(range(PARTS), 2)]
    templates = F.array(*[F.xxhash64(F.lit(i), *[part[p] for p in range(PARTS) if p not in out]) for i, out in enumerate(left_out)])
    count = F.when(F.col("free") == 1, PARTS).otherwise(len(left_out))
    spread = near.select("key", "first", "low", "high", F.explode(F.slice(templates, F.lit(1), count)).alias("template"))
    shared = (
        spread.groupBy("template")
        .agg(F.min("first").alias("first"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where("low <> high")
        .select("template", "first")
    )
    return join_grouped(spread.select("key", "template"), shared, "template").select("key", "first")


def _recurring(lines: DataFrame) -> DataFrame:
    """``key`` of every recurring line, and ``first``, the smallest ``doc_id`` with a line of its template."""
    groups = _keyed(
        stored(
            lines.where("not short")
            .groupBy("exact", "parts", "free")
            .agg(F.min("doc_id").alias("first"), F.min("whole").alias("low"), F.max("whole").alias("high")),
            "line-groups",
        )
    )
    least = max(SHORT_TEXTS, SHORT_SHARE * lines.select("whole").distinct().count())
    short = (
        lines.where("short")
        .groupBy("key", "whole")
        .agg(F.min("doc_id").alias("first"))
        .groupBy("key")
        .agg(F.min("first").alias("first"), F.count("*").alias("texts"))
        .where(F.col("texts") >= least)
        .select("key", "first")
    )
    found = groups.where("low <> high").select("key", "first").union(_variants(groups)).union(short)
    return found.groupBy("key").agg(F.min("first").alias("first"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that recur across documents, and ``dropped_lines``, how many those were.

    A line recurs if its template stands in at least two different texts, so
    copies of a whole document don't count by themselves. It goes if a document
    with a smaller ``doc_id`` holds a line of that template. Lines under five
    words go only if exactly the same line stands in many texts. Lines without
    letters and digits always stay: they are spacing, rules and brackets. Null
    and empty texts, and rows without a ``doc_id``, stay as they are; rows that
    share a ``doc_id`` lose the lines at the same places. A column
    ``dropped_lines`` of ``docs`` is replaced.
    """
    lines = _lines(docs.where("doc_id is not null").select("doc_id", "text"))
    dropped = (
        join_grouped(lines.select("doc_id", "line", "key"), _recurring(lines), "key")
        .where("doc_id <> first")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("line").alias("_dropped"))
    )
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_dropped", i))
    return (
        docs.join(dropped, F.col("doc_id") == F.col("_doc"), "left")
        .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .withColumn("dropped_lines", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"))
        .drop("_doc", "_dropped")
    )
