"""Mixing sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def uniform(*values: Column | str) -> Column:
    """A number from 0 to below 1 that only the values decide."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * F.lit(2.0**-53)


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, its ``source_size`` and its ``target`` size, from documents with ``source`` and ``size``.

    The sources in code-point order, null last, take the weights in turn. All
    targets together are ``share`` times all sizes. No target exceeds ``most``
    times its source's size; what is above that is shared by weight among the rest.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row for each source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    sources = sources.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("cap"))
    # With the sources that reach their cap first in front, the level (size for
    # each unit of weight) rises as long as capping one more frees size for the rest.
    from_here = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(from_here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(from_here.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - capped) / open_weight
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def with_copies(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    A document's size is its number of words, 0 for a null text. Its source's
    rate is target / size: every document comes floor(rate) times, and once
    more with the rest as probability, which a hash of ``seed`` and ``doc_id``
    decides, so reruns agree. Rows with the same ``doc_id`` are taken alike,
    and null is a source of its own. Columns of ``docs`` with the new names are replaced.
    """
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    targets = source_targets(sized.select("source", "size"), weights, share, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = uniform(F.lit(seed), "doc_id") < rate - F.floor(rate)
    return (
        sized.drop("source_size", "target", "copies")
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("copies", (F.floor(rate) + extra.cast("int")).cast("int"))
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document of ``docs`` as often as ``with_copies`` says, with the columns of ``docs``."""
    taken = with_copies(docs, **settings).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
