"""Sharding by a weighted hash tree of regions, racks and shards.

A row descends the tree by its id. At each level every child draws a number
from a hash of the id and the child's path, scaled by the child's weight, and
the smallest draw wins. A change of one weight therefore only moves rows into
or out of that child; all other draws stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weights of the shards, by region and rack.
Tree = Sequence[Sequence[Sequence[float]]]

#: Parts in which the rows of a shard are numbered, each on its own.
SLOT_PARTS = 1024


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal weights with so many racks in each region and shards in each rack."""
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def with_region(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own, so that rows move into that shard only."""
    return [*tree, [[weight]]]


def _leaves(node: Sequence | float) -> list[float]:
    return [node] if isinstance(node, (int, float)) else [leaf for child in node for leaf in _leaves(child)]


def _draws(ids: np.ndarray, path: tuple[int, ...], weight: float) -> np.ndarray:
    """Exponential draws with rate ``weight``, from a hash of each id and the child's path."""
    if weight <= 0:
        return np.full(len(ids), np.inf)
    salt = int.from_bytes(hashlib.blake2b(repr(path).encode(), digest_size=8).digest())
    mixed = ids.astype(np.uint64) ^ np.uint64(salt)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
    return -np.log(((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53 + 2.0**-54) / weight


def shards_of(ids: np.ndarray, tree: Sequence, path: tuple[int, ...] = ()) -> np.ndarray:
    """The shard of each id, numbered in the order of the tree."""
    chosen = np.argmin([_draws(ids, (*path, i), sum(_leaves(child))) for i, child in enumerate(tree)], axis=0)
    shards, first = np.zeros(len(ids), np.int32), 0
    for i, child in enumerate(tree):
        own = chosen == i
        shards[own] = first if isinstance(child, (int, float)) else first + shards_of(ids[own], child, (*path, i))
        first += len(_leaves(child))
    return shards


def place_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` of every document.

    Size is the UTF-8 length of the text plus 16 bytes; a null text has length
    and checksum 0. ``slot`` numbers a shard's rows from 0 without gaps.
    ``grown_shard`` is the shard after ``with_region``. Rows with equal or null
    ids share a shard. Other columns are ignored.
    """

    @F.pandas_udf("shard int, grown_shard int")
    def place(ids: pd.Series) -> pd.DataFrame:
        values = ids.to_numpy()
        return pd.DataFrame({"shard": shards_of(values, tree), "grown_shard": shards_of(values, with_region(tree))})

    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).alias("_part"),
    ).withColumn("place", place(F.coalesce("doc_id", F.lit(0))))
    placed = placed.select("*", "place.shard", "place.grown_shard").drop("place")
    # The rows before each part of a shard: SLOT_PARTS rows for each shard at most.
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        placed.groupBy("shard", "_part")
        .agg(F.count("*").alias("rows"))
        .select("shard", "_part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_first"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id")) - 1
    return (
        placed
        .withColumn("_within", within)
        .join(F.broadcast(firsts), ["shard", "_part"])
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("_first") + F.col("_within")).alias("slot"), "grown_shard"
        )
    )
