"""Steps that several operators share: stored intermediate tables and work on sorted groups."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.session import shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that a lost executor costs no recomputation.

    Each call writes a folder of its own below ``work``. The result of a job
    may still read it, so clearing old folders is left to the cluster's
    retention of its checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/work/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_grouped(rows: DataFrame, grouped: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``grouped``, which holds one row per key, so that a hot key's ``rows`` can be split.

    Spark splits a skewed join partition only if both sides come straight from
    a shuffle. A grouped result that is joined on its own keys does not, so it
    is stored first.
    """
    return rows.join(stored(grouped, "grouped"), keys, how)


def _runs(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key from batches sorted by key; a key's rows may span batches."""
    held: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        if batch.empty:
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(batch)]):
            key = tuple(values[low])
            if held and key != last:
                yield held[0] if len(held) == 1 else pd.concat(held)
                held = []
            held.append(batch.iloc[low:high])
            last = key
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held)


def map_groups(
    df: DataFrame, keys: list[str], function: Callable[[pd.DataFrame], dict[str, np.ndarray]], schema: str
) -> DataFrame:
    """Apply ``function`` to the rows of each key and gather the columns it returns.

    Like a grouped map, but with one Arrow batch for many small groups. The
    caller keeps every group within a fixed size, see ``block_pairs``.
    """

    def apply(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[dict[str, np.ndarray]] = []
        rows = 0
        for group in _runs(batches, keys):
            part = function(group)
            parts.append(part)
            rows += len(next(iter(part.values())))
            if rows >= 20_000 or len(parts) >= 20_000:
                yield pd.DataFrame({name: np.concatenate([p[name] for p in parts]) for name in parts[0]})
                parts, rows = [], 0
        if rows:
            yield pd.DataFrame({name: np.concatenate([p[name] for p in parts]) for name in parts[0]})

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(apply, schema)


def block_pairs(df: DataFrame, blocks: str, member: str) -> DataFrame:
    """Copy each row to every pair of blocks its own block takes part in, as ``low`` and ``high``.

    A group too large for one task is dealt by ``member`` into ``blocks``
    blocks; any two members then meet in at least one pair of blocks, and a
    group of one block stays whole as pair (0, 0).
    """
    block = F.pmod(F.xxhash64(member), F.col(blocks)).cast("int")
    others = F.when(F.col(blocks) == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int")), F.array(F.col("_block")))
    )
    return (
        df.withColumn("_block", block)
        .withColumn("_other", F.explode(others))
        .withColumn("low", F.least("_block", "_other"))
        .withColumn("high", F.greatest("_block", "_other"))
        .drop("_block", "_other")
    )


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Members 0 to ``count`` - 1 that are linked, each with the first member of its component.

    ``linked(i, rest)`` tells which of ``rest`` are linked with ``i``. Members
    already reached are not compared again, so a dense group takes few steps,
    and the output is at most one row per member, never one per pair.
    """
    members, roots = [], []
    rest = np.arange(count)
    while rest.size > 1:
        root, rest = int(rest[0]), rest[1:]
        queue = [root]
        while queue and rest.size:
            near = linked(queue.pop(), rest)
            found = rest[near]
            if found.size:
                queue.extend(found.tolist())
                members.append(found)
                roots.append(np.full(found.size, root))
                rest = rest[~near]
    if not members:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(members), np.concatenate(roots)


def _both_ways(edges: DataFrame) -> DataFrame:
    """Every edge from each of its ends, from one scan."""
    return edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _settled(edges: DataFrame) -> bool:
    """Whether every node is either a root or has a root as its only smaller neighbour."""
    nodes = _both_ways(edges).groupBy("a").agg(F.count_if(F.expr("b < a")).alias("smaller"), F.count_if(F.expr("b > a")).alias("larger"))
    return nodes.where("smaller > 1 or (smaller > 0 and larger > 0)").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links`` (``a``, ``b``).

    Alternates two steps until every component is a star around its smallest
    node: every node hands its larger neighbours to its smallest one, then all
    its smaller ones. Both are a grouped minimum and a join with it, in which a
    node with very many neighbours can be split. The number of rounds grows
    with the logarithm of the longest chain; links that are stars need none.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _settled(edges):
        both = _both_ways(edges)
        smallest = both.groupBy("a").agg(F.min("b").alias("root"))
        larger = stored(
            join_grouped(both, smallest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "root").alias("b"))
            .distinct(),
            "links",
        )
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        edges = stored(
            join_grouped(larger, smallest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct(),
            "links",
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
