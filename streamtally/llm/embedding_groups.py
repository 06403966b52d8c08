"""Near-duplicate embeddings: an exact join of blocks of vectors.

Different vectors are sorted by label and packed into blocks. Every block is
compared with every block that shares a label with it. Blocks meet in a
nested-loop join of stored rows, which reads a block again where it is needed
instead of copying it into a shuffle: comparisons grow with the square of a
label's different vectors, what lies on disk grows with their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from streamtally.llm.work import connected_components, spanning_links, stored

#: Most vectors in a block.
BLOCK_VECTORS = 2_000
#: So many vectors of one block are compared with another block at a time, which keeps matrices small.
CELL_VECTORS = 500
#: A vector and its copies: equal in label, number of parts and two hashes of all parts.
SAME = ["dims", "label", "hash", "hash2"]
BLOCK = (
    "dims int, low string, high string, labels array<string>, starts array<long>, hash long, hash2 long,"
    " ids array<long>, copies array<long>, vectors binary"
)


def _without_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all copies of a vector in a batch, so that a very frequent vector is hardly shuffled."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).append_column("row", pa.array(np.arange(len(batch))))
        groups = rows.group_by(SAME).aggregate([("vec_id", "min"), ("vec_id", "count"), ("row", "min")])
        columns = [groups[name].combine_chunks() for name in (*SAME, "vec_id_min", "vec_id_count")]
        values = batch.column("embedding").take(groups["row_min"].combine_chunks())
        yield pa.RecordBatch.from_arrays([*columns, values], names=[*SAME, "id", "copies", "embedding"])


def _blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of vectors of equal length from rows sorted by ``SAME``, with where each label starts."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        starts = np.flatnonzero((rows["label"] != rows["label"].shift()).to_numpy())
        labels = rows["label"].iloc[starts].tolist()
        return pd.DataFrame(
            {
                "dims": [rows["dims"].iloc[0]], "low": [labels[0]], "high": [labels[-1]], "labels": [labels], "starts": [starts],
                "hash": [rows["hash"].iloc[0]], "hash2": [rows["hash2"].iloc[0]],
                "ids": [rows["id"].to_numpy()], "copies": [rows["copies"].to_numpy()],
                "vectors": [np.concatenate(rows["embedding"].tolist()).tobytes()],
            }
        )

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch])
        while len(held) and (len(held) > BLOCK_VECTORS or held["dims"].iloc[0] != held["dims"].iloc[-1]):
            size = min(BLOCK_VECTORS, int((held["dims"] == held["dims"].iloc[0]).sum()))
            yield block(held.iloc[:size])
            held = held.iloc[size:]
    if held is not None and len(held):
        yield block(held)


def _units(values: bytes, dims: int, number: type) -> np.ndarray:
    """Vectors of a block, scaled to length 1 in double precision."""
    vectors = np.frombuffer(values, number).reshape(-1, dims).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small parts stay finite
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _near(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` that may be near one of the other side, and which of these are, in double precision.

    Single precision is off by far less than the margin, so it only rules pairs out.
    """
    rough = a.astype(np.float32) @ b.astype(np.float32).T >= np.float32(cosine - 1e-4)
    rows = np.flatnonzero(rough.any(axis=1))
    columns = np.flatnonzero(rough[rows].any(axis=0))
    return rows, columns, a[rows] @ b[columns].T >= cosine


def _links(ids: np.ndarray, copies: np.ndarray, other_ids: np.ndarray, other_copies: np.ndarray, near: np.ndarray) -> pd.DataFrame:
    """Each linked vector with the first one of its component and the number of rows it is linked with."""
    near &= ids[:, None] != other_ids
    names, rows = np.concatenate([ids, other_ids]), len(ids)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        found = np.zeros(len(rest), bool)
        other = rest >= rows if i < rows else rest < rows
        found[other] = near[i, rest[other] - rows] if i < rows else near[rest[other], i - rows]
        return found

    members, firsts = spanning_links(len(names), linked)
    roots = names.copy()
    roots[members] = names[firsts]
    counts = np.concatenate([near @ other_copies.astype(np.float64), copies.astype(np.float64) @ near]).astype(np.int64)
    return pd.DataFrame({"a": names, "b": roots, "n": counts})[counts > 0]


def near_vector_groups(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable and ``kept``
    marks that row. Rows whose label or vector is null, whose vector is zero or
    holds a null or non-finite part are linked with nothing, and vectors of
    different lengths are not linked. Columns other than ``vec_id``,
    ``embedding`` and ``label`` are ignored.

    Equal vectors are joined once. Tasks hold two blocks at a time and return
    counts and at most one link per vector and pair of blocks, never all pairs.
    """
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    number, values = (np.float32, "array<float>") if single else (np.float64, "array<double>")
    embedding = F.col("embedding").cast(values)
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    usable = finite & F.exists(embedding, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select(
        "vec_id", F.size("embedding").alias("dims"), F.col("label").cast("string").alias("label"),
        F.when(usable, F.xxhash64(embedding)).alias("hash"), F.when(usable, F.xxhash64(F.lit(1), embedding)).alias("hash2"),
        embedding.alias("embedding"),
    )
    linkable = rows.where("hash is not null and vec_id is not null")
    blocks = stored(
        linkable.mapInArrow(
            _without_copies, f"dims int, label string, hash long, hash2 long, id long, copies long, embedding {values}"
        )
        .repartitionByRange(*SAME)
        .groupBy(*SAME)
        .agg(F.min("id").alias("id"), F.sum("copies").alias("copies"), F.first("embedding").alias("embedding"))
        .sortWithinPartitions(*SAME)
        .mapInPandas(_blocks, BLOCK),
        "blocks",
    )

    def join(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                same = (pair.a_low, pair.a_hash, pair.a_hash2) == (pair.b_low, pair.b_hash, pair.b_hash2)
                a, b = _units(pair.a_vectors, pair.a_dims, number), _units(pair.b_vectors, pair.b_dims, number)
                parts = dict(zip(pair.b_labels, zip(pair.b_starts, [*pair.b_starts[1:], len(b)])))
                for label, start, end in zip(pair.a_labels, pair.a_starts, [*pair.a_starts[1:], len(a)]):
                    low, high = parts.get(label, (0, 0))
                    for first in range(start, end if low < high else start, CELL_VECTORS):
                        low = first if same else low
                        rows, columns, near = _near(a[first : min(first + CELL_VECTORS, end)], b[low:high], cosine)
                        rows, columns = rows + first, columns + low
                        if same:  # each pair once
                            near &= rows[:, None] < columns
                        if near.any():
                            yield _links(pair.a_ids[rows], pair.a_copies[rows], pair.b_ids[columns], pair.b_copies[columns], near)

    # Every pair of blocks once. The hint keeps Spark from shuffling or broadcasting them.
    meet = F.expr(
        "a.dims = b.dims and a.low <= b.high and b.low <= a.high"
        " and struct(a.low, a.hash, a.hash2) <= struct(b.low, b.hash, b.hash2)"
    )
    pairs = blocks.alias("a").join(blocks.alias("b").hint("shuffle_replicate_nl"), meet)
    names = blocks.columns
    found = stored(
        pairs.select(*(F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in "ab" for name in names)).mapInPandas(
            join, "a long, b long, n long"
        ),
        "vector-links",
    )
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    groups = (
        linkable.groupBy(*SAME)
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .join(links, "id", "left")
        .join(connected_components(found.select("a", "b")).withColumnRenamed("node", "id"), "id", "left")
        .select(*SAME, "id", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    )
    component = F.coalesce("component", "id", "vec_id")
    return rows.drop("embedding").join(groups, SAME, "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
