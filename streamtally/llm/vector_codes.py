"""Vector compression with product codes: each part of a vector is replaced by the number of a codebook entry.

The codebooks are fitted in rounds: every part goes to its nearest entry, and
every entry moves to the mean of its parts. Most parts keep their entry, and
bounds tell which. A bound is the distance at which a group of entries was last
seen, with the stamp of that round. All codebooks since are kept, so the true
net way that entries have moved since the stamp is known; it is never longer,
and usually much shorter, than the sum of their moves. Only groups that may have
come near enough by it are scanned again. Everything is computed in integers, so
results do not depend on how the work is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.work import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A component of 1 as an integer.
SCALE = 1024
#: Larger scaled components are refused, so that squared distances fit in 64 bits.
LARGEST = 1 << 28
#: Entries that share a bound.
GROUP = 32


class Codes(NamedTuple):
    """Coded vectors (``vec_id``, ``label``, ``code``, ``error``) and the codebooks: parts x entries x components."""

    vectors: DataFrame
    codebooks: np.ndarray


def _integers(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as scaled integers, rounded down and filled with zeros to equal parts; unusable ones are left out."""
    for batch in batches:
        found = []
        for values in batch["embedding"]:
            vector = np.array([] if values is None else values, np.float64)  # a null component becomes NaN
            scaled = np.floor(vector * SCALE)
            usable = len(vector) > 0 and np.isfinite(vector).all() and np.abs(scaled).max() < LARGEST
            found.append(np.pad(scaled, (0, -len(vector) % PARTS)).astype("<i4").tobytes() if usable else None)
        rows = pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "vector": found})
        yield rows[rows["vector"].notna()]


def _parts(vectors: Iterable[bytes]) -> np.ndarray:
    """Vectors x parts x components."""
    vectors = list(vectors)
    return np.frombuffer(b"".join(vectors), "<i4").reshape(len(vectors), PARTS, -1).astype(np.int64)


def _distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of both."""
    most = max(np.abs(values).max(initial=0), np.abs(entries).max(initial=0))
    # Floating-point products are exact, and much faster, while all sums stay below 2**53.
    kind = np.float64 if 4 * int(most) ** 2 * values.shape[1] < 1 << 53 else np.int64
    values, entries = values.astype(kind), entries.astype(kind)
    return ((values**2).sum(axis=1)[:, None] - 2 * (values @ entries.T) + (entries**2).sum(axis=1)).astype(np.int64)


def assign(values: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Bring one part of every vector to its nearest entry in the last codebook of ``history``; ties go to the lower number.

    ``code`` is each vector's present entry. ``bound`` holds, for each group,
    the least distance to its entries other than the present one, as of round
    ``stamp``. All three are updated in place. Returns the squared distances.
    """
    book, now = history[-1], len(history) - 1
    own = ((values - book[code]) ** 2).sum(axis=1)
    moved = np.sqrt(((history.astype(np.float64) - book) ** 2).sum(axis=2))
    lows = range(0, len(book), GROUP)
    net = np.stack([moved[:, low : low + GROUP].max(axis=1) for low in lows], axis=1)
    still = bound - net[stamp, np.arange(len(lows))]
    # The margin covers rounding; a group at equal distance has to be scanned for ties.
    near = np.sqrt(own)[:, None] * (1 + 1e-5) + 1e-2 >= still
    home = code // GROUP
    rows = np.flatnonzero(near.any(axis=1))
    near[rows, home[rows]] = True  # the present entry may become one of the others
    best, distance = np.zeros(len(values), np.int64), np.full(len(values), np.iinfo(np.int64).max)
    second = {}
    for group, low in enumerate(lows):
        rows = np.flatnonzero(near[:, group])
        if not rows.size:
            continue
        found = _distances(values[rows], book[low : low + GROUP])
        first = found.argmin(axis=1)
        least = found[np.arange(len(rows)), first]
        found[np.arange(len(rows)), first] = np.iinfo(np.int64).max
        second[group] = (rows, least, found.min(axis=1))
        closer = least < distance[rows]
        best[rows[closer]], distance[rows[closer]] = low + first[closer], least[closer]
    scanned = near.any(axis=1)
    code[scanned] = best[scanned]
    for group, (rows, least, other) in second.items():
        bound[rows, group] = np.sqrt(np.where(code[rows] // GROUP == group, other, least))
        stamp[rows, group] = now
    return np.where(scanned, distance, own)


def _assigned(history: np.ndarray):
    """A task that assigns all parts of its vectors; ``history`` is rounds x parts x entries x components."""
    groups = -(-history.shape[2] // GROUP)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            values, count = _parts(batch["vector"]), len(batch)
            if history.shape[0] == 1:
                code, stamp = np.zeros((count, PARTS), np.int64), np.zeros((count, PARTS, groups), np.int64)
                bound = np.full((count, PARTS, groups), -np.inf)
            else:
                code = np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(count, PARTS).astype(np.int64)
                stamp = np.frombuffer(b"".join(batch["stamp"]), np.uint8).reshape(count, PARTS, groups).astype(np.int64)
                bound = np.frombuffer(b"".join(batch["bound"]), np.float32).reshape(count, PARTS, groups).astype(np.float64)
            error = sum(assign(values[:, p], code[:, p], bound[:, p], stamp[:, p], history[:, p]) for p in range(PARTS))
            packed = {"code": code.astype(np.uint8), "bound": bound.astype(np.float32), "stamp": stamp.astype(np.uint8)}
            yield batch[["vec_id", "label", "vector"]].assign(**{k: [row.tobytes() for row in v] for k, v in packed.items()}, error=error)

    return run


def _sums(width: int):
    """A task that adds up its vectors' parts by codebook entry: one row for each entry used."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((PARTS * ENTRIES, width + 1), np.int64)
        for batch in batches:
            if batch.empty:
                continue
            codes = np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(-1, PARTS) + ENTRIES * np.arange(PARTS)
            values = np.pad(_parts(batch["vector"]), ((0, 0), (0, 0), (0, 1)), constant_values=1).reshape(-1, width + 1)
            order = np.argsort(codes.ravel(), kind="stable")
            names, firsts = np.unique(codes.ravel()[order], return_index=True)
            totals[names] += np.add.reduceat(values[order], firsts)
        used = np.flatnonzero(totals[:, -1])
        yield pd.DataFrame({"entry": used, "sums": pd.Series(list(totals[used]), dtype=object)})

    return run


def _moved(book: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """The next codebooks: each entry at the mean of its parts, rounded down; unused entries stay.

    What reaches the driver is one row for each entry, however many vectors there are.
    """
    width = book.shape[2]
    sums = assigned.select("vector", "code").mapInPandas(_sums(width), "entry long, sums array<long>")
    added = sums.groupBy("entry").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
    moved = book.copy()
    for entry, *total, count in added.collect():
        moved[entry // ENTRIES, entry % ENTRIES] = np.array(total) // count
    return moved


def compress_vectors(vectors: DataFrame) -> Codes:
    """Code every vector of ``vectors`` (``vec_id``, ``embedding``, ``label``) with codebooks fitted to all of them.

    The codebooks start with the vectors of the smallest ``vec_id``, as many as
    a codebook has entries (fewer if there are fewer). ``error`` is the squared
    distance between a vector and what its code stands for, in scaled integers.
    Left out are vectors that are null or empty, hold a null or non-finite
    component or one beyond ``LARGEST`` / ``SCALE``, or differ in length from the
    first. Repeated rows count each on their own; other columns are ignored.

    A round is one pass without a shuffle of vectors. Its result is kept on the
    executors' disks; what a lost executor held is computed again from the input.
    """
    usable = vectors.select("vec_id", "embedding", "label").mapInPandas(
        _integers, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, vector binary"
    )
    in_order = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector")
    first = in_order.first()
    if first is None:
        empty = usable.select("vec_id", "label", F.col("vector").alias("code"), F.lit(0).cast("long").alias("error"))
        return Codes(empty, np.empty((PARTS, 0, 0), np.int64))
    alike = F.octet_length("vector") == len(first["vector"])
    table = usable.where(alike)
    history = _parts(row["vector"] for row in in_order.where(alike).limit(ENTRIES).collect()).transpose(1, 0, 2)[None]
    schema = f"{usable.schema.simpleString()[7:-1]}, code binary, bound binary, stamp binary, error long"
    held = None
    for _ in range(ROUNDS):
        table = table.mapInPandas(_assigned(history), schema).persist(StorageLevel.DISK_ONLY)
        history = np.concatenate([history, _moved(history[-1], table)[None]])
        if held is not None:
            held.unpersist()
        held = table
    coded = stored(table.mapInPandas(_assigned(history), schema).select("vec_id", "label", "code", "error"), "vector-codes")
    held.unpersist()
    return Codes(coded, history[-1])


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas: by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
