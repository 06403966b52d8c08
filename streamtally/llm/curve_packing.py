"""Packing documents into training sequences along a space-filling curve.

A document's hashed word-piece vector is projected to a few dimensions. Its
place on a Hilbert curve through them is the sort key, so documents that
resemble each other stand near each other. Their ids are then cut, end to end,
into sequences of equal length.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.bpe import byte_names
from streamtally.llm.token_files import END_ID
from streamtally.llm.work import stored

SEQUENCE_TOKENS = 2048
#: Dimensions of the curve, and bits for each; together they fit in a 64-bit key.
DIMENSIONS, BITS = 4, 15
#: Buckets that ids are hashed into before the projection.
BUCKETS = 1 << 14
#: Ids gathered before a batch goes back to Spark.
BATCH_TOKENS = 1_000_000

_PROJECTION = np.random.default_rng(11).normal(size=(BUCKETS, DIMENSIONS)).astype(np.float32)
#: How byte-level files split text: contractions, then words, numbers and signs with a space before them, then white space.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def byte_encoding(spec: str) -> tiktoken.Encoding:
    """The byte-level tokenizer file with JSON text ``spec``, in a library that encodes it several times as fast.

    Both give the same ids if the file numbers its pieces in the order of their merges.
    """
    settings = json.loads(spec)
    model, split = settings["model"], settings["pre_tokenizer"]
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if settings["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or merged != sorted(merged):
        raise ValueError("not a plain byte-level tokenizer file")
    byte_of = {name: byte for byte, name in byte_names().items()}
    special = {token["content"]: token["id"] for token in settings["added_tokens"]}
    pieces = {bytes(map(byte_of.__getitem__, piece)): number for piece, number in model["vocab"].items() if piece not in special}
    return tiktoken.Encoding("file", pat_str=_PIECES, mergeable_ranks=pieces, special_tokens=special)


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points (rows) with coordinates from 0 to 2**``bits`` - 1.

    From the highest bit on, each coordinate's bit turns or mirrors the part of
    the curve below it; a Gray code over all bits then gives the place.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            mirrored = (axis >> bit) & 1 == 1
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & below)
            if i:
                axes[i] = axis ^ swapped
            axes[0] = np.where(mirrored, axes[0] ^ below, axes[0] ^ swapped)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    parity = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ parity) >> bit) & 1)
    return key


def _coordinates(ids: np.ndarray, size: int) -> np.ndarray:
    """The document's hashed vector, projected; each coordinate is spread over 0 to 1.

    Byte-pair files number their pieces from frequent to rare, so later ones say more and weigh more.
    """
    names, counts = np.unique(ids, return_counts=True)
    weights = np.log1p(counts) * (names + 1) / size
    slots = (names * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)
    spread = weights @ _PROJECTION[slots] / max(1e-12, np.sqrt(weights @ weights))
    return 1 / (1 + np.exp(-1.702 * spread))  # close to the share of normal values below


def _sequences(start: int, stop: int, total: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Sequences that hold ids ``start`` to ``stop`` of ``total``: sequence, offset in it, first and last id.

    What whole sequences leave over forms shorter ones, each as long as a power of two.
    """
    while start < stop:
        sequence, offset = divmod(start, length)
        begin, size = start - offset, length
        rest = total % length
        if total - begin < length:
            size = 1 << (rest.bit_length() - 1)
            while start >= begin + size:
                begin, rest, sequence = begin + size, rest - size, sequence + 1
                size = 1 << (rest.bit_length() - 1)
        end = min(stop, begin + size)
        yield sequence, start - begin, start, end
        start = end


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``length`` ids without padding.

    Each document's ids end with id 1; a null text counts as empty and has only
    that. Returns a row for each piece: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (its place in the sequence) and ``token_ids`` (little-endian
    unsigned 32-bit integers). All sequences are full, but for up to
    log2(``length``) at the end whose lengths are powers of two. Repeated rows
    are packed each on their own; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_encoding(spec.value)
        width = "<u2" if own.n_vocab <= 1 << 16 else "<u4"

        def encoded(doc_ids: list[int | None], found: list[np.ndarray]) -> pa.RecordBatch:
            places = np.array([_coordinates(ids, own.n_vocab) for ids in found])
            keys = hilbert_key((places * ((1 << BITS) - 1)).astype(np.int64), BITS)
            packed = [ids.astype(width).tobytes() for ids in found]
            tokens = np.array([len(ids) for ids in found], np.int64)
            columns = [pa.array(doc_ids, pa.int64()), pa.array(keys), pa.array(tokens), pa.array(packed, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "tokens", "ids"])

        doc_ids, found, held = [], [], 0
        for rows in batches:
            for doc_id, text in zip(rows.column("doc_id"), rows.column("text")):
                doc_ids.append(doc_id.as_py())
                found.append(np.append(own.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.uint32(END_ID)))
                held += len(found[-1])
                if held >= BATCH_TOKENS:
                    yield encoded(doc_ids, found)
                    doc_ids, found, held = [], [], 0
        if doc_ids:
            yield encoded(doc_ids, found)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for rows in batches:
            tokens = rows.column("tokens").to_numpy()
            ends = before + np.cumsum(tokens)
            places = [pa.array(np.full(len(tokens), shard, np.int32)), pa.array(ends - tokens)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *places, rows.column("tokens"), rows.column("ids")], ["doc_id", "shard", "place", "tokens", "ids"]
            )
            before = int(ends[-1]) if len(ends) else before

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            pieces = []
            for row in rows.to_pylist():
                first = row["shard_start"] + row["place"]
                ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // row['tokens']}").astype("<u4")
                for sequence, offset, low, high in _sequences(first, first + len(ids), row["total"], length):
                    part = ids[low - first : high - first].tobytes()
                    pieces.append((row["doc_id"], low - first, high - low, len(ids), sequence, offset, part))
            columns = zip(*pieces) if pieces else [[]] * 7
            types = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)

    encoded = stored(
        docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, key long, tokens long, ids binary"), "encoded"
    )
    # The row number parts rows that are alike in all else, so that no task gets all copies.
    order = ["key", "doc_id", "row"]
    along = encoded.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(along.mapInArrow(place, "doc_id long, shard int, place long, tokens long, ids binary"), "placed")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (  # one row for each file, however large the corpus
        placed.groupBy("shard")
        .agg(F.sum("tokens").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"), F.sum("n").over(Window.partitionBy()).alias("total"))
    )
    pieces = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    return placed.join(F.broadcast(starts), "shard").mapInArrow(cut, pieces)
