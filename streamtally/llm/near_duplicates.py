"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature holds 64 minimum hashes, each cut to 16 bits. Two
documents whose word shingles have similarity J differ in about 64 * (1 - J) of
them. The signature is split into 16 chunks of 4 values. If two signatures
differ in at most 31 values, some chunk differs in at most one (pigeonhole), so
indexing every chunk four times, each time with another value left out, finds
every such pair. At J = 0.75 a pair differs in 31 values or fewer with a
probability above 0.9999. Pairs so found are confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.work import block_pairs, connected_components, join_grouped, map_groups, spanning_links, stored

VALUES = 64
CHUNK = 4
MAX_DISTANCE = 2 * (VALUES // CHUNK) - 1
SIMILAR_PERCENT = 75
SHINGLE_WORDS = 5
#: Most members of a bucket, and most shingles of a cell, that one task compares with each other.
BLOCK_MEMBERS = 4_000
BLOCK_SHINGLES = 500_000

#: Powers that a Python worker keeps; longer texts compute their own.
KEPT_POWERS = 1 << 17

_random = np.random.default_rng(20_240_531)
_ODD = _random.integers(0, 2**63, VALUES + SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _random.integers(0, 2**64, (VALUES, 1), dtype=np.uint64)
_FACTOR, _PLACE = _ODD[:VALUES, None], _ODD[VALUES:]
#: A random value for each byte; 0 for the six white-space bytes that separate words.
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {_BASE: np.ones(1, np.uint64), _UNBASE: np.ones(1, np.uint64)}


def _power(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64; those that most texts need are kept in a table."""
    if len(_powers[base]) >= count:
        return _powers[base][:count]
    factors = np.full(max(count, KEPT_POWERS), base)
    factors[0] = 1
    powers = np.multiply.accumulate(factors)
    if len(powers) == KEPT_POWERS:
        _powers[base] = powers
    return powers[:count]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _BASE
    return values ^ (values >> np.uint64(29))


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer than ``width`` words is one shingle; one without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    values = _BYTE[data]
    word = values != 0
    starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    if not starts.size:
        return np.empty(0, np.uint64)
    words = np.add.reduceat(values * _power(_BASE, len(data)), starts) * _power(_UNBASE, len(data))[starts]
    words = _mixed(words)
    width = min(width, len(words))
    last = len(words) - width + 1
    total = np.full(last, width, np.uint64)
    for i in range(width):
        total += words[i : i + last] * _PLACE[i % len(_PLACE)]
    return np.unique(_mixed(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The 64 minimum hashes of a non-empty shingle set, 16 bits each."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(hashes), 4096):
        part = (hashes[low : low + 4096] ^ _FLIP) * _FACTOR
        np.minimum(least, part.min(axis=1), out=least)
    return (_mixed(least) >> np.uint64(48)).astype(np.uint16)


def _features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch["text"]:
            hashes = shingle_hashes(text)
            sizes.append(len(hashes))
            digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
            signatures.append(signature(hashes).tobytes() if len(hashes) else None)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests, "signature": signatures})


def _index_keys(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each chunk's keys: the chunk with one value left out, tagged with the chunk and the place left out."""
    chunks = VALUES // CHUNK
    for batch in batches:
        if batch.empty:
            continue
        values = np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(-1, chunks, CHUNK).astype(np.int64)
        keys = np.empty_like(values)
        for out in range(CHUNK):
            left = np.delete(values, out, axis=2)
            tag = np.arange(chunks) * CHUNK + out
            keys[:, :, out] = (tag << 48) | (left[:, :, 0] << 32) | (left[:, :, 1] << 16) | left[:, :, 2]
        yield pd.DataFrame({"key": keys.ravel(), "doc": np.repeat(batch["doc"].to_numpy(), VALUES)})


def _close_signatures(group: pd.DataFrame) -> dict[str, np.ndarray]:
    docs = group["doc"].to_numpy()
    values = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(-1, VALUES)
    a, b = spanning_links(
        len(docs), lambda i, rest: np.count_nonzero(values[rest] != values[i], axis=1) <= MAX_DISTANCE
    )
    return {"a": docs[a], "b": docs[b]}


def _shingles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        hashes = [shingle_hashes(text).tobytes() for text in batch["text"]]
        yield pd.DataFrame({"cell": batch["cell"], "blocks": batch["blocks"], "doc": batch["doc"], "hashes": hashes})


def _similar_sets(group: pd.DataFrame) -> dict[str, np.ndarray]:
    docs = group["doc"].to_numpy()
    sizes = np.array([len(h) // 8 for h in group["hashes"]])
    names, ids = np.unique(np.frombuffer(b"".join(group["hashes"]), np.uint64), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        own = np.zeros(len(names), np.int32)
        own[ids[starts[i] : starts[i + 1]]] = 1
        if 2 * len(rest) > len(docs):
            shared = np.add.reduceat(own[ids], starts[:-1])[rest]
        else:
            shared = np.array([own[ids[starts[j] : starts[j + 1]]].sum() for j in rest])
        return 100 * shared >= SIMILAR_PERCENT * (sizes[i] + sizes[rest] - shared)

    a, b = spanning_links(len(docs), linked)
    return {"a": docs[a], "b": docs[b]}


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each document's group of near-duplicates: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when the shared part of their shingle sets is at
    least 75% of the union. ``component_id`` is the smallest ``doc_id``
    reachable over links, and ``kept`` marks that document. Null and empty
    texts have no shingles and are linked with nothing; rows without a
    ``doc_id`` are never kept. Columns other than ``doc_id`` and ``text`` are ignored.

    Equal sets collapse into one member first. Members of one index bucket are
    compared by signature, which leaves cells of possibly similar documents;
    within a cell, full sets decide. Large buckets and cells are dealt into
    blocks, and each task returns at most one link per member.
    """
    features = stored(
        docs.select("doc_id", "text").mapInPandas(
            _features, "doc_id long, n_shingles long, digest binary, signature binary"
        ),
        "signatures",
    )
    members = stored(
        features.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size")),
        "members",
    )
    keys = members.select("doc", "signature").mapInPandas(_index_keys, "key long, doc long")
    # Similar documents share many keys; buckets with the same members are compared once.
    buckets = (
        keys.groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("doc")).alias("x"),
            F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y"),
        )
        .where("n > 1")
        .groupBy("n", "x", "y")
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks"))
    )
    meetings = keys.join(buckets, "key").join(members.select("doc", "signature"), "doc")
    close = map_groups(
        block_pairs(meetings, "blocks", "doc"), ["key", "low", "high"], _close_signatures, "a long, b long"
    )
    cells = stored(
        connected_components(close)
        .select(F.col("node").alias("doc"), F.col("component").alias("cell"))
        .join(members.select("doc", "size"), "doc"),
        "cells",
    )
    sizes = cells.groupBy("cell").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    sets = (
        docs.select(F.col("doc_id").alias("doc"), "text")
        .join(join_grouped(cells.select("doc", "cell"), sizes, "cell").hint("merge"), "doc")  # cells grow with the corpus
        .mapInPandas(_shingles, "cell long, blocks long, doc long, hashes binary")
    )
    links = map_groups(block_pairs(sets, "blocks", "doc"), ["cell", "low", "high"], _similar_sets, "a long, b long")
    groups = members.select("digest", "doc").join(
        connected_components(links).withColumnRenamed("node", "doc"), "doc", "left"
    )
    component = F.coalesce("component", "doc", "doc_id")
    return (
        features.select("doc_id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
        )
    )
