"""Document fingerprints that stay alike when a text is edited: quartile bucket digests.

Every byte forms triplets with pairs of the four bytes before it. The triplets
are hashed into buckets and counted. The fingerprint says for each bucket in
which quartile of all counts it lies, and how long the text is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.work import stored

BUCKETS = 256
#: Distances back from a byte to the two others of its triplets.
PAIRS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
_PIECE = 1 << 18
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def bucket_counts(data: np.ndarray) -> np.ndarray:
    """How many hashed triplets of the bytes fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for low in range(0, max(1, len(data) - 4), _PIECE):
        part = data[low : low + _PIECE + 4].astype(np.uint32)
        if len(part) < 5:
            part = np.concatenate([np.zeros(5 - len(part), np.uint32), part])
        back = [part[4 - i : len(part) - i] * _FACTORS[i] for i in range(5)]
        for salt, (i, j) in enumerate(PAIRS, 1):
            mixed = back[0] + back[i] + back[j] + np.uint32(salt)
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount((mixed >> np.uint32(24)).astype(np.intp), minlength=BUCKETS)
    return counts


def fingerprint(text: str | None) -> str:
    """The digest in hexadecimal: length on a logarithmic scale, then two bits for each bucket. A null text is empty."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return "00" + "00" * (BUCKETS // 4)
    counts = bucket_counts(data)
    limits = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quartiles = np.searchsorted(limits, counts, "right").astype(np.uint8).reshape(-1, 4)
    packed = quartiles @ np.array([64, 16, 4, 1], np.uint8)
    length = min(255, 1 + round(8 * math.log2(len(data))))
    return bytes([length]).hex() + packed.astype(np.uint8).tobytes().hex()


def difference(a: str, b: str) -> int:
    """Quartile steps between two fingerprints, opposite quartiles counting double, plus steps of length."""
    first, second = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (a, b))
    bits = np.array([6, 4, 2, 0], np.uint8)
    steps = np.abs(
        ((first[1:, None] >> bits) & 3).astype(np.int64) - ((second[1:, None] >> bits) & 3).astype(np.int64)
    )
    return int(steps.sum() + 3 * (steps == 3).sum() + abs(int(first[0]) - int(second[0])))


#: The difference of unrelated byte sequences, on average; from there on likeness is 0.
UNRELATED = round(BUCKETS * 1.625)


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, falling to 0 for those as different as unrelated ones."""
    return max(0.0, 1 - difference(a, b) / UNRELATED)


def edited(text: str, other: str) -> str:
    """``text`` with its last quarter of characters replaced by the first as many of ``other``."""
    part = len(text) // 4
    return text[: len(text) - part] + other[:part]


COLUMNS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compared(doc_id: int | None, text: str, own: str, other: str, others: str) -> tuple:
    changed = edited(text, other)
    print_changed = fingerprint(changed)
    digest = hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest()
    return doc_id, len(text), digest, own, print_changed, likeness(own, print_changed), likeness(own, others)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint, and how it holds up: compared with an edited copy and with the next document.

    The edited copy has the last quarter of its characters taken from the next
    document in the order of ``doc_id`` (after the last: the first). Rows with
    equal ids stand in the order of their texts, null first, and a null text
    counts as empty. A single document is its own next. Other columns are ignored.

    Documents are sorted into files, and each task compares the neighbours in
    its file. Only the last document of a file waits for the first of the next file.
    """

    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split(" ")[0] for field in COLUMNS.split(", ")] + ["shard", "first_text", "last_text"]
        shard, first, held = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                own = fingerprint(text)
                if held:
                    rows.append((*_compared(*held, text, own), shard, first, None))
                    first = None
                else:
                    first = text
                held = (doc_id, text, own)
            yield pd.DataFrame(rows, columns=names)
        if held:
            doc_id, text, own = held
            yield pd.DataFrame([(doc_id, len(text), None, own, None, None, None, shard, first, text)], columns=names)

    def close(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                _compared(doc_id, text, own, other, fingerprint(other))
                for doc_id, text, own, other in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(rows, columns=[field.split(" ")[0] for field in COLUMNS.split(", ")])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    digests = stored(
        ordered.mapInPandas(digest, f"{COLUMNS}, shard int, first_text string, last_text string"), "fingerprints"
    )
    firsts = digests.where("first_text is not null")
    in_order = Window.orderBy("shard")  # one row for each file
    following = firsts.select(
        "shard",
        F.coalesce(F.lead("shard").over(in_order), F.first("shard").over(in_order)).alias("next_shard"),
    )
    last = (
        digests.where("last_text is not null")
        .select("shard", "doc_id", "last_text", "fingerprint")
        .join(following, "shard")
        .join(firsts.select(F.col("shard").alias("next_shard"), "first_text"), "next_shard")
        .select("doc_id", "last_text", "fingerprint", "first_text")
    )
    whole = digests.where("last_text is null").select(*[field.split(" ")[0] for field in COLUMNS.split(", ")])
    return whole.union(last.mapInPandas(close, COLUMNS))
