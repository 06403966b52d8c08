"""Token files: whole corpora as ids, compressed per block with a Re-Pair grammar.

A block holds consecutive documents. Frequent pairs of neighbouring ids are
replaced by new symbols, again and again; the block stores the rules, how many
ids each rule expands to, and the remaining symbols. With the lengths a reader
finds any position and expands only the symbols that cover it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from streamtally.llm.bpe import BytePairEncoding

END_ID = 1
#: Ids in a block, unless one document has more.
BLOCK_TOKENS = 2_000_000
#: Rules of a block; with a vocabulary of up to 49,408 ids, all symbols then fit in 16 bits.
MAX_RULES = 16_000
MIN_PAIR_COUNT = 16
_SLOTS = 1 << 20

BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),  # the file's place among all files
        "offset": pa.int64(),  # ids before the block in its file
        "tokens": pa.int64(),
        "first_rule": pa.int32(),
        "symbol_bytes": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int32()),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "symbols": pa.binary(),
    }
)


class LibraryEncoding(BytePairEncoding):
    """The same splitting, with each piece merged by the tokenizers library."""

    def __init__(self, spec: str) -> None:
        super().__init__(spec)
        self._model = self._tokenizer.model

    def merge(self, piece: str) -> list[int]:
        return [token.id for token in self._model.tokenize(piece)]


@functools.lru_cache(maxsize=1)
def encoder(spec: str) -> LibraryEncoding:
    """One encoder for each Python worker, so that later tasks find the words remembered."""
    return LibraryEncoding(spec)


def _frequent_pairs(symbols: np.ndarray, places: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of pairs that begin at ``places``: where the ``most`` frequent begin, which of them stand there, and these pairs."""
    # Counts by a hash of the pair spare sorting the rare ones.
    left, right = symbols[places], symbols[places + 1]
    slots = ((left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA6B)) >> np.uint32(12)).astype(np.intp)
    filled = np.bincount(slots, minlength=_SLOTS)
    often = filled >= MIN_PAIR_COUNT
    if np.count_nonzero(often) > most:
        often = filled >= np.partition(filled[often], -most)[-most]
    kept = often[slots]
    places, slots = places[kept], slots[kept]
    pairs = (left[kept].astype(np.uint64) << np.uint64(32)) | right[kept]
    # One pair of each slot is counted there; only the others, mostly few and rare, are sorted.
    holders = np.zeros(_SLOTS, np.uint64)
    holders[slots] = pairs
    held = holders[slots] == pairs
    often = np.flatnonzero(np.bincount(slots[held], minlength=_SLOTS) >= MIN_PAIR_COUNT)
    others, counts = np.unique(pairs[~held], return_counts=True)
    names = np.sort(np.concatenate([holders[often], others[counts >= MIN_PAIR_COUNT]]))[:most]
    if not len(names):
        return places[:0], places[:0], names

    def rank(wanted: np.ndarray) -> np.ndarray:
        found = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
        return np.where(names[found] == wanted, found, -1)

    ranks = np.full(_SLOTS, -1)
    ranks[often] = rank(holders[often])
    found = ranks[slots]
    found[~held] = rank(pairs[~held])
    named = found >= 0
    return places[named], found[named], names


@dataclass
class Grammar:
    """Rules (pairs of symbols) from ``first_rule`` on, the ids each expands to, and the remaining symbols."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, doc_tokens: np.ndarray, first_rule: int) -> Grammar:
        """Replace frequent pairs until none is left or ``MAX_RULES`` are made; no symbol spans two documents."""
        symbols = ids.astype(np.uint32)
        last = np.zeros(len(ids), bool)
        last[np.cumsum(doc_tokens) - 1] = True
        rules, lengths = np.empty((0, 2), np.uint32), np.ones(first_rule, np.uint32)
        places = np.flatnonzero(~last[:-1])
        while len(places) and len(rules) < MAX_RULES:
            places, found, names = _frequent_pairs(symbols, places, MAX_RULES - len(rules))
            if not len(places):
                break
            # Of pairs that overlap, every second one stands.
            fresh = np.concatenate([[True], np.diff(places) != 1])
            run_start = places[np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))]
            stands = (places - run_start) & 1 == 0
            places, found = places[stands], found[stands]
            symbols[places] = first_rule + len(rules) + found
            last[places] = last[places + 1]
            keep = np.ones(len(symbols), bool)
            keep[places + 1] = False
            symbols, last = symbols[keep], last[keep]
            added = np.stack([names >> np.uint64(32), names & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
            rules = np.concatenate([rules, added])
            lengths = np.concatenate([lengths, lengths[added[:, 0]] + lengths[added[:, 1]]])
            # All other frequent pairs are replaced, so only pairs with a new symbol can be frequent next.
            new = symbols >= first_rule + len(rules) - len(names)
            places = np.flatnonzero((new[:-1] | new[1:]) & ~last[:-1])
        return cls(first_rule, rules, lengths[first_rule:], symbols)

    def read(self, start: int = 0, count: int | None = None) -> np.ndarray:
        """``count`` ids from position ``start`` on (all by default); only symbols that cover them are expanded."""
        lengths = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        ends = np.cumsum(lengths[self.symbols])
        total = int(ends[-1]) if len(ends) else 0
        stop = total if count is None else min(total, start + count)
        if start >= stop:
            return np.empty(0, np.uint32)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[low - 1]) if low else 0
        symbols = self.symbols[low:high]
        if len(symbols) <= len(self.rules):
            return self._expanded(symbols.astype(np.uint32))[start - skipped : stop - skipped]
        counts = lengths[symbols]
        # What each symbol stands for: ids for themselves, then the rules written out one after another.
        rules = np.arange(self.first_rule, self.first_rule + len(self.rules), dtype=np.uint32)
        table = np.concatenate([np.arange(self.first_rule, dtype=np.uint32), self._expanded(rules)])
        places = np.cumsum(lengths) - lengths
        shift = places[symbols] - (np.cumsum(counts) - counts)
        ids = table[np.repeat(shift, counts) + np.arange(counts.sum())]
        return ids[start - skipped : stop - skipped]

    def _expanded(self, ids: np.ndarray) -> np.ndarray:
        """The ids that symbols stand for, in order."""
        while (rule := ids >= self.first_rule).any():
            places = np.cumsum(1 + rule) - 1 - rule
            pairs = self.rules[ids[rule] - self.first_rule]
            wider = np.empty(len(ids) + len(pairs), np.uint32)
            wider[places] = ids
            wider[places[rule]] = pairs[:, 0]
            wider[places[rule] + 1] = pairs[:, 1]
            ids = wider
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode every text and write the ids to ``path``, documents in ascending ``doc_id`` order.

    Each document ends with id 1; a null or empty text has only that. Rows with
    equal ids stand next to each other, rows without an id first. Files are
    Parquet with a row for each block, so Spark's commit of the write makes a
    lost executor harmless. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, shard, offset = encoder(spec.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in ids], np.int32)
            grammar = Grammar.build(np.concatenate(ids), lengths, own.size)
            width = 2 if own.size + len(grammar.rules) <= 1 << 16 else 4
            values = [
                [shard], [offset], [int(lengths.sum())], [own.size], [width], [doc_ids], [lengths],
                [grammar.rules.tobytes()], [grammar.lengths.tobytes()], [grammar.symbols.astype(f"<u{width}").tobytes()],
            ]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, BLOCK_SCHEMA.types)], schema=BLOCK_SCHEMA)

        held = 0
        for doc_id, found in own.encode_rows(batches):
            doc_ids.append(doc_id)
            ids.append(np.append(found, np.uint32(END_ID)))
            held += len(ids[-1])
            if held >= BLOCK_TOKENS:
                yield block()
                offset, held, doc_ids, ids = offset + held, 0, [], []
        if doc_ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, from_arrow_schema(BLOCK_SCHEMA)).write.parquet(path)


def _grammar(block: dict) -> Grammar:
    return Grammar(
        block["first_rule"],
        np.frombuffer(block["rules"], "<u4").reshape(-1, 2),
        np.frombuffer(block["lengths"], "<u4"),
        np.frombuffer(block["symbols"], f"<u{block['symbol_bytes']}"),
    )


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``token_ids`` of a few documents of the token files at ``path``.

    Only blocks that hold one of them are opened, and there only the rules that
    the documents use are expanded. Unknown ids give no row.
    """
    wanted = set(doc_ids)

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            grammar, ends = _grammar(block), np.cumsum(block["doc_tokens"])
            found = [place for place, doc_id in enumerate(block["doc_ids"]) if doc_id in wanted]
            ids = [grammar.read(int(ends[i]) - block["doc_tokens"][i], block["doc_tokens"][i]) for i in found]
            columns = [pa.array([block["doc_ids"][i] for i in found], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids"])

    files = spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(path)
    holding = files.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(x).cast("long") for x in doc_ids])))
    return holding.mapInArrow(documents, "doc_id long, token_ids binary")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files at ``path``: ``doc_id``, ``start`` and ``token_ids``.

    ``start`` counts the ids of all documents before; ``token_ids`` holds
    little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (  # one row for each file, however large the corpus
        files.groupBy("shard")
        .agg(F.sum("tokens").alias("tokens"))
        .select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))
    )

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            grammar = _grammar(block)
            ends = np.cumsum(block["doc_tokens"])
            starts = ends - block["doc_tokens"]
            ids = grammar.read().astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(np.full(len(ends), block["shard"], np.int32)),
                    pa.array(block["offset"] + starts),
                    pa.array([ids[low:high].tobytes() for low, high in zip(starts, ends)], pa.binary()),
                ],
                ["doc_id", "shard", "place", "token_ids"],
            )

    return (
        files.mapInArrow(documents, "doc_id long, shard int, place long, token_ids binary")
        .join(F.broadcast(starts), "shard")
        .select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "token_ids")
    )
