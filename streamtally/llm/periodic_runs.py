"""Periodic runs of words: passages that repeat the same few words at least four times over.

Repetition of this kind comes from broken crawls and looping generators. Runs
are found by block convolution. At each dyadic scale the text is cut into
blocks, and the sums of squared differences between a block and all places in
the window behind it come from one number-theoretic transform. A sum of zero
means that the block occurs again at that distance. Each such distance is then
extended to both sides, word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run is at least so long, and at least so many times its period.
LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Characters of text that are searched together, unless one text has more.
BATCH_CHARACTERS = 4_000_000
#: Values transformed at once, unless one block has more.
_TRANSFORMED = 1 << 19

#: A prime below 2**32 with roots of unity for every power of two up to 2**30, and a generator of its units.
PRIME, _GENERATOR = 3 * 2**30 + 1, 5
_P = np.uint64(PRIME)


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1 (a power of two) modulo ``PRIME``."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % _P])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        root = _powers(pow(_GENERATOR, (PRIME - 1) // (2 * half), PRIME), half)
        rows = np.stack([(low + high) % _P, (low + _P - high) % _P * root % _P], axis=2)
        half //= 2
    return rows.reshape(count, size)


def _inverse(rows: np.ndarray) -> np.ndarray:
    """The rows whose transform ``rows`` is."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        root = _powers(pow(_GENERATOR, PRIME - 1 - (PRIME - 1) // (2 * half), PRIME), half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * root % _P
        rows = np.stack([(low + high) % _P, (low + _P - high) % _P], axis=2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % _P


def _repeats(values: np.ndarray, starts: np.ndarray, block: int, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks at ``starts`` occur again, and at which distances from ``nearest`` to ``farthest``."""
    width = block + farthest - nearest
    padded = np.concatenate([values, np.zeros(block + farthest, np.uint64)])
    found, distances = [], []
    step = max(1, _TRANSFORMED // (2 * block))
    for low in range(0, len(starts), step):
        part = starts[low : low + step, None]
        own, window = np.zeros((2, len(part), 2 * block), np.uint64)
        own[:, -np.arange(block)] = mine = padded[part + np.arange(block)]
        window[:, :width] = padded[part + nearest + np.arange(width)]
        products = _inverse(_transform(own) * _transform(window) % _P)[:, : width - block + 1]
        sums = np.cumsum(np.pad(window[:, :width] ** 2 % _P, ((0, 0), (1, 0))), axis=1)
        squares = (mine**2 % _P).sum(axis=1)[:, None] + sums[:, block:] - sums[:, :-block]
        row, distance = np.nonzero(squares % _P == 2 * products % _P)
        found.append(part[row, 0])
        distances.append(distance + nearest)
    return np.concatenate(found), np.concatenate(distances)


def _next_distance(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How far behind each word the same word stands again in its text; a very large number if it does not."""
    order = np.argsort(words, kind="stable")
    distance = np.full(len(words), np.iinfo(np.int64).max)
    again = np.flatnonzero(words[order][1:] == words[order][:-1])
    distance[order[again]] = order[again + 1] - order[again]
    stop = np.repeat(ends, np.diff(ends, prepend=0))
    distance[distance >= stop - np.arange(len(words))] = np.iinfo(np.int64).max
    return distance


def _extended(words: np.ndarray, offset: int, period: int) -> np.ndarray:
    """All runs with ``period``, or a part of it, in one text: rows of start (``offset`` more), length and period."""
    equal = np.pad(words[period:] == words[:-period], 1).view(np.int8)
    first, last = np.flatnonzero(np.diff(equal)).reshape(-1, 2).T
    length = last - first + period
    whole = length >= max(LEAST_WORDS, LEAST_REPEATS * period)
    return np.stack([first[whole] + offset, length[whole], np.full(whole.sum(), period)], axis=1)


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs in texts that stand one after another, as rows of text, start, length and period.

    ``words`` holds a number for each word, ``ends`` where each text ends. A run
    is a stretch that repeats with its smallest period, is at least
    ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods long, and can't be
    extended. Rows are sorted by text, start and period.

    A run holds a whole block that stands again one period later. Blocks with
    a word that doesn't recur within reach can't, and are not transformed.
    Neither are blocks inside a run that is known already: there, only
    multiples of its period match.
    """
    # Random values make sums that are zero only modulo the prime rare; extending drops what is left of them.
    values = np.random.default_rng(7).integers(0, PRIME, int(words.max(initial=0)) + 1, dtype=np.uint64)[words]
    reach, starts = _next_distance(words, ends), np.r_[0, ends[:-1]]
    longest = int((ends - starts).max(initial=0))
    covered = np.zeros(len(words), np.int64)  # where the known run ends that begins at a word
    runs, block = [np.empty((0, 3), np.int64)], 2
    while LEAST_REPEATS * (nearest := (2 * block + 1) // 3) <= longest:
        farthest = (4 * block + 1) // 3 - 1
        reach = np.pad(reach, (0, len(reach) % 2), constant_values=np.iinfo(np.int64).max).reshape(-1, 2).max(axis=1)
        known = np.maximum.accumulate(covered)
        blocks = np.flatnonzero(reach <= farthest) * block
        blocks = blocks[known[blocks] < blocks + block + farthest]
        if blocks.size:
            at, distance = _repeats(values, blocks, block, nearest, farthest)
            new = known[at] < at + block + distance
            pairs = np.unique(np.stack([np.searchsorted(ends, at[new], "right"), distance[new]], axis=1), axis=0)
            for text, period in pairs.tolist():
                runs.append(found := _extended(words[starts[text] : ends[text]], starts[text], period))
                np.maximum.at(covered, found[:, 0], found[:, 0] + found[:, 1])
        block *= 2
    found = np.concatenate(runs)
    found = found[np.lexsort(found.T[::-1])]
    # A stretch also repeats with multiples of its period; the smallest comes first.
    found = found[(np.diff(found[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    text = np.searchsorted(ends, found[:, 0], "right")
    return np.column_stack([text, found[:, 0] - starts[text], found[:, 1:]]) if len(found) else np.empty((0, 4), np.int64)


_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


def _searched(doc_ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
    split = [text.split() for text in texts]  # for bytes, white space is the six ASCII characters
    ends = np.cumsum([len(words) for words in split], dtype=np.int64)
    numbers = pa.array([word for words in split for word in words], pa.large_binary()).dictionary_encode().indices
    runs: list[list[dict[str, int]]] = [[] for _ in texts]
    found = find_runs(numbers.to_numpy(zero_copy_only=False).astype(np.int64), ends)
    for text, start, length, period in found.tolist():
        runs[text].append({"start": start, "length": length, "period": period})
    for text in np.unique(found[:, 0]):
        _, start, length, period = found[found[:, 0] == text].T
        change = np.zeros(len(split[text]) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        split[text] = [word for word, inside in zip(split[text], np.cumsum(change).tolist()) if not inside]
    collapsed = pa.array([b" ".join(words) for words in split], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(runs, pa.list_(_RUN)), collapsed], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its words with each run cut to its first period.

    Returns ``doc_id``, ``runs`` (``start``, ``length`` and ``period``, all in
    words, the first word being 0; sorted by start, then period) and
    ``collapsed``, the words left, joined by single spaces. Words are separated
    by ASCII white space and compared exactly. A null or empty text has no runs
    and collapses to an empty one. Repeated rows are searched each on their
    own, and columns other than ``doc_id`` and ``text`` are ignored.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, held = [], [], 0
        for rows in batches:
            for doc_id, text in zip(rows.column("doc_id"), rows.column("text").cast(pa.binary())):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= BATCH_CHARACTERS:
                    yield _searched(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
        if doc_ids:
            yield _searched(doc_ids, texts)

    runs = "runs array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, {runs}, collapsed string")
