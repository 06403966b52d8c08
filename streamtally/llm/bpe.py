"""Byte-pair encoding and decoding with a public tokenizer file.

Text is normalised and split as the file says. Each piece is then merged with a
priority queue of merge ranks over a doubly linked list of symbols; queue
entries whose symbols have changed since are skipped. A piece of n symbols
takes O(n log n) steps, so one very long word is no problem.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Words and pieces whose ids a Python worker remembers before it forgets those not seen since the last time.
REMEMBERED_WORDS = 200_000
#: Characters of text that are encoded together, unless one text has more.
BATCH_CHARACTERS = 8_000_000
#: Tokens gathered before a batch goes back to Spark.
BATCH_TOKENS = 1_000_000


def byte_names() -> dict[int, str]:
    """The character that stands for each byte: itself where it prints, else the next one from U+0100 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in prints]
    return {byte: chr(byte) for byte in prints} | {byte: chr(256 + i) for i, byte in enumerate(others)}


#: Characters that Unicode versions may normalise or lower-case in different ways: all outside long-settled blocks.
_UNSETTLED = re.compile("[^\0-\u07bf\u2000-\u2bff\u3000-\ua4cf\uac00-\ud7a3\uff00-\uffef\U0001f000-\U0001faff\U00020000-\U0002a6df]")
#: A settled letter before punctuation that ends a word: a new piece always starts between them.
_LETTER_THEN_MARKS = "([a-z\u00df-\u00f6\u00f8-\u024f\u0430-\u045f])([!,.:;?]+(?: |$))"


class BytePairEncoding(dict):
    """Ids of words as little-endian 32-bit integers, filled on demand, for a tokenizer file given as its JSON text.

    The file must hold a byte-level BPE model behind a split pattern, with
    nothing but NFC, white-space replacement and lower-casing before it. Words
    are split at spaces and line ends, and from punctuation after them where the
    pattern does so too. No piece spans two words, so a text's ids are those of
    its words in order, and a word's those of its pieces.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        settings = json.loads(spec)
        steps = settings["normalizer"]["normalizers"]
        split, _ = settings["pre_tokenizer"]["pretokenizers"]
        if {step["type"] for step in steps} - {"NFC", "Replace", "Lowercase"} or settings["decoder"]:
            raise ValueError("the tokenizer file has a normalizer or decoder that this encoder does not know")
        self._lower = any(step["type"] == "Lowercase" for step in steps)
        self._pieces_in = regex.compile(split["pattern"]["Regex"]).findall
        # Where the pattern takes letters in runs, a word of letters alone is one piece.
        self._whole_words = r"[\p{L}]+" in split["pattern"]["Regex"]
        self._suffix = settings["model"]["end_of_word_suffix"] or ""
        self._ids: dict[str, int] = settings["model"]["vocab"]
        self._merges = {}
        for rank, (left, right) in enumerate(settings["model"]["merges"]):
            self._merges[self._ids[left], self._ids[right]] = (rank, self._ids[left + right])
        self._special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self._find_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._bytes = byte_names()
        self._earlier: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(spec)
        names = {**self._ids, **self._special}
        self.size = max(names.values()) + 1
        self._tokens = [""] * self.size
        for token, number in names.items():
            self._tokens[number] = token

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece: the lowest-ranked adjacent pair merges first, the leftmost among equals."""
        merges = self._merges
        names = [*piece[:-1], piece[-1] + self._suffix]
        symbols: list[int | None] = [self._ids[name] for name in names if name in self._ids]
        end = len(symbols)
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = []
        for left in range(end - 1):
            if found := merges.get((symbols[left], symbols[left + 1])):
                queue.append((found[0], left, found))
        heapq.heapify(queue)
        while queue:
            _, left, found = heapq.heappop(queue)
            right = following[left]
            if symbols[left] is None or right == end or merges.get((symbols[left], symbols[right])) != found:
                continue  # an earlier merge took one of its symbols
            symbols[left], symbols[right] = found[1], None
            following[left] = after = following[right]
            if after < end:
                previous[after] = left
                if found := merges.get((symbols[left], symbols[after])):
                    heapq.heappush(queue, (found[0], left, found))
            before = previous[left]
            if before >= 0 and (found := merges.get((symbols[before], symbols[left]))):
                heapq.heappush(queue, (found[0], before, found))
        return [symbol for symbol in symbols if symbol is not None]

    def _packed(self, piece: str) -> bytes:
        ids = self.merge(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self._earlier = dict(self)
            self.clear()
        ids = self._earlier.get(word)
        if ids is None:
            if word.startswith("\n"):
                ids = struct.pack("<I", int(word[1:]))
            elif self._whole_words and word.isalpha():
                ids = self._packed(word if word.isascii() else word.encode().decode("latin-1").translate(self._bytes))
            elif not word.isascii():  # the library knows best which signs are letters
                ids = b"".join(self._packed(piece) for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(word))
            elif len(pieces := self._pieces_in(word)) == 1 and len(pieces[0]) == len(word):
                ids = self._packed(word.translate(self._bytes))
            else:
                ids = b"".join(map(self.__getitem__, pieces))
        self[word] = ids
        return ids

    def _words(self, text: str) -> str:
        """The normalised text with single spaces between words; a special token is its id behind a line end."""
        if any(token in text for token in self._special):
            parts = self._find_special.split(text)
            return " ".join(f"\n{self._special[part]}" if part in self._special else self._words(part) for part in parts)
        if not text.isascii() and _UNSETTLED.search(text):
            return self._tokenizer.normalizer.normalize_str(text)  # slow, but right by definition
        text = unicodedata.normalize("NFC", text)
        if self._lower:
            text = text.replace("\u03a3", "\u03c3").lower()  # a capital sigma is lower-cased alike everywhere
        return text.replace("\n", " ")

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of whole texts, without any that a template would add; every different word is looked up once."""
        normal = pa.array(map(self._words, texts), pa.large_string())
        if self._whole_words:
            normal = pc.replace_substring_regex(normal, _LETTER_THEN_MARKS, r"\1 \2")
        words = pc.split_pattern(normal, " ")
        found = words.values.dictionary_encode()
        known = pa.array(list(map(self.__getitem__, found.dictionary.to_numpy(zero_copy_only=False))), pa.large_binary())
        _, ends, ids = known.take(found.indices).buffers()
        bounds = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()] // 4
        flat = np.frombuffer(ids or b"", "<u4")
        return [flat[low:high] for low, high in zip(bounds, bounds[1:])]

    def encode_rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        """``doc_id`` and ids of every row, some texts at a time; a null ``text`` has no ids."""
        doc_ids, texts, held = [], [], 0
        for rows in batches:
            for doc_id, text in zip(rows.column("doc_id"), rows.column("text")):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= BATCH_CHARACTERS:
                    yield from zip(doc_ids, self.encode(texts))
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield from zip(doc_ids, self.encode(texts))

    def decode(self, ids: Iterable[int]) -> str:
        """Vocabulary strings of the ids, special ones included, joined by spaces."""
        return " ".join(map(self._tokens.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def encoder(spec: str) -> BytePairEncoding:
    """One encoder for each Python worker, so that later tasks find the words remembered."""
    return BytePairEncoding(spec)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and the ``decoded`` text of every document.

    A null text counts as empty and has no ids. Other columns are ignored, and
    repeated rows are encoded each on their own. ``tokenizer_path`` is a
    tokenizer file with a BPE model and no decoder; only the machine that starts the job reads it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(spec.value)

        def batch(doc_ids: list, ids: list, decoded: list) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32()))
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), lists, pa.array(decoded, pa.string())],
                ["doc_id", "token_ids", "decoded"],
            )

        doc_ids, ids, decoded, tokens = [], [], [], 0
        for doc_id, found in own.encode_rows(batches):
            doc_ids.append(doc_id)
            ids.append(found.astype(np.int32))
            decoded.append(own.decode(found.tolist()))
            tokens += len(found)
            if tokens >= BATCH_TOKENS:
                yield batch(doc_ids, ids, decoded)
                doc_ids, ids, decoded, tokens = [], [], [], 0
        if doc_ids:
            yield batch(doc_ids, ids, decoded)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>, decoded string")
