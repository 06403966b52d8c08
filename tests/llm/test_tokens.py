"""Encoding against the tokenizers library, and token files as an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamtally.llm import queries, token_files
from streamtally.llm.bpe import encode_documents
from streamtally.llm.token_files import Grammar, LibraryEncoding, read_token_files, write_token_files
from streamtally.sources.tables import read_table

ODD_TEXTS = [
    None, "", " \n ", "It's THE end, isn't it?", "<|endoftext|>a<|startoftext|> B <|ENDOFTEXT|>", "\x1c a b\x85c\x0bd",
    "é é ﬁ İI ſ ΑΣ ΌΣΟΣ", "12 3½² ³", "😀 漢字 ทดสอบ", "word " * 3000, "ab" * 60_000, "\x00\x7f", "same", "same",
    "\u1dfb\u0e02p\u0c5c \u058c\u259b\u0369\u034ax a\u1df6\u0327", "\ua7dcx, слово, слово",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.word_tokenizer())


def test_ids_and_text_equal_the_library(spark, library):
    rows = list(enumerate(ODD_TEXTS))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, token_ids string")
    found = {r.doc_id: r for r in encode_documents(docs, queries.word_tokenizer()).collect()}
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id].token_ids == ids
        assert found[doc_id].decoded == library.decode(ids, skip_special_tokens=False)


def test_a_word_is_looked_up_once_whatever_punctuation_follows(library):
    with open(queries.word_tokenizer(), encoding="utf-8") as file:
        encoding = LibraryEncoding(file.read())
    texts = ["tree tree, tree. Tree!? tree;", "été: été, tree."]
    assert [ids.tolist() for ids in encoding.encode(texts)] == [library.encode(text).ids for text in texts]
    assert set(encoding) == {"tree", "été", ",", ".", "!?", ";", ":"}


def test_punctuation_splits_words_as_the_library_does(library):
    with open(queries.word_tokenizer(), encoding="utf-8") as file:
        encoding = LibraryEncoding(file.read())
    rng = random.Random(5)
    parts = ["'s", "'", "a", "B", "é", "÷", "J\u030c", "ж", "Σ", "1", "½", ".", ",", "...", "!?", " ", "\n", "-", "’", "漢", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(3000)]
    assert [ids.tolist() for ids in encoding.encode(texts)] == [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]


def test_stored_documents_equal_the_library(spark, library, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    start, files = 0, {r.doc_id: r for r in queries.token_files(spark, small_dir).collect()}
    digests = {r.doc_id: r for r in queries.token_digests(spark, small_dir).collect()}
    assert set(texts) == set(files) == set(digests)
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert digests[doc_id].n_tokens == len(ids)
        assert digests[doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert digests[doc_id].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
        ids.append(1)
        assert (files[doc_id].start, files[doc_id].n_tokens) == (start, len(ids))
        assert files[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_files_with_many_small_blocks(spark, library, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    rows = [(i * 3 - 5, text) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    write_token_files(docs, f"{scratch_dir}/files", queries.word_tokenizer())
    start = 0
    for row in read_token_files(spark, f"{scratch_dir}/files").orderBy("doc_id").collect():
        ids = [*library.encode(dict(rows)[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, f"{scratch_dir}/files", queries.word_tokenizer())
    assert read_token_files(spark, f"{scratch_dir}/files").collect() == []
    assert encode_documents(docs, queries.word_tokenizer()).collect() == []


def test_frequent_pairs_are_all_found_when_hashes_collide():
    rng = np.random.default_rng(3)
    names = rng.integers(0, 60_000, (8_000, 2), np.uint32)
    symbols = np.repeat(names, rng.integers(10, 24, len(names)), axis=0).ravel()
    places = np.arange(0, len(symbols), 2)
    pairs = [(int(symbols[place]) << 32) | int(symbols[place + 1]) for place in places]
    frequent = sorted(pair for pair, count in Counter(pairs).items() if count >= token_files.MIN_PAIR_COUNT)
    found_places, found, found_names = token_files._frequent_pairs(symbols, places, len(names))
    assert found_names.tolist() == frequent
    ranks = {pair: rank for rank, pair in enumerate(frequent)}
    expected = [(place, ranks[pair]) for place, pair in zip(places.tolist(), pairs) if pair in ranks]
    assert list(zip(found_places.tolist(), found.tolist())) == expected


def test_grammar_reads_any_range(monkeypatch):
    monkeypatch.setattr(token_files, "MIN_PAIR_COUNT", 16)
    rng = random.Random(3)
    phrases = [[rng.randrange(50) for _ in range(rng.randint(2, 9))] for _ in range(20)]
    docs = [[i for _ in range(rng.randint(1, 60)) for i in rng.choice(phrases)] for _ in range(80)] + [[7] * 999, [1]]
    ids = np.array([i for doc in docs for i in doc], np.uint32)
    grammar = Grammar.build(ids, np.array([len(doc) for doc in docs]), 100)
    assert len(grammar.symbols) < len(ids) / 3
    assert (grammar.read() == ids).all()
    for _ in range(200):
        start, count = rng.randrange(len(ids) + 5), rng.randrange(300)
        assert (grammar.read(start, count) == ids[start : start + count]).all()


def test_single_documents_are_read_from_their_block_alone(spark, library, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 2_000)
    rows = [(i, f"the same words again and again and number {i} " * 20) for i in range(60)] + [(7, "another seven")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch_dir}/files", queries.word_tokenizer())
    found = token_files.read_documents(spark, f"{scratch_dir}/files", [7, 31, 999]).collect()
    expected = [(i, np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()) for i, text in rows if i in (7, 31)]
    assert sorted((r.doc_id, bytes(r.token_ids)) for r in found) == sorted(expected)
