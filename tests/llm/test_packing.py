"""Packing along the curve: exact ids, full sequences, and a curve that visits every cell in steps of one."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamtally.llm.curve_packing import hilbert_key, pack_documents
from streamtally.llm.queries import byte_tokenizer

SCHEMA = "doc_id long, text string, start string, key int"


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2), (2, 1)])
def test_the_curve_visits_every_cell_in_steps_of_one(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    keys = hilbert_key(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _pack(spark, rows, length):
    return pack_documents(spark.createDataFrame(rows, SCHEMA), byte_tokenizer(), length).collect()


def test_pieces_hold_every_id_once_and_sequences_are_full(spark):
    texts = ["one two  three\n\n four", "", None, "x" * 5000, "<|endoftext|> end", "naïve café 中文", "same text"] + ["same text"] * 40
    rows = [(i, text, "clash", 7) for i, text in enumerate(texts)] + [(None, "no id", None, None)] * 3
    length = 64
    pieces = _pack(spark, rows, length)
    tokenizer = Tokenizer.from_file(byte_tokenizer())
    for doc_id, text, _, _ in rows[: len(texts)]:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert b"".join(bytes(p.token_ids) for p in own) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences: dict[int, list] = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    short = 0
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        total = sum(p.length for p in own)
        short += total < length
        assert total == length or total & (total - 1) == 0
    assert short <= 6


def test_documents_on_one_subject_share_sequences(spark):
    """Made-up texts on two subjects, alternating by id, end up apart from each other."""
    subjects = ["harbour vessel anchor sailor tide captain", "tensor gradient matrix kernel layer batch"]
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(subjects[i % 2].split(), 30)), None, None) for i in range(200)]
    pieces = _pack(spark, rows, 256)
    mixed = sum(len({p.doc_id % 2 for p in pieces if p.sequence_id == s}) > 1 for s in {p.sequence_id for p in pieces})
    assert mixed <= len({p.sequence_id for p in pieces}) / 3


def test_an_empty_table_has_no_pieces(spark):
    assert _pack(spark, [], 64) == []
