"""Vector codes against a plain fit that compares every part with every entry in every round."""

from __future__ import annotations

import numpy as np

from streamtally.llm import vector_codes
from streamtally.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label string, code int"


def _plain_codes(vectors: dict[int, np.ndarray]) -> tuple[dict[int, tuple[bytes, int]], np.ndarray]:
    ids = sorted(vectors)
    parts = np.floor(np.array([vectors[i] for i in ids], np.float64) * 1024).astype(np.int64).reshape(len(ids), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    for last in [False] * 4 + [True]:
        distances = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        code = distances.argmin(axis=2)
        if last:
            error = distances.min(axis=2).sum(axis=1)
            return {i: (bytes(c.tolist()), int(e)) for i, c, e in zip(ids, code, error)}, books
        for part in range(4):
            for entry in np.unique(code[:, part]):
                books[part, entry] = parts[code[:, part] == entry, part].sum(axis=0) // (code[:, part] == entry).sum()


def test_codes_equal_a_plain_fit(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8))
    values = (centres[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 8)) * 0.2).astype(np.float32)
    values[100:140] = values[7]  # repeated vectors make ties
    rows = [(i * 3, vector.tolist(), str(i % 3), 1) for i, vector in enumerate(values)]
    unusable = [(1, None, "a", 1), (2, [float("nan")] * 8, None, 1), (4, [None] + [1.0] * 7, None, 1), (5, [], "a", None), (7, [1.0], "a", None)]
    codes = compress_vectors(spark.createDataFrame(rows + unusable, SCHEMA).repartition(5))
    expected, books = _plain_codes({i * 3: vector for i, vector in enumerate(values)})
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.vectors.collect()} == expected
    assert (codes.codebooks == books).all()


def test_bounds_spare_most_scans_once_entries_settle(monkeypatch):
    """With well separated groups of vectors, later rounds compare few parts again, and find the same entries."""
    rng = np.random.default_rng(4)
    values = (rng.normal(size=(128, 4)) * 4000)[rng.integers(0, 128, 4000)].astype(np.int64) + rng.integers(-3, 4, (4000, 4))
    code, bound, stamp = np.zeros(4000, np.int64), np.full((4000, 4), -np.inf), np.zeros((4000, 4), np.int64)
    scanned, exact = [], vector_codes._distances
    monkeypatch.setattr(vector_codes, "_distances", lambda a, b: scanned.append(len(a) * len(b)) or exact(a, b))
    history, work = [values[:128]], []
    for _ in range(4):
        scanned.clear()
        distance = vector_codes.assign(values, code, bound, stamp, np.array(history))
        full = exact(values, history[-1])
        assert (code == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
        work.append(sum(scanned))
        moved = history[-1].copy()
        for entry in np.unique(code):
            moved[entry] = values[code == entry].sum(axis=0) // (code == entry).sum()
        history.append(moved)
    assert work[0] == 4000 * 128 and work[-1] < work[0] / 2


def test_few_or_no_vectors(spark):
    one = compress_vectors(spark.createDataFrame([(1, [0.5, -0.5, 1.0], None, None)] * 2, SCHEMA))
    assert [(bytes(r.code), r.error) for r in one.vectors.collect()] == [(bytes(4), 0)] * 2
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).vectors.collect() == []
