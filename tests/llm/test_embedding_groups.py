"""Vector groups against a brute-force comparison of all pairs."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from streamtally.llm.embedding_groups import near_vector_groups
from streamtally.session import shared_folder


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows: list[tuple] = [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0, None] * 4, 1), (903, [float("nan")] * 8, 1),
                         (904, [1.0, 0.0], 1), (905, [1.0] * 8, None), (906, [3.0e38] * 8, 2), (907, [1.0] * 8, 2), (908, [], 2)]
    for label in (1, 2, 3):
        for _ in range(12):
            base = rng.normal(size=8)
            for _ in range(rng.integers(1, 9)):
                vector = base + rng.normal(size=8) * rng.choice([0.0, 0.1, 0.3])
                rows.append((len(rows), np.float32(vector).tolist(), label))
    return rows


@pytest.mark.parametrize("limits", [{}, {"CELL_VECTORS": 10, "BLOCK_VECTORS": 7}, {"CELL_VECTORS": 3, "BLOCK_VECTORS": 20}])
def test_groups_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"streamtally.llm.embedding_groups.{name}", value)
    rows = made_up_vectors()
    usable = {i: (l, np.array(v, float)) for i, v, l in rows
              if v and l is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j, (other, w) in usable.items() if i != j and other == label and len(v) == len(w)
                 and v / np.linalg.norm(v) @ (w / np.linalg.norm(w)) >= 0.93} for i, (label, v) in usable.items()}
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert len(found) == len(rows)
    for row in found:
        reached, queue = {row.vec_id}, [row.vec_id]
        while queue:
            new = links.get(queue.pop(), set()) - reached
            reached |= new
            queue.extend(new)
        assert (row.n_links, row.component_id) == (len(links.get(row.vec_id, ())), min(reached))
        assert row.kept == (row.vec_id == row.component_id)


def test_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_vectors_without_neighbours_are_stored_once(spark):
    vectors = np.random.default_rng(4).normal(size=(9_000, 64)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")

    def stored_bytes() -> int:
        return sum(f.stat().st_size for f in Path(shared_folder(spark), "work").rglob("*.parquet"))

    before = stored_bytes()
    groups = near_vector_groups(table)
    assert stored_bytes() - before < 1.5 * vectors.nbytes
    assert groups.where("kept and n_links = 0").count() == 9_000
