"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from streamtally.llm.near_duplicates import near_duplicate_groups


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text) for i, text in rows}
    component = {i: i for i in sets}

    def root(i: int) -> int:
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((root(a), root(b)))
                    component[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_documents() -> list[tuple[int, str | None]]:
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghé中", k=rng.randint(2, 6)))
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "a b c d"), (7, "a b c d e")]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 12)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) + 1, " ".join(copy)))
            base = copy if rng.random() < 0.5 else base
    rows.append((len(rows) + 1, " ".join(word() for _ in range(60_000))))
    rows.append((len(rows) + 1, "x" * 300_000))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("limits", [{}, {"BLOCK_MEMBERS": 3, "BLOCK_SHINGLES": 150}])
def test_groups_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"streamtally.llm.near_duplicates.{name}", value)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit(1), "cell": F.lit("x")})
    result = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == expected_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result)
    assert len(result) == len(rows)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
