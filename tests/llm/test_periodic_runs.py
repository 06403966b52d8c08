"""Periodic runs against a plain search for every period and start."""

from __future__ import annotations

import numpy as np

from streamtally.llm.periodic_runs import collapse_runs, find_runs


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_finds_the_runs_of_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(400):
        texts = []
        for size in rng.integers(0, 90, rng.integers(1, 6)):
            words = rng.integers(0, rng.integers(1, 5), size)
            if size > 8 and rng.random() < 0.5:
                period = int(rng.integers(1, size // 4 + 1))
                start = int(rng.integers(0, size - 4 * period + 1))
                words[start:] = np.resize(words[start : start + period], size - start)
            texts.append(words)
        found = find_runs(np.concatenate(texts), np.cumsum([len(words) for words in texts]))
        for text, words in enumerate(texts):
            assert [tuple(row) for row in found[found[:, 0] == text, 1:].tolist()] == _plain_runs(words.tolist())


def test_long_texts_of_one_repeated_word_or_passage():
    passage = list(range(700))
    words = np.array([0] * 50_000 + passage * 9)
    assert find_runs(words, np.array([50_000, len(words)])).tolist() == [[0, 0, 50_000, 1], [1, 0, 6_300, 700]]


def test_collapses_each_run_to_its_first_period(spark):
    rows = [
        (1, "so it goes on and on and on and on and on end", 9),
        (2, "no no no no no yes", 9),  # five times is too short for a single word
        (3, "\tno no no\nno no  no yes ", 9),
        (4, None, None),
        (5, "", None),
        (5, "a b a b a b a b a b a b", None),  # a no-break space separates nothing
        (None, "x", None),
    ]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found] == [
        (1, [(3, 9, 2)], "so it goes on and end"),
        (2, [], "no no no no no yes"),
        (3, [(0, 6, 1)], "no yes"),
        (4, [], ""),
        (5, [], ""),
        (5, [(0, 6, 1)], "a b"),
        (None, [], "x"),
    ]
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
