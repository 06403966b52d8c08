"""Operators against plain restatements of their rules, on made-up documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from streamtally.llm import queries
from streamtally.llm.digests import fingerprint_documents
from streamtally.llm.language_id import predicted, train
from streamtally.llm.line_templates import drop_recurring_lines
from streamtally.llm.shard_tree import place_documents
from streamtally.sources.tables import read_table

DOCUMENT = "doc_id long, text string"


def _template_parts(line: str) -> tuple[tuple, int]:
    """What a line of five or more words is compared by, and how many of its parts may differ."""
    words = ["<*>" if re.search(r"\d", word) else word for word in line.split(" ")]
    n, constant = len(words), sum(any(c.isalpha() for c in word) for word in words)
    if constant * 2 < n:
        return (line,), 0
    cuts = [n * i // 8 for i in range(9)]
    free = min(min(n, 8) // 4, math.floor((constant - n / 2) * min(n, 8) / n))
    return ((n, *words[:3]), *(tuple(words[low:high]) for low, high in zip(cuts, cuts[1:]))), free


def test_line_templates(spark):
    rng = random.Random(11)
    words = ["ash", "birch", "cedar", "elm", "fir", "17", "4b", "-"]
    frames = [[rng.choice(words) for _ in range(rng.choice([5, 6, 8, 9, 13, 20]))] for _ in range(12)]

    def line() -> str:
        frame = list(rng.choice(frames))
        for _ in range(rng.randint(0, 5)):
            frame[rng.randrange(len(frame))] = rng.choice(words) + rng.choice(["", "", "en", "ish", "ly", "3"])
        return " ".join(frame)

    texts = ["\n".join(line() for _ in range(rng.randint(1, 3))) for _ in range(90)]
    texts += rng.sample(texts, 20)
    rng.shuffle(texts)
    templates = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for place, value in enumerate(text.split("\n")):
            parts, free = _template_parts(value)
            for size in range(free + 1):
                for out in combinations(range(1, 9), size):
                    templates[out, tuple(None if i in out else part for i, part in enumerate(parts))].append((doc_id, place))
    dropped = defaultdict(set)
    for members in templates.values():
        if len({texts[doc_id] for doc_id, _ in members}) > 1:
            for doc_id, place in members:
                if doc_id > min(members)[0]:
                    dropped[doc_id].add(place)
    expected = {i: "\n".join(x for place, x in enumerate(text.split("\n")) if place not in dropped[i]) for i, text in enumerate(texts)}
    found = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), DOCUMENT)).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert 20 < sum(map(len, dropped.values())) < sum(text.count("\n") + 1 for text in texts) - 20


def _plain_shard(doc_id: int, tree: list) -> int:
    """Descend the tree by the smallest weighted draw of each level."""
    def weight(node) -> float:
        return node if isinstance(node, float) else sum(map(weight, node))

    def leaves(node) -> int:
        return 1 if isinstance(node, float) else sum(map(leaves, node))

    def draw(path: tuple, rate: float) -> float:
        value = doc_id ^ int.from_bytes(hashlib.blake2b(repr(path).encode(), digest_size=8).digest(), "big")
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            value = (value ^ (value >> 30)) * factor % 2**64
        return -math.log(((value ^ (value >> 31)) >> 11) * 2.0**-53 + 2.0**-54) / rate

    path, shard = (), 0
    while not isinstance(tree, float):
        chosen = min(range(len(tree)), key=lambda i: draw((*path, i), weight(tree[i])))
        shard += sum(map(leaves, tree[:chosen]))
        path, tree = (*path, chosen), tree[chosen]
    return shard


def test_shard_choice(spark):
    tree = [[[1.0, 2.0], [0.5]], [[1.0, 1.0, 3.0]]]
    docs = spark.createDataFrame([(i * 977, "x") for i in range(3000)], DOCUMENT)
    for r in place_documents(docs, tree).collect():
        assert (r.shard, r.grown_shard) == (_plain_shard(r.doc_id, tree), _plain_shard(r.doc_id, [*tree, [[1.0]]]))


def test_languages(spark):
    # Naive Bayes on the n-grams themselves; none of those looked up shares a hashed feature with another.
    rows = [(1, "the tree and the leaf", "en"), (2, "a house on the hill", "en"), (3, "der Baum und das Blatt", "de"),
            (4, "the old man", "en"), (5, "ein Haus am Berg", "de"), (6, "l'arbre et la feuille", "fr")]
    grams = lambda text: [text.lower()[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]
    counts, documents = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        counts[lang].update(grams(text))
        documents[lang] += 1
    words = ["the", "Baum", "la", "e", "am", "on", "xyz", "hut"]
    docs = spark.createDataFrame(list(enumerate(words)), DOCUMENT)
    model = train(spark.createDataFrame(rows, f"{DOCUMENT}, lang string"))
    for r in docs.withColumn("found", predicted(docs, model)).collect():
        scores = {lang: documents[lang] / len(rows) * math.prod((own[g] + 0.5) / (own.total() + 0.5 * 2**16) for g in grams(r.text))
                  for lang, own in counts.items()}
        best = max(scores, key=scores.get)
        assert (r.found.lang_pred, r.found.score) == (best, pytest.approx(scores[best] / sum(scores.values()), abs=1e-3))


def _plain_quartiles(text: str) -> list[int]:
    factors = [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1]
    data, counts = text.encode(), [0] * 256
    for end in range(4, len(data)):
        for salt, (i, j) in enumerate([(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)], 1):
            value = (data[end] * factors[0] + data[end - i] * factors[i] + data[end - j] * factors[j] + salt) % 2**32
            counts[((value ^ (value >> 15)) * 0x2C1B3C6D % 2**32) >> 24] += 1
    limits = [sorted(counts)[i] for i in (64, 128, 192)]
    return [sum(limit <= count for limit in limits) for count in counts]


def test_fingerprints(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefg é", k=size)) for size in (5, 80, 900, 4000, 270_000)]
    found = fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), DOCUMENT)).orderBy("doc_id").collect()
    prints = [(min(255, 1 + round(8 * math.log2(len(text.encode())))), _plain_quartiles(text)) for text in texts]
    for r, (size, own), (next_size, other) in zip(found, prints, prints[1:] + prints[:1]):
        digits = "".join(f"{a * 64 + b * 16 + c * 4 + d:02x}" for a, b, c, d in zip(*[iter(own)] * 4))
        assert r.fingerprint == f"{size:02x}{digits}"
        steps = sum(6 if abs(a - b) == 3 else abs(a - b) for a, b in zip(own, other)) + abs(size - next_size)
        assert r.near_next == pytest.approx(max(0, 1 - steps / 416))


def test_words_taken_from_each_source(spark, medium_dir):
    sources = {r.doc_id: r.source for r in read_table(spark, medium_dir, "documents").select("doc_id", "source").collect()}
    rows = defaultdict(list)
    for r in queries.source_mix(spark, medium_dir).collect():
        rows[sources[r.doc_id]].append(r)
    for members in rows.values():
        share = members[0].target / members[0].source_size % 1
        deviation = math.sqrt(share * (1 - share) * sum(r["size"] ** 2 for r in members))
        assert abs(sum(r.taken for r in members) - members[0].target) <= 4 * deviation + 1
