"""Line templates, surrogates, mixing, sharding, languages and digests on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streamtally.llm import queries
from streamtally.llm.digests import difference, edited, fingerprint, fingerprint_documents, likeness
from streamtally.llm.language_id import UNKNOWN, predicted, train
from streamtally.llm.line_templates import drop_recurring_lines
from streamtally.llm.shard_tree import even_tree, place_documents, shards_of, with_region
from streamtally.llm.source_mix import mix, with_copies
from streamtally.llm.surrogates import replace_personal_data
from streamtally.sources.tables import read_table

DOCUMENT = "doc_id long, text string, source string"


def test_recurring_templates_are_dropped_once_kept(spark):
    notice = "This page was printed {} times by user {} today"
    rows = [(i, f"{w} trees grow {w} leaves in {w} valleys\n{notice.format(i, i * 7)}\nshort line\nthe end of {w} {w} {w}", w)
            for i, w in enumerate(["ash", "birch", "cedar", "elm", "fir"], 1)]
    whole = "a document that was copied as a whole\nwith a second line that is copied too"
    rows += [(20, whole, "x"), (21, whole, "x"), (22, whole, "x"), (23, None, None), (24, "", "x")]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("line", F.lit(0)).withColumn("template", F.lit(0))
    found = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        if doc_id in (2, 3, 4, 5):
            assert "printed" not in found[doc_id].text and "short line" in found[doc_id].text
            assert found[doc_id].text == "\n".join(x for x in text.split("\n") if "printed" not in x)
        else:
            assert (found[doc_id].text, found[doc_id].dropped_lines) == (text, 0)
    assert drop_recurring_lines(docs.limit(0)).collect() == []


def _left(spark, texts):
    """The texts left of documents numbered from 0."""
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCUMENT)
    return [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_a_passage_shared_by_two_documents_goes_whole(spark):
    passage = "\n".join(f"{w} is the first word of this line" for w in ("north", "east", "south", "west"))
    assert _left(spark, [f"one text about trees\n{passage}", f"{passage}\nanother text about rivers"]) == [
        f"one text about trees\n{passage}", "another text about rivers"]


def test_rows_of_numbers_are_compared_exactly(spark):
    # The measurements are made up for the test.
    rows = ["1 2 3 4 5 6", "7 8 9 10 11 12", "| 1 | 2 | 3 |", "| 4 | 5 | 6 |", "run 1 2 3 4 5 was good", "run 6 7 8 9 0 was good"]
    assert _left(spark, [*rows, "own line\n1 2 3 4 5 6"]) == [*rows, "own line"]


def test_all_notices_with_the_same_beginning_are_found(spark):
    notices = ["this page was printed by {} for our readers", "this page was moved to {} after long talks", "this page was lost when {} closed its doors"]
    names = ["Anna", "Boris", "Clara", "Dora", "Emil"]
    texts = [f"{name} wrote this\n{notice.format(name)}" for i, notice in enumerate(notices) for name in names[i:]]
    firsts = {0, 5, 9}
    assert _left(spark, texts) == [text if i in firsts else text.split("\n")[0] for i, text in enumerate(texts)]


def test_short_lines_go_if_they_recur_in_many_documents(spark):
    texts = [f"text{i}\n\n}}\n{'All rights reserved.' if i % 100 == 0 else 'See below.' if i % 300 == 1 else f'end{i}'}" for i in range(1000)]
    assert _left(spark, texts) == [text.replace("\nAll rights reserved.", "") if i else text for i, text in enumerate(texts)]


def test_surrogates_keep_type_format_and_identity(spark):
    # All names, numbers and secrets here are made up for the test.
    rows = [
        (1, "Mr. Tom Hill met Mrs. Ann Hill. Later Mr. Hill left; Госпожа Анна Иванова", "x"),
        (2, "write a.b@mail.co.uk or A.B@MAIL.CO.UK, card 4111 1111 1111 1111 = 4111111111111111", "x"),
        (3, "call +1 (743) 555-3824 from 10.0.0.1. Version 1.2.3.4.5, year 2024, item 123456", None),
        (4, "token 24be64439e3e49cf46b2d7c90f3602a3d0b907ff", "x"),
        (5, None, "x"), (6, "", "x"), (7, "nothing to see", "x"), (8, "x" * 100_000, "x"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumns({"kind": F.lit("x"), "place": F.lit(1)})
    result = {r.doc_id: r for r in replace_personal_data(docs, "secret").collect()}
    texts = {i: r.text for i, r in result.items()}
    names = re.fullmatch(r"Mr\. (\w+rin) (\w+) met Mrs\. (\w+lia) (\w+)\. Later Mr\. (\w+) left; Госпожа ([а-яА-Я]+лия) ([а-яА-Я]+)", texts[1])
    assert names and names[2] == names[4] == names[5] != "Hill"
    mail = re.fullmatch(r"write (\S+@\S+\.example\.com) or (\S+), card (\d{4}(?: \d{4}){3}) = (\d{16})", texts[2])
    assert mail and mail[2] == mail[1].upper() and mail[3].replace(" ", "") == mail[4] != "4111111111111111"
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(mail[4]))) % 10 == 0
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} from [\d.]+ Version 1\.2\.3\.4\.5, year 2024, item 123456", texts[3])
    assert "555-3824" not in texts[3] and "10.0.0.1" not in texts[3]
    assert re.fullmatch(r"token [0-9a-f]{40}", texts[4]) and "24be64" not in texts[4]
    assert all(texts[i] == text for i, text, _ in rows if i > 4)
    assert [result[i].replaced for i in range(1, 9)] == [4, 4, 2, 1, 0, 0, 0, 0]
    assert replace_personal_data(docs.limit(0), "secret").collect() == []


def test_names_without_title_and_other_number_formats(spark):
    # All names and numbers here are made up for the test.
    rows = [
        (1, "Mr. Tom Hill called. Tom Hill left, TOM too. Hill's hat stayed on a hill; Tomorrow", "x"),
        (2, "call (555) 123-4567 or +33 1 23 45 67 89 or 01 23 45 67 89, card 3782 822463 10005", "x"),
        (3, "Tom Hill on 2024-01-02, 10 20 30", "x"),
    ]
    texts = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, DOCUMENT), "secret").collect()}
    names = re.fullmatch(r"Mr\. (\w+) (\w+) called\. (\w+) (\w+) left, (\w+) too\. (\w+)'s hat stayed on a hill; Tomorrow", texts[1])
    assert names and names[1] == names[3] == names[5].capitalize() != "Tom" and names[2] == names[4] == names[6] != "Hill"
    form = r"call (\(\d{3}\) \d{3}-\d{4}) or (\+\d\d \d(?: \d\d){4}) or (\d\d(?: \d\d){4}), card (\d{4} \d{6} \d{5})"
    numbers = [re.fullmatch(form, text).groups() for text in (rows[1][1], texts[2])]
    assert all(before != after for before, after in zip(*numbers))
    assert texts[3] == rows[2][1]


def test_surrogates_stay_distinct_when_draws_collide(spark, monkeypatch):
    monkeypatch.setattr("streamtally.llm.surrogates.LATIN", ["ba", "be"])
    rows = [(i, f"Mr. Smith{'abcdefghijklmnopqrstuvwxyz'[i]}", "x") for i in range(26)]
    texts = [r.text for r in replace_personal_data(spark.createDataFrame(rows, DOCUMENT), "secret").collect()]
    assert len(set(texts)) == 26 and not set(texts) & {text for _, text, _ in rows}


def test_mix_reaches_its_targets(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    docs = {r.doc_id: r for r in read_table(spark, medium_dir, "documents").collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        source = docs[r.doc_id].source
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    expected, left = {}, 1.5 * sum(sizes.values())
    while True:  # give by weight, cap, and share the excess again
        open_sources = [s for s in sizes if s not in expected]
        unit = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * unit > 2 * sizes[s]]
        if not full:
            expected |= {s: weights[s] * unit for s in open_sources}
            break
        expected |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(expected[s] for s in full)
    assert targets == pytest.approx(expected)
    assert sum(taken.values()) == pytest.approx(sum(expected.values()), rel=0.05)


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b c", "s"), (2, None, "s"), (3, "a", None), (3, "a", None), (4, "", "empty"), (None, "x y", "s")]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("size", F.lit("clash"))
    assert {(r.doc_id, r.size, r.source_size) for r in with_copies(docs).collect()} == {
        (1, 3, 5), (2, 0, 5), (3, 1, 2), (4, 0, 0), (None, 2, 5)}
    assert mix(docs).columns == docs.columns
    assert mix(docs.limit(0)).collect() == []


def test_new_shards_take_rows_only_into_themselves(spark):
    import numpy as np

    ids, tree = np.arange(40_000), even_tree(2, 4, 5)
    before, after = shards_of(ids, tree), shards_of(ids, with_region(tree))
    assert set(after[before != after]) == {40}
    assert min(np.bincount(before)) > 850 and max(np.bincount(before)) < 1150
    heavier = [[[1.0] * 5, [1.0] * 5, [1.0] * 5, [1.0] * 5], [[1.0] * 5, [1.0] * 4 + [3.0], [1.0] * 5, [1.0] * 5]]
    moved = before != shards_of(ids, heavier)
    assert (shards_of(ids, heavier)[moved] >= 20).all()  # only into the region whose weight grew


def test_placed_documents(spark):
    rows = [(i, random.Random(i).choice(["é", "", None, "abc"]), "x") for i in range(3000)] + [(None, "a", "x"), (5, "é", "x")]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("shard", F.lit("clash"))
    placed = place_documents(docs, even_tree(2, 2, 2)).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    expected = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in placed) == expected
    assert place_documents(docs.limit(0), even_tree(1, 1, 1)).collect() == []


def test_languages_of_held_out_documents(spark, medium_dir):
    found = {r.doc_id: r for r in queries.document_languages(spark, medium_dir).collect()}
    docs = read_table(spark, medium_dir, "documents").collect()
    assert all(found[d.doc_id].held_out == (zlib.crc32(str(d.doc_id).encode()) % 5 == 0) for d in docs)
    held_out = [found[d.doc_id].lang_pred == d.lang for d in docs if found[d.doc_id].held_out]
    assert sum(held_out) / len(held_out) > 0.97


def test_texts_without_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, None), (4, "12 .", None), (5, "the " * 90_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predict = lambda model: {r.doc_id: r.found.lang_pred for r in docs.withColumn("found", predicted(docs, model)).collect()}
    assert predict(train(docs)) == {1: "en", 2: "de", 3: UNKNOWN, 4: UNKNOWN, 5: "en"}
    assert set(predict(train(docs.limit(0))).values()) == {UNKNOWN}


def test_fingerprints_across_files(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(900)]
    texts = [None, "", "a", *(" ".join(rng.choices(words, k=rng.randint(50, 400))) for _ in range(60))]
    rows = [(i * 2, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENT).repartition(7).withColumn("shard", F.lit("clash"))
    found = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(found) == len(rows)
    for (doc_id, text, _), (_, other, _) in zip(rows, rows[1:] + rows[:1]):
        changed, row = edited(text or "", other or ""), found[doc_id]
        assert row.n_chars == len(text or "") and row.fingerprint == fingerprint(text)
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert row.near_edited == likeness(fingerprint(text), fingerprint(changed))
        assert row.near_next == likeness(fingerprint(text), fingerprint(other))
        assert len(text or "") < 50 or row.near_edited > row.near_next
    assert difference(fingerprint("abc" * 50), fingerprint("abc" * 50)) == 0
    assert fingerprint_documents(docs.limit(0)).collect() == []
    assert [r.near_next for r in fingerprint_documents(docs.where("doc_id = 8")).collect()] == [1.0]


def test_surnames_alone_long_names_and_texts_with_many_names(spark):
    # All names here are made up for the test.
    letters = "abcdefghijklmnopqrst"
    many = " ".join(f"Mr. Q{a}{b}{c} left." for a in letters for b in letters for c in letters[:5])
    rows = [(1, "Mr. Hill called. He left.", "x"), (2, "Mr. H" + "i" * 100_000, "x"), (3, "Mr. O" + "'aa" * 5_000, "x"), (4, many, "x")]
    result = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, DOCUMENT), "secret").collect()}
    assert re.fullmatch(r"Mr\. (?!Hill)\w+ called\. He left\.", result[1].text)
    assert [result[i].replaced for i in range(1, 5)] == [1, 1, 1, 2_000]
    assert len(set(re.findall(r"Mr\. (\w+) left", result[4].text))) == 2_000


def test_formats_with_few_values_end_after_some_rounds(spark, monkeypatch):
    monkeypatch.setattr("streamtally.llm.surrogates.ROUNDS", 2)
    monkeypatch.setattr("streamtally.llm.surrogates.LATIN", ["ba"])
    rows = [(i, f"Mr. Smith{'abcdefgh'[i]}", "x") for i in range(8)]
    found = replace_personal_data(spark.createDataFrame(rows, DOCUMENT), "secret").collect()
    assert all(r.replaced == 1 and "Smith" not in r.text for r in found)
