"""All stages of the corpus pipeline on a few documents that the test makes up."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch_dir):
    words = "river stone bright morning paper window silent garden yellow market".split()
    rows = []
    for i in range(40):
        own = " ".join(f"{words[(i * 7 + k * (1 + i % 3)) % 10]}{'abcdefghij'[(i * k) % 10]}{'klmnopqrst'[i // 4]}" for k in range(60))
        rows.append((i, own + "\nSubscribe to our weekly letter for more stories", "en", "web", 0))
    rows += [(100, rows[3][1], "en", "web", 0), (101, "12345 !!", "en", "web", 0), (102, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.coalesce(1).write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {r.doc_id for r in found}
    assert kept and kept <= set(range(40))  # the copy, the text without letters and the null text are gone
    assert len({r.doc_id for r in found if "subscribe" in r.decoded}) <= 1
    assert all(len(r.token_ids) > 0 for r in found)
