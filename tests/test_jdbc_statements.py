"""The set-based statements that apply staged rows to relational tables."""

from __future__ import annotations

from streamtally.sinks import jdbc


def test_merge_replaces_values_and_inserts_new_keys():
    sql = jdbc.merge_statement("wordcount", "wordcount_stage", ["word"], ["wordcount"])
    assert sql == (
        'MERGE INTO wordcount t USING wordcount_stage s ON s."word" = t."word" '
        'WHEN MATCHED THEN UPDATE SET "wordcount" = s."wordcount" '
        'WHEN NOT MATCHED THEN INSERT ("word", "wordcount") VALUES (s."word", s."wordcount")'
    )
    mysql = jdbc.merge_statement("wordcount", "stage", ["word"], ["wordcount"], dialect="mysql")
    assert mysql == (
        "INSERT INTO wordcount (`word`, `wordcount`) SELECT `word`, `wordcount` FROM stage "
        "ON DUPLICATE KEY UPDATE `wordcount` = VALUES(`wordcount`)"
    )


def test_update_existing_inserts_nothing():
    sql = jdbc.update_existing_statement("wordcount", "stage", ["word"], ["wordcount"])
    match = 's."word" = wordcount."word"'
    assert sql == (
        f'UPDATE wordcount SET "wordcount" = (SELECT s."wordcount" FROM stage s WHERE {match}) '
        f"WHERE EXISTS (SELECT 1 FROM stage s WHERE {match})"
    )


def test_batch_replacement_clears_the_batch_first():
    delete, insert = jdbc.replace_batch_statements("counts", "stage", ["word", "count"], "q'1", 7)
    assert delete == """DELETE FROM counts WHERE "query_id" = 'q''1' AND "batch_id" = 7"""
    assert insert == 'INSERT INTO counts ("word", "count") SELECT "word", "count" FROM stage'


def test_insert_and_delete_statements():
    assert jdbc.insert_statement("t", "s", ["word", "wordcount"]) == (
        'INSERT INTO t ("word", "wordcount") SELECT "word", "wordcount" FROM s'
    )
    assert jdbc.delete_matching_statement("t", "s", ["word"]) == (
        'DELETE FROM t WHERE EXISTS (SELECT 1 FROM s s WHERE s."word" = t."word")'
    )


def test_column_names_are_exact():
    assert jdbc.quoted('a"b') == '"a""b"' and jdbc.quoted("a`b", "mysql") == "`a``b`"


def test_staging_names_are_fresh():
    first, second = jdbc.staging_name("wordcount"), jdbc.staging_name("wordcount")
    assert first != second and first.startswith("wordcount_stage_")


def test_hash_bucket_predicates_cover_each_bucket_once():
    from streamtally.sources.jdbc import hash_bucket_predicates

    clauses = hash_bucket_predicates("word_hash", 4)
    assert clauses[0] == "ABS(MOD(word_hash, 4)) = 0 OR word_hash IS NULL"
    assert clauses[1:] == [f"ABS(MOD(word_hash, 4)) = {b}" for b in (1, 2, 3)]
