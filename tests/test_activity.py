"""Keying activity lines and dropping blocked handles, on rows built here."""

from __future__ import annotations

from streamtally.operators import activity as ops


def test_keys_and_blocklist(spark):
    # Handles made up for the test, including case, space and invisible-character variants.
    lines = spark.createDataFrame(
        [
            (1, "1,mira"),
            (2, "2,otto,x"),
            (3, "3,pia"),
            (3, "3,pia"),
            (4, "4,MIRA"),
            (5, "5, mira"),
            (6, "6,,x"),
            (7, "7"),
            (8, "8,"),
            (9, "9,ab,,,"),
            (10, "10,mi​ra"),
            (11, ""),
        ],
        "line_id long, value string",
    )
    keyed = {(r["line_id"], r["key"]) for r in ops.keyed_lines(lines).collect()}
    assert keyed == {(1, "mira"), (2, "otto"), (3, "pia"), (4, "MIRA"), (5, " mira"), (6, ""), (9, "ab"), (10, "mi​ra")}
    assert sorted(r["line_id"] for r in ops.unkeyed_lines(lines).collect()) == [7, 8, 11]

    blocklist = spark.createDataFrame([("mira",), ("otto",), ("mira",)], "key string")
    kept = sorted(r["line_id"] for r in ops.drop_blocked(ops.keyed_lines(lines), blocklist).collect())
    assert kept == [3, 3, 4, 5, 6, 9, 10]

    with_empty = spark.createDataFrame([("mira",), ("",)], "key string")
    kept = sorted(r["line_id"] for r in ops.drop_blocked(ops.keyed_lines(lines), with_empty).collect())
    assert kept == [2, 3, 3, 4, 5, 9, 10]


def test_small_blocklist_is_broadcast(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "1,a")], "line_id long, value string")
    # Spark knows the size of a stored list, not that of rows built here.
    spark.createDataFrame([("a",)], "key string").write.parquet(f"{scratch_dir}/blocklist")
    blocklist = spark.read.parquet(f"{scratch_dir}/blocklist")
    plan = ops.drop_blocked(ops.keyed_lines(lines), blocklist)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
