"""Joins with grouped values split a key that holds most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from streamtally.llm.line_templates import drop_recurring_lines
from streamtally.llm.work import connected_components, join_grouped

SPLIT_SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def splitting(spark):
    session = spark.newSession()
    for key, value in SPLIT_SMALL_PARTITIONS.items():
        session.conf.set(key, value)
    return session


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_hot_key_is_split_in_a_join_with_its_group(splitting):
    rows = splitting.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id")).alias("key"), "id")
    joined = join_grouped(rows, rows.groupBy("key").agg(F.min("id").alias("least")), "key")
    assert "skew=true" in _final_plan(joined)
    assert joined.where("key = 0 and least = 0").count() == 48_000 and joined.count() == 60_000


def test_a_line_in_most_documents_is_split(splitting):
    line = F.lit("this notice stands below every page")
    docs = splitting.range(0, 20_000, 1, 8).select(F.col("id").alias("doc_id"), F.concat_ws("\n", F.sha2(F.col("id").cast("string"), 256), line).alias("text"))
    left = drop_recurring_lines(docs)
    assert "skew=true" in _final_plan(left)
    assert left.agg(F.sum("dropped_lines")).first()[0] == 19_999


def test_components_of_a_star_and_a_chain(splitting):
    star = splitting.range(1, 20_000, 1, 8).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    chain = splitting.range(30_000, 30_100).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(star.union(chain)).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in found} == {(0, 20_000), (30_000, 101)}


def test_components_of_random_links_equal_a_plain_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(600), rng.randrange(600)) for _ in range(300)] + [(7, 7), (900, 900)]
    least = {node: node for link in links for node in link if link[0] != link[1]}
    while True:
        before = dict(least)
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
        if least == before:
            break
    found = [tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()]
    assert sorted(found) == sorted(least.items())


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0
