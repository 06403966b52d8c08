"""A corpus pipeline: from raw documents to the token ids of a deduplicated, mixed corpus.

Every stage takes ``(spark, docs, data_dir)`` and returns the next stage's
documents, all but the last with the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bpe import encode_documents
from streamtally.llm.language_id import UNKNOWN, predicted, train
from streamtally.llm.line_templates import drop_recurring_lines
from streamtally.llm.near_duplicates import near_duplicate_groups
from streamtally.llm.queries import word_tokenizer
from streamtally.llm.source_mix import WORD, mix
from streamtally.llm.work import stored
from streamtally.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without a letter have none and go."""
    found = docs.withColumn("_found", predicted(docs, train(docs))).where(F.col("_found.lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents of which no word is left."""
    left = drop_recurring_lines(docs).where((F.col("dropped_lines") == 0) | F.col("text").rlike(WORD))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_documents(docs, word_tokenizer())


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; each but the last is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return STAGES[-1][1](spark, docs, data_dir)
