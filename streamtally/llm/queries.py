"""Corpus operators applied to the stored tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bpe import encode_documents
from streamtally.llm.curve_packing import pack_documents
from streamtally.llm.digests import fingerprint_documents
from streamtally.llm.embedding_groups import near_vector_groups
from streamtally.llm.language_id import predicted, train
from streamtally.llm.line_templates import drop_recurring_lines
from streamtally.llm.near_duplicates import near_duplicate_groups
from streamtally.llm.shard_tree import even_tree, place_documents
from streamtally.llm.source_mix import with_copies
from streamtally.llm.surrogates import replace_personal_data
from streamtally.llm.token_files import read_token_files, write_token_files
from streamtally.llm.vector_codes import codebook_digest, compress_vectors
from streamtally.llm.work import stored
from streamtally.session import shared_folder
from streamtally.sources.tables import read_table


def word_tokenizer() -> str:
    """The tokenizer file with word ends, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """The byte-level tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; one document of each group is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and report each document's ids by place and checksum."""
    path = f"{shared_folder(spark)}/work/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, data_dir, "documents"), path, word_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report the number of ids and digests of both."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 40 shards (2 regions of 4 racks of 5), and say where each would go with one more."""
    placed = place_documents(read_table(spark, data_dir, "documents"), even_tree(regions=2, racks=4, shards=5))
    return placed.withColumn("law", F.lit("key")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from four fifths of the labelled documents and predict that of every document."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", predicted(docs, model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more; one vector of each group is kept."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy's and the next document's."""
    return fingerprint_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources to target weights takes from every document."""
    return with_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents")).select("doc_id", "dropped_lines", "text")


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data; a release passes its own secret key."""
    docs = replace_personal_data(read_table(spark, data_dir, "documents"), key="example-key")
    return docs.select("doc_id", "replaced", "text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 ids, and report each piece's place and checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), byte_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every usable embedding, with its own error, that of its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    # Stored, so that a label with a large share of all vectors can be split in the join.
    labels = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return (
        coded.join(labels.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label")))
        .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error")
        .withColumn("codebooks_sha256", F.lit(codebook_digest(codebooks)))
    )
