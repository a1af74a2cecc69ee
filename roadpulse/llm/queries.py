"""The operators applied to whole tables: each takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from .bpe import encode_texts
from .embeddings import link_vectors
from .language import held_out, identify, learn_profiles, training_rows
from .lines import remove_boilerplate
from .near_dups import group_near_duplicates
from .packing import pack
from .phrases import fingerprint_with_edits
from .sharding import interleave
from .substring_dedup import remove_repeated_words
from .suffix_dedup import remove_repeated_bytes
from .token_files import store_texts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 35-word sequences that repeat."""
    return remove_repeated_words(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that repeat."""
    return remove_repeated_bytes(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_and_decoded(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of what these decode to.

    `tokenizer` is the path of a tokenizer's JSON file on the driver.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        encoded = encode_texts(_table(spark, folder, "documents"), file.read(), decode=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    profiles = learn_profiles(training_rows(docs))
    return identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_share").alias("score"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of all documents and of the same with their second half replaced."""
    return fingerprint_with_edits(_table(spark, folder, "documents"))


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts and equal mixture of sources."""
    return interleave(_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    return remove_boilerplate(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 8192 characters."""
    return pack(_table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label with a cosine of 0.98 or more, linked and grouped."""
    return link_vectors(_table(spark, folder, "embeddings"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, and which one stays."""
    return group_near_duplicates(_table(spark, folder, "documents")).select("doc_id", "group_id", "kept")


def stored_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of all documents, written to compressed files and read back: place, count and checksum.

    `tokenizer` is the path of a tokenizer's JSON file on the driver. Id 0 ends each document.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        stored = store_texts(_table(spark, folder, "documents"), file.read(), fresh_work_dir(spark, "token-files"), end_id=0)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))
