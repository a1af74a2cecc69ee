"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables). All but the last return the
columns of `docs`; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.language import UNKNOWN, identify, learn_profiles
from roadpulse.llm.lines import remove_boilerplate
from roadpulse.llm.near_dups import keep_one_of_each
from roadpulse.llm.packing import pack, packed_texts
from roadpulse.llm.suffix_dedup import without_repeated_bytes
from roadpulse.session import materialize


def _measured(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of `like`, with `n_chars` as the text now is."""
    return docs.select(*[F.length("text").cast(like.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`")
                         for c in like.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labels teach: without text, without
    a letter. Mixed texts stay. Without any label nothing is dropped."""
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs
    # The row travels as one column, so that names of its columns cannot clash.
    found = identify(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"), profiles)
    return found.where(F.col("language") != UNKNOWN).select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that ten or more sources share."""
    return _measured(remove_boilerplate(docs), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out strings of 400 bytes that occur more than once."""
    return _measured(without_repeated_bytes(docs), docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 8192 characters, one row for each piece of text in them."""
    return packed_texts(docs, pack(docs))


STAGES = [
    ("language", known_language),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_duplicates),
    ("passage_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
