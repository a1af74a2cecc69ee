"""Shards that each hold the corpus's mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked. Their fractional
rank (rank over the source's size) spreads every source evenly over 0 to 1, so
any slice of the rows in that order has each source's share. Shards are equal
slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import global_row_number


def interleave(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """Deal all rows into `shards` slices whose row counts differ by one at most.

    Both rankings are distributed sorts of narrow rows, so a source that holds
    most of the corpus is spread like any other.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and
    slot (from 0 without gaps in each shard). A null text is empty, rows without
    a source form a source of their own, and repeated rows each get a slot.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffled"))
    ranked = global_row_number(rows, ["source", "shuffled", "doc_id", "text_crc32"], "place")
    sources = ranked.groupBy(F.col("source").alias("_source")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    spread = (ranked.join(sources, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("fraction", (F.col("place") - F.col("first") + 0.5) / F.col("rows"))
              .select("doc_id", "size", "text_crc32", "fraction", "place"))
    total = sources.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    at = global_row_number(spread, ["fraction", "place"], "position").withColumn("position", F.col("position") - 1)
    return (at.withColumn("shard", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)"))
            .withColumn("slot", F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
