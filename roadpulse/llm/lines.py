"""Removal of lines that appear on many sites.

Boilerplate (licences, menus, notices) shows by its spread, not by its count: a
HyperLogLog sketch of the sites is kept for each line's hash, and partial
sketches merge in the aggregation. Only lines whose estimate is close to the
threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LG_CELLS = 10   # 2^10 cells: a standard error of about 3 %
MARGIN = 0.2    # estimates this close to the threshold are counted exactly


def _lines(docs: DataFrame) -> DataFrame:
    return (docs.select("doc_id", "text_hash", "source", F.explode(F.split("text", "\n")).alias("line"))
            .where(F.trim("line") != "")
            .select("doc_id", "text_hash", "source", F.xxhash64("line").alias("line_hash")))


def widespread_lines(docs: DataFrame, sites: int) -> DataFrame:
    """Hashes of lines that at least `sites` different sources hold, with the
    least doc_id that has the line."""
    lines = _lines(docs)
    spread = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(LG_CELLS))).alias("estimate"),
        F.min("doc_id").alias("first_doc")).where(F.col("estimate") >= sites * (1 - MARGIN))
    close = spread.where(F.col("estimate") <= sites * (1 + MARGIN))
    exact = (lines.join(close, "line_hash").groupBy("line_hash")
             .agg(F.count_distinct("source").alias("sites"), F.min("first_doc").alias("first_doc"))
             .where(F.col("sites") >= sites))
    clear = spread.where(F.col("estimate") > sites * (1 + MARGIN))
    return clear.select("line_hash", "first_doc").unionByName(exact.select("line_hash", "first_doc"))


def remove_boilerplate(docs: DataFrame, sites: int = 10) -> DataFrame:
    """Take lines that at least `sites` different sources share out of all texts.

    The document with the least doc_id keeps such a line, so nothing vanishes
    from the corpus, even if whole documents were copied to many sites. Lines
    are compared as they are; blank lines stay. A null source is no site. A null
    text stays null.

    Returns every row with its columns, `text` without those lines, and
    `n_lines` and `n_removed` (columns of these names are replaced).
    """
    docs = docs.drop("n_lines", "n_removed")
    # The row travels as one column, so that names of its columns cannot clash.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text_hash"))
    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", "text")
    gone = (_lines(narrow).join(widespread_lines(narrow, sites), "line_hash")
            .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
            .groupBy("doc_id", F.col("text_hash").alias("gone_hash"))
            .agg(F.collect_set("line_hash").alias("gone")))
    text = F.col("row.text")
    lines = F.split(text, "\n")
    kept = F.when(F.col("gone").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("gone", F.xxhash64(line)) | (F.trim(line) == "")))
    n_lines = F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("bigint")
    return (keyed.join(gone, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("text_hash") == F.col("gone_hash")), "left")
            .withColumn("kept", kept)
            .select(*[F.array_join("kept", "\n").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
                    n_lines.alias("n_lines"),
                    (n_lines - F.coalesce(F.when(text.isNotNull(), F.size("kept")), F.lit(0))).alias("n_removed")))
