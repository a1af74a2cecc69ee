"""Ordered numbering without funnelling all rows through one task.

A window `row_number() OVER (ORDER BY ...)` with no partition moves every row
into one partition. `global_row_number` instead range-partitions and sorts the
rows across the cluster, counts each sorted partition (a tiny table, one row
per partition), turns the counts into offsets and adds them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def global_row_number(df: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """Add a 1-based position in `order` (which must be a total order).

    The sorted rows are checkpointed to the session's checkpoint folder, so the
    partition ids and in-partition positions seen by the counting pass and the
    numbering pass are the same rows, even if an executor is lost in between.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from ..session import checkpoint_root
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_mono", F.monotonically_increasing_id())
                   .persist())
    # persisted first, so the checkpoint writes the rows computed once
    tagged = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    # monotonically_increasing_id = partition id * 2^33 + position in partition
    local = F.col("_mono") - F.col("_part").cast("bigint") * F.lit(1 << 33)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # one row per partition: a bounded broadcast
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint").alias(name))


def sum_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add the sum of `value` over all rows whose `order` is less; `order` must be unique.

    Rows are dealt and stored by ranges of `order`. Each range is summed by itself and
    then starts from the total of the ranges before it, so no task holds all rows.
    """
    ranges = materialize(df.orderBy(order).withColumn("_range", F.spark_partition_id()), "ordered-ranges")
    totals = ranges.groupBy("_range").agg(F.sum(value).alias("_total"))
    # one row per range: a bounded broadcast, and a small window
    earlier = totals.select("_range", (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias("_earlier"))
    within = F.sum(value).over(Window.partitionBy("_range").orderBy(order)) - F.col(value)
    return ranges.join(F.broadcast(earlier), "_range").select(
        *[F.col(c) for c in df.columns], (F.col("_earlier") + within).alias(name))
