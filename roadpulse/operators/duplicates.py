"""Telemetry records that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from ..session import materialize

# What tells deliveries of the same record apart.
DELIVERY = ("obs_id", "source_file", "file_mtime")
SENT_IDS = 5_000_000  # ids that every task can hold (some 200 MB)


def _content(value: Column, kind: DataType) -> Column:
    """Text that two values share only if they are equal; null, NaN and -0.0 included.

    Every part is led by its length, so that no two values can run together."""
    if isinstance(kind, StructType):
        text = F.concat(*[_content(value[f.name], f.dataType) for f in kind.fields]) if kind.fields else F.lit("")
    elif isinstance(kind, ArrayType):
        text = F.array_join(F.transform(value, lambda item: _content(item, kind.elementType)), "")
    elif isinstance(kind, (DoubleType, FloatType)):
        text = (value + F.lit(0.0).cast(kind)).cast("string")  # -0.0 becomes 0.0
    else:
        text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text))


def first_copies(raw: DataFrame) -> DataFrame:
    """`raw` with the first delivery (lowest obs_id) of each record, and `copies`, how often it came.

    Records are the same if all columns but DELIVERY are equal, nested ones included.
    A SHA-256 digest of the content finds them, so only digests and ids are shuffled
    to compare them, and a record that came very often is counted before the shuffle.
    Only the ids of records that came more than once then go back to the rows. Up to
    SENT_IDS of them are sent to every task, and the rows themselves stay where they are.
    """
    content = [f for f in raw.schema.fields if f.name not in DELIVERY and f.name != "copies"]
    digest = F.unhex(F.sha2(F.concat(*[_content(F.col(f"`{f.name}`"), f.dataType) for f in content]), 256))
    rows = materialize(raw.select("obs_id", digest.alias("digest")), "record-digests")
    repeated = (rows.groupBy("digest").agg(F.min("obs_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1"))
    several = materialize(
        rows.join(repeated, "digest").where("obs_id IS NOT NULL").groupBy("obs_id")
        .agg(F.max(F.when(F.col("obs_id") == F.col("first"), F.col("copies"))).alias("times"),
             F.lit(True).alias("several")), "repeated-records")
    several = F.broadcast(several) if several.count() <= SENT_IDS else several.hint("shuffle_hash")
    return (raw.drop("copies").where("obs_id IS NOT NULL").join(several, "obs_id", "left")
            .where("several IS NULL OR times IS NOT NULL")
            .withColumn("copies", F.coalesce("times", F.lit(1).cast("bigint"))).drop("several", "times"))
