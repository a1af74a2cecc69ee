"""Nearest-in-time as-of join with a tolerance, optionally by key.

Spark has no as-of join in the DataFrame API. Here time is cut into buckets
as wide as the tolerance. Each right row is copied into its own bucket and
both neighbours, so every right row within the tolerance of a left row shares
the left row's bucket. Right rows are gathered into one small array per
(key, bucket) (bounded by the right side's density in three tolerance widths),
joined to the left rows on (key, bucket), and the nearest candidate is chosen
with `array_min` over an ordered struct. Left rows are never grouped, so the
plan has one exchange per side at most (none for a broadcast right side), and a
hot key is spread over its many time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_asof_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
                      tolerance_seconds: float, right_id: str, right_cols: Sequence[str],
                      keys: Sequence[tuple[str, str]] = (), match: str = "match") -> DataFrame:
    """Left join of each left row to the nearest right row within the tolerance.

    Ordering of candidates: smallest absolute time difference; at equal
    distance the earlier right row; among right rows at the same time the
    greatest `right_id`. The chosen right row arrives as struct column `match`
    holding `right_time`, `right_id` and `right_cols` (null when none is
    within the tolerance). `keys` pairs (left column, right column) that must
    be equal. The tolerance is inclusive.
    """
    if not _numeric_id(right, right_id):
        raise TypeError(f"tie-break column {right_id!r} must be numeric")
    tol_us = int(round(tolerance_seconds * 1_000_000))
    width = max(tol_us, 1_000_000)
    fields = [right_time, right_id] + [c for c in right_cols if c not in (right_time, right_id)]

    r = right.filter(F.col(right_time).isNotNull()).select(
        *[F.col(rk).alias(f"_k{i}") for i, (_, rk) in enumerate(keys)],
        F.unix_micros(F.col(right_time)).alias("_t"),
        F.struct(*[F.col(c) for c in fields]).alias("_row"))
    home = F.floor(F.col("_t") / F.lit(width))
    r = r.select("*", F.explode(F.array(home - 1, home, home + 1)).alias("_b"))
    key_cols = [f"_k{i}" for i in range(len(keys))]
    cand = r.groupBy(*key_cols, "_b").agg(
        F.collect_list(F.struct(F.col("_t").alias("t"), F.col("_row").alias("row"))).alias("_cands"))

    lt = F.unix_micros(F.col(left_time))
    l_prepared = left.withColumn("_lt", lt).withColumn("_b", F.floor(F.col("_lt") / F.lit(width)))
    cond = [l_prepared["_b"] == cand["_b"]]
    for i, (lk, _) in enumerate(keys):
        cond.append(l_prepared[lk] == cand[f"_k{i}"])
    joined = l_prepared.join(cand, cond, "left")

    ranked = F.transform(
        F.filter(F.col("_cands"), lambda c: F.abs(c["t"] - F.col("_lt")) <= tol_us),
        lambda c: F.struct(
            F.abs(c["t"] - F.col("_lt")).alias("dist"),
            F.when(c["t"] > F.col("_lt"), 1).otherwise(0).alias("later"),
            (-c["row"][right_id]).alias("neg_id"),
            c["row"].alias("row")))
    best = F.array_min(ranked)["row"]
    out_cols = [l_prepared[c] for c in left.columns]
    return joined.select(*out_cols, best.alias(match))


def _numeric_id(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("long", "integer", "short", "byte", "double",
                                                  "float", "decimal")
