"""Restoring state from the history archive, and the landed-file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_location_history(history: DataFrame, limit: int = 5000) -> DataFrame:
    """Newest archived row per non-empty location, newest first, first `limit`.

    Within a location a row without a time sorts first (as a descending sort
    with nulls first does), then the latest time, then the highest id.
    """
    rows = history.filter(F.coalesce(F.col("location_key"), F.lit("")) != "")
    cols = ["id", "road_id", "district", "road_name", "event_time", "speed_kmph", "vehicle_count",
            "status", "risk_score"]
    order = F.struct(F.col("event_time").isNull().cast("int"), F.col("event_time"), F.col("id"))
    latest = rows.groupBy("location_key").agg(F.max_by(F.struct(*cols), order).alias("_r")) \
        .select("location_key", *[F.col("_r")[c].alias(c) for c in cols])
    top = latest.orderBy(F.col("event_time").desc_nulls_last(), F.col("id").desc()).limit(limit)
    w = Window.orderBy(F.col("event_time").desc_nulls_last(), F.col("id").desc())
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in ("road_id", "district", "road_name", "status")}
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "id", "location_key",
        text["road_id"].alias("road_id"), text["district"].alias("district"),
        text["road_name"].alias("road_name"), "event_time",
        F.coalesce("speed_kmph", F.lit(0.0)).alias("speed_kmph"),
        F.coalesce("vehicle_count", F.lit(0)).cast("int").alias("vehicle_count"),
        text["status"].alias("status"), F.coalesce("risk_score", F.lit(0.0)).alias("risk_score"))


def file_listing(landed: DataFrame) -> DataFrame:
    """One row per landed file: its modification time and row count."""
    return landed.groupBy(F.col("source_file").alias("file_name")).agg(
        F.max("file_mtime").alias("l_mtime"), F.count(F.lit(1)).alias("l_rows"))


def refresh_plan(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file, whether to load, keep or drop its observations, with the new
    manifest values."""
    m = manifest.select("file_name", F.col("mtime").alias("m_mtime"), F.col("record_count").alias("m_count"),
                        F.col("completed").alias("m_completed"), F.col("error").alias("m_error"))
    j = listing.join(m, "file_name", "full_outer")
    in_listing = F.col("l_rows").isNotNull()
    in_manifest = F.col("m_mtime").isNotNull() | F.col("m_count").isNotNull() | F.col("m_completed").isNotNull()
    stale = (~in_manifest | ~F.col("l_mtime").eqNullSafe(F.col("m_mtime")) | ~F.coalesce(F.col("m_completed"), F.lit(False))
             | F.col("m_error").isNotNull() | ((F.col("m_count") == 0) & (F.col("l_rows") > 0)))
    action = F.when(~in_listing, "drop").when(stale, "load").otherwise("keep")
    return j.select(
        "file_name", action.alias("action"),
        F.when(in_listing, F.col("l_mtime")).otherwise(F.col("m_mtime")).alias("mtime"),
        F.when(in_listing, F.col("l_rows")).otherwise(F.col("m_count")).cast("bigint").alias("record_count"),
        F.when(in_listing, F.lit(True)).otherwise(F.col("m_completed")).alias("completed"),
        F.when(in_listing, F.lit(None).cast("string")).otherwise(F.col("m_error")).alias("error"))


def repair_speeds(history: DataFrame) -> DataFrame:
    """`history` with speeds stored as 0 taken from the payload's avg_speed, and whether each was `repaired`.

    A payload that is no JSON object, or whose avg_speed is no number, repairs nothing.
    """
    payload = F.try_parse_json("payload")
    found = F.when(F.schema_of_variant(F.try_variant_get(payload, "$.avg_speed", "variant")).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"),
                   F.try_variant_get(payload, "$.avg_speed", "double"))
    speed = F.when(F.col("speed_kmph") == 0, F.coalesce(found, "speed_kmph")).otherwise(F.col("speed_kmph"))
    repaired = F.coalesce(speed != F.col("speed_kmph"), F.lit(False)).alias("repaired")
    return history.select(*[speed.alias(c) if c == "speed_kmph" else F.col(f"`{c}`") for c in history.columns if c != "repaired"],
                          repaired)
