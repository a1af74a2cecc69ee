"""Stream queries: broker events, posted live readings, landed files and the
replay of stored observations.

Queries that are stream jobs run the job with an `availableNow` trigger into a
fresh folder below the session's checkpoint folder and return what it wrote.
Views over the window aggregates apply the same transforms to the batch of
all valid events, which equals the stream's final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as hi
from ..operators.observations import as_timestamp, normalize_observations
from ..session import fresh_work_dir, materialize
from ..sources.recovery import recover_files, recovered_records, write_recovered
from ..sources.tables import table_path
from ..sources.telemetry import vehicle_schema
from ..streaming import events as ev
from ..streaming import jobs
from ..streaming import live as lv
from .common import DEFAULT_AS_OF, table

# Window of the road aggregates and the watermark behind it.
WINDOW = "1 hour"
WATERMARK = "1 day"
WINDOW_SECONDS = 3600
# Retention settings scaled from the 2-second live window to the query window:
# congested set 60 s, rolling buffer 300 s and recent entries 5 minutes.
TTL_WINDOWS = 30
KEEP_WINDOWS = 150


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return ev.decode_events(table(spark, root, "road_events"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).filter("valid")


def _windows(spark: SparkSession, root: str) -> DataFrame:
    return ev.road_window_stats(_valid(spark, root), WINDOW)


def consume_events(spark: SparkSession, root: str) -> DataFrame:
    """Decode and validate the broker stream (valid and quarantined messages)."""
    work = fresh_work_dir(spark, "consume-events")
    table(spark, root, "road_events")
    stream = jobs.table_stream(spark, table_path(root, "road_events"))
    jobs.consume_events(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/decoded").select(
        "kafka_partition", "kafka_offset", "valid", "road_id", "speed", "vehicle_count", "lat", "lng",
        "event_time")


def stream_road_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per road and hour window of valid events, from the watermarked stream job."""
    work = fresh_work_dir(spark, "road-windows")
    table(spark, root, "road_events")
    stream = jobs.table_stream(spark, table_path(root, "road_events"))
    jobs.stream_road_windows(stream, f"{work}/out", f"{work}/checkpoint", WINDOW, WATERMARK)
    return jobs.read_road_windows(spark, f"{work}/out").select(
        "road_id", "window_start", "updated_at", "avg_speed", "max_speed", "min_speed", "vehicle_count",
        "avg_vehicle_count", "event_count", "status", "lat", "lng")


def append_road_history(spark: SparkSession, root: str) -> DataFrame:
    return stream_road_windows(spark, root).select(
        "road_id", "avg_speed", "vehicle_count", "status", "lat", "lng", F.col("updated_at").alias("recorded_at"))


def window_summary(spark: SparkSession, root: str) -> DataFrame:
    return ev.window_summary(_windows(spark, root))


def congested_set(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                  ttl_seconds: float = TTL_WINDOWS * WINDOW_SECONDS) -> DataFrame:
    return ev.congested_set(_windows(spark, root), as_timestamp(as_of), ttl_seconds)


def rolling_road_buffer(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                        keep_seconds: float = KEEP_WINDOWS * WINDOW_SECONDS) -> DataFrame:
    return ev.rolling_road_buffer(_windows(spark, root), as_timestamp(as_of), keep_seconds)


def road_recent_window(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                       minutes: float = KEEP_WINDOWS * WINDOW_SECONDS / 60) -> DataFrame:
    return ev.road_recent_window(_windows(spark, root), as_timestamp(as_of), minutes)


def update_intervals(spark: SparkSession, root: str, max_gap_seconds: float = 60.0) -> DataFrame:
    return ev.update_intervals(_valid(spark, root), max_gap_seconds)


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    decoded = _decoded(spark, root)
    return ev.ingest_audit(decoded, ev.road_window_stats(decoded.filter("valid"), WINDOW))


def match_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return ev.match_subscriptions(_valid(spark, root), table(spark, root, "subscriptions"))


# --- posted live readings --------------------------------------------------------------

def score_live_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lv.score_live_events(table(spark, root, "live_ingest"), as_timestamp(as_of)) \
        .select(*lv.SCORED_COLUMNS)


def live_road_state(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, ttl_seconds: float = 120.0) -> DataFrame:
    now = as_timestamp(as_of)
    return lv.live_road_state(lv.score_live_events(table(spark, root, "live_ingest"), now), now, ttl_seconds)


def _run_ingest(spark: SparkSession, root: str, as_of) -> str:
    work = fresh_work_dir(spark, "ingest-live")
    table(spark, root, "live_ingest")
    stream = jobs.table_stream(spark, table_path(root, "live_ingest"))
    jobs.ingest_live(stream, f"{work}/out", f"{work}/checkpoint", as_of)
    return f"{work}/out"


def ingest_live(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the live ingest stream; the final road state with the event total."""
    out = _run_ingest(spark, root, as_of)
    last = jobs.latest_batch(spark, f"{out}/totals")
    total = spark.read.parquet(f"{out}/totals/batch_id={last}").agg(F.max("total_events")).scalar()
    return jobs.live_snapshot(spark, out, last).select(*lv.STATE_COLUMNS, total.alias("total_events"))


def append_event_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    out = _run_ingest(spark, root, as_of)
    return spark.read.parquet(f"{out}/history").drop("batch_id")


# --- landed files --------------------------------------------------------------------------

def stream_vehicle_files(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fleet counters kept by the file stream over landed telemetry.

    A micro-batch takes all files that have landed since the last one, so their number sets no pace."""
    work = fresh_work_dir(spark, "vehicle-files")
    table(spark, root, "vehicle_obs")
    stream = jobs.table_stream(spark, table_path(root, "vehicle_obs"))
    jobs.stream_vehicle_files(stream, f"{work}/out", f"{work}/checkpoint", as_of)
    return jobs.read_fleet_counters(spark, f"{work}/out")


def replay_observations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store the observations, then replay them through a resumable stream."""
    work = fresh_work_dir(spark, "replay")
    obs = normalize_observations(table(spark, root, "vehicle_obs"), as_of)
    jobs.store_in_order(obs, f"{work}/obs")
    stream = jobs.table_stream(spark, f"{work}/obs", max_files_per_trigger=8)
    jobs.replay_observations(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/live").select(*jobs.LIVE_FIELDS)


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every run of congested hours of every road."""
    return ev.congestion_episodes(_windows(spark, root), WINDOW_SECONDS)


def road_history_speed_repair(spark: SparkSession, root: str) -> DataFrame:
    """Archived history with the speeds that were stored as 0 restored from the payload."""
    return hi.repair_speeds(table(spark, root, "road_history"))


def latest_location_history(spark: SparkSession, root: str, limit: int = 5000) -> DataFrame:
    return hi.latest_location_history(table(spark, root, "road_history"), limit)


def refresh_observations(spark: SparkSession, root: str) -> DataFrame:
    """The reload plan and new manifest for landed files against the previous one."""
    return hi.refresh_plan(hi.file_listing(table(spark, root, "vehicle_obs")), table(spark, root, "load_manifest"))


def recover_vehicle_files(spark: SparkSession, root: str) -> DataFrame:
    """Salvage the records of all inbox files, and store them with the files that can't be read."""
    recovered = materialize(recover_files(table(spark, root, "raw_json_files")), "recovered")
    write_recovered(recovered, vehicle_schema(spark), fresh_work_dir(spark, "recovered-files"))
    return recovered_records(recovered)
