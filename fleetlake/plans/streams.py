"""Streaming and lake jobs over the broker log in ``<root>/feed_messages.parquet``.

Each function runs a bounded catch-up of its job (``availableNow``) in a
fresh run folder under the shared work folder (``spark.checkpoint.dir``),
then returns the job's output table read back.  The same jobs run
continuously when started with a processing-time trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, VEHICLE, WEATHER
from fleetlake.plans.common import log_source
from fleetlake.plans.snapshots import store_camera_snapshots
from fleetlake.session import new_run_dir, use_utc
from fleetlake.sources import catalog, tables
from fleetlake.streaming import alerts, jobs
from fleetlake.streaming.backfill import restore_lost_fields
from fleetlake.streaming.compaction import compact_feed, compaction_report
from fleetlake.streaming.corrections import corrected_windows
from fleetlake.streaming.erasure import erase_device
from fleetlake.streaming.lake import LakeLayout, land_feeds, landed_counts, read_landed
from fleetlake.streaming.search import find_device
from fleetlake.streaming.silence import silence_alarms

DEFAULT_DATABASE = "vehicle_lake"


def land_five_feeds(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land the five topics as lake tables; rows landed per feed."""
    use_utc(spark)
    layout = LakeLayout(lake_root or new_run_dir(spark, "lake"))
    land_feeds(spark, log_source(root), layout)
    return landed_counts(spark, layout)


def register_lake_tables(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                         lake_root: str | None = None) -> DataFrame:
    """Register the five tables of a lake by name and count their rows through SQL.

    ``lake_root`` names an existing lake; without it the log is landed first.
    """
    use_utc(spark)
    if lake_root is None:
        layout = LakeLayout(new_run_dir(spark, "lake"))
        land_feeds(spark, log_source(root), layout)
        lake_root = layout.root
    names = catalog.register_feeds(spark, database, lake_root)
    return reduce(DataFrame.unionAll, [
        spark.sql(f"SELECT '{database}' AS database_name, '{n.split('.')[1]}' AS table_name, "
                  f"count(*) AS row_count FROM {n}") for n in names])


def crawl_lake_catalog(spark: SparkSession, lake_root: str,
                       database: str = DEFAULT_DATABASE) -> DataFrame:
    """Find the tables and columns of an existing lake from its files and bring the catalog up to
    date; one row per table and column with the number of values."""
    return catalog.filled_columns(spark, catalog.crawl(spark, lake_root, database))


def preview_vehicle_table(spark: SparkSession, root: str,
                          database: str = DEFAULT_DATABASE) -> DataFrame:
    """The sample query on the registered vehicle table: ten rows through SQL."""
    register_lake_tables(spark, root, database).collect()
    return catalog.preview_table(spark, f"{database}.{VEHICLE.table}", 10)


def read_messages(spark: SparkSession, root: str, topic: str = "vehicle_topic") -> DataFrame:
    """Read one topic from the earliest offset as a stream; the messages read."""
    return jobs.read_topic(spark, log_source(root), topic, new_run_dir(spark, "read"))


def replay_topic_from_offsets(spark: SparkSession, root: str, topic: str = "vehicle_topic",
                              starting_offsets: dict[int, int] | None = None) -> DataFrame:
    """Replay a topic from the given offsets; other partitions from their earliest one."""
    return jobs.replay_topic(spark, log_source(root), topic, starting_offsets or {},
                             new_run_dir(spark, "replay"))


def write_lake_partitioned_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Land the vehicle feed partitioned by event date; the landed table."""
    return jobs.land_partitioned_by_date(spark, log_source(root),
                                         LakeLayout(new_run_dir(spark, "lake-by-date")))


def stream_dedup_within_watermark(spark: SparkSession, root: str,
                                  delay: str = jobs.DEFAULT_DELAY) -> DataFrame:
    """Land vehicle rows without re-sent copies (per record id within the watermark)."""
    return jobs.dedup_within_watermark(spark, log_source(root), new_run_dir(spark, "dedup"),
                                       delay)


def stream_weather_windows(spark: SparkSession, root: str,
                           delay: str = jobs.DEFAULT_DELAY) -> DataFrame:
    """Hourly weather windows per condition from the live feed, each emitted once when closed."""
    return jobs.weather_windows(spark, log_source(root), new_run_dir(spark, "weather"), delay, finish=True)


def stream_join_feeds(spark: SparkSession, root: str, delay: str = jobs.DEFAULT_DELAY) -> DataFrame:
    """The five live feeds joined per device tick, with state evicted behind the watermark."""
    return jobs.join_feed_streams(spark, log_source(root), new_run_dir(spark, "join"), delay)


def stream_latest_device_state(spark: SparkSession, root: str) -> DataFrame:
    """A device state table upserted every micro-batch with each device's newest ping."""
    return jobs.latest_device_state(spark, log_source(root), new_run_dir(spark, "latest"))


def stream_trip_until_arrival(spark: SparkSession, root: str,
                              delay: str = jobs.DEFAULT_DELAY) -> DataFrame:
    """Each routed device's live pings before its first arrival, emitted once certain."""
    use_utc(spark)
    return jobs.trip_until_arrival_stream(spark, log_source(root), tables.routes(spark, root),
                                          new_run_dir(spark, "trips"), delay, finish=True)


def stream_device_sessions(spark: SparkSession, root: str, gap_s: int = 600) -> DataFrame:
    """Driving sessions from the live vehicle stream; ends equal to device_sessions."""
    return jobs.device_sessions_stream(spark, log_source(root), new_run_dir(spark, "sessions"),
                                       gap_s, finish=True)


def stream_incident_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Warnings for vehicles that came near another vehicle's active incident within two hours."""
    return alerts.incident_alerts(spark, log_source(root), new_run_dir(spark, "alerts"))


def correct_closed_windows(spark: SparkSession, root: str, delay_s: float = 120.0) -> DataFrame:
    """Hourly weather figures as first published and as corrected by late readings."""
    return corrected_windows(spark, log_source(root), new_run_dir(spark, "corrections"), delay_s, finish=True)


def silent_device_alarms(spark: SparkSession, root: str, limit_s: float = 600.0) -> DataFrame:
    """An alarm for every silence of more than ten minutes of a vehicle on its way."""
    return silence_alarms(spark, log_source(root), tables.routes(spark, root), new_run_dir(spark, "silence"), limit_s)


def stream_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running incident counts per type and status, a new table version per micro-batch."""
    return jobs.incident_counts(spark, log_source(root), new_run_dir(spark, "incidents"))


def stream_feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Messages and contract failures per topic in five-minute windows of broker time."""
    return jobs.feed_health(spark, log_source(root), new_run_dir(spark, "health"), finish=True)


def stream_late_rows_side_output(spark: SparkSession, root: str,
                                 delay_s: float = 120.0) -> DataFrame:
    """Land the feeds; rows behind the two-minute watermark go to a side table."""
    return jobs.land_with_late_side_output(spark, log_source(root),
                                           LakeLayout(new_run_dir(spark, "late")), delay_s)


def resume_ingest_after_stop(spark: SparkSession, root: str, lake_root: str | None = None,
                             runs: int = 1) -> DataFrame:
    """Land the vehicle feed ``runs`` times on one checkpoint; the lake table after the last."""
    use_utc(spark)
    layout = LakeLayout(lake_root or new_run_dir(spark, "resume"))
    for _ in range(runs):
        land_feeds(spark, log_source(root), layout, feeds=(VEHICLE,))
    return read_landed(spark, layout, VEHICLE)


def compact_lake_files(spark: SparkSession, root: str,
                       target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Land the vehicle feed, compact its table, and read the compacted table."""
    use_utc(spark)
    layout = LakeLayout(new_run_dir(spark, "lake"))
    land_feeds(spark, log_source(root), layout, feeds=(VEHICLE,))
    return compact_feed(spark, layout, VEHICLE, target_bytes)


def lake_file_report(spark: SparkSession, lake_root: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Compact the five tables of an existing lake; files and bytes of each before and after."""
    use_utc(spark)
    return compaction_report(spark, LakeLayout(lake_root), target_bytes)


def find_device_rows(spark: SparkSession, lake_root: str, device: str = "QZ-0000000", out_root: str | None = None) -> DataFrame:
    """All rows of one device in an existing lake, written per table and listed."""
    use_utc(spark)
    return find_device(spark, LakeLayout(lake_root), device, out_root or new_run_dir(spark, "found"))


def erase_device_data(spark: SparkSession, root: str, device: str = "QZ-9990001", lake_root: str | None = None,
                      images: str | None = None) -> DataFrame:
    """Delete all that one device has sent; rows and images removed per table.

    ``lake_root`` and ``images`` name an existing lake and image store; without
    them the log is landed and the images are stored first.
    """
    use_utc(spark)
    if lake_root is None:
        lake_root = new_run_dir(spark, "lake")
        land_feeds(spark, log_source(root), LakeLayout(lake_root))
    if images is None:
        images = new_run_dir(spark, "snapshots")
        store_camera_snapshots(spark, root, target=images)
    return erase_device(spark, LakeLayout(lake_root), images, device)


def backfill_lost_fields(spark: SparkSession, root: str, held_from: str = "2026-03-05 00:00:00",
                         lake_root: str | None = None) -> DataFrame:
    """Restore what the declared incident and weather schemas lost, from messages that arrived
    since ``held_from`` (UTC); the rebuilt incident table."""
    use_utc(spark)
    layout = LakeLayout(lake_root or new_run_dir(spark, "lake"))
    held = tables.feed_messages(spark, root).where(F.col("timestamp") >= F.lit(held_from).cast("timestamp"))
    restore_lost_fields(spark, log_source(root), held, layout, WEATHER)
    return restore_lost_fields(spark, log_source(root), held, layout, EMERGENCY)
