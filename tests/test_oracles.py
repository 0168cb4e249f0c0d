import os

import duckdb
import pytest

from fleetlake.plans import analytics, audit, journey, snapshots, streams
from fleetlake.plans.oracles import oracle_queries

QUERIES = {
    "delivery_summary": analytics.delivery_summary,
    "camera_record_counts": analytics.camera_record_counts,
    "incident_counts_rollup": analytics.incident_counts_rollup,
    "top_devices_by_incidents": analytics.top_devices_by_incidents,
    "tick_completeness": analytics.tick_completeness,
    "unregistered_devices": analytics.unregistered_devices,
    "device_id_variants": analytics.device_id_variants,
    "column_null_profile": analytics.column_null_profile,
    "reading_range_check": analytics.reading_range_check,
    "vehicle_density_grid": analytics.vehicle_density_grid,
    "latest_device_position": analytics.latest_device_position,
    "device_sessions": analytics.device_sessions,
    "arrival_summary": analytics.arrival_summary,
    "incidents_by_weather_condition": analytics.incidents_by_weather_condition,
    "air_quality_sliding_windows": analytics.air_quality_sliding_windows,
    "join_feeds": analytics.join_feeds,
    "late_message_report": analytics.late_message_report,
    "split_feeds": journey.split_feeds,
    "snapshot_orphans": snapshots.snapshot_orphans,
    "payload_key_drift": audit.payload_key_drift,
    "audit_feed_contract": audit.audit_feed_contract,
    "stream_feed_health": streams.stream_feed_health,
    "store_camera_snapshots": snapshots.store_camera_snapshots,
    "land_five_feeds": streams.land_five_feeds,
    "register_lake_tables": streams.register_lake_tables,
    "read_messages": streams.read_messages,
    "replay_topic_from_offsets": streams.replay_topic_from_offsets,
    "resume_ingest_after_stop": streams.resume_ingest_after_stop,
    "compact_lake_files": streams.compact_lake_files,
    "write_lake_partitioned_by_date": streams.write_lake_partitioned_by_date,
    "stream_incident_counts": streams.stream_incident_counts,
    "stream_latest_device_state": streams.stream_latest_device_state,
    "stream_join_feeds": streams.stream_join_feeds,
    "stream_trip_until_arrival": streams.stream_trip_until_arrival,
    "stream_dedup_within_watermark": streams.stream_dedup_within_watermark,
    "stream_device_sessions": streams.stream_device_sessions,
    "feed_volume_hourly": analytics.feed_volume_hourly,
    "dedup_resent_messages": analytics.dedup_resent_messages,
    "route_step": journey.route_step,
    "event_clock": journey.event_clock,
    "reconstruct_track": journey.reconstruct_track,
    "flag_arrival": journey.flag_arrival,
    "trip_until_arrival": journey.trip_until_arrival,
    "assign_record_id": journey.assign_record_id,
    "round_readings": journey.round_readings,
    "snapshot_url": snapshots.snapshot_url,
    "snapshot_fallback": snapshots.snapshot_fallback,
}


def _duck(root):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{root}/{f}'")
    return con


def test_every_oracle_has_a_query():
    assert set(oracle_queries()) <= set(QUERIES)
