"""Fleet analytics over the parsed feeds and the planned routes."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS
from fleetlake.operators import air, broker, drift, eta, incidents, joins, quality, reports, together, tracking, travel
from fleetlake.operators.ingest import ingest_common
from fleetlake.operators.pings import pings
from fleetlake.plans.common import all_declared, analytic, located_pings, messages, parsed, vehicle_pings
from fleetlake.sources import tables
from fleetlake.sources.staging import stage

POSITION = ("latitude", "longitude")
POSITION_SPEED = ("latitude", "longitude", "speed")
DEVICE_TIME = ("device_id", "timestamp")


def tick_gap_check(spark: SparkSession, root: str, max_gap_s: float = 120.0) -> DataFrame:
    """Per device: intervals between consecutive pings, their extremes and mean, and gaps over
    ``max_gap_s`` (a sign of lost readings)."""
    return tracking.tick_gap_check(stage(vehicle_pings(spark, root, ()), "pings"), max_gap_s)


def device_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device: first and last ping, pings, haversine distance along reported positions, mean
    and top speed."""
    return tracking.device_trip_summary(
        stage(vehicle_pings(spark, root, POSITION_SPEED), "pings"))


def latest_device_position(spark: SparkSession, root: str) -> DataFrame:
    """Per device: the ping with the latest event time (late arrivals count by event time)."""
    return tracking.latest_device_position(vehicle_pings(spark, root, POSITION_SPEED))


def device_sessions(spark: SparkSession, root: str, gap_s: float = 600.0) -> DataFrame:
    """Driving sessions per device, split where the device was silent for more than ``gap_s``."""
    return tracking.device_sessions(stage(vehicle_pings(spark, root, ()), "pings"), gap_s)


def vehicle_density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Pings and distinct devices per hundredth-degree cell and hour, for traffic density maps."""
    return tracking.vehicle_density_grid(vehicle_pings(spark, root, POSITION))


def arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per planned route: whether and when the device reached its destination, and pings before
    that."""
    return tracking.arrival_summary(tables.routes(spark, root),
                                    stage(vehicle_pings(spark, root, POSITION), "pings"))


def predict_arrival_time(spark: SparkSession, root: str) -> DataFrame:
    """Predicted arrival at every ping of a vehicle under way, learnt from other vehicles' trips."""
    return eta.predict_arrivals(tables.routes(spark, root),
                                stage(vehicle_pings(spark, root, POSITION), "pings"))


def vehicles_travelling_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of vehicles that stayed within 500 m for ten minutes or more."""
    return together.vehicles_travelling_together(stage(located_pings(spark, root), "located-pings"))


def area_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Shortest and median minutes between quarter-degree areas, from the trips vehicles drove."""
    return travel.area_travel_times(stage(vehicle_pings(spark, root, POSITION), "pings"))


def merge_incident_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident, however many vehicles reported it; which report belongs to which
    incident is written first."""
    rows = analytic(spark, root, "emergency", ("id", *DEVICE_TIME, "type", *POSITION))
    return reports.merge_incident_reports(stage(reports.reported_incidents(rows), "reports-by-incident"))


def _readings(spark: SparkSession, root: str, value: str, where: str = "true", columns: tuple[str, ...] = ()) -> DataFrame:
    """Weather readings that have a value, one row per device and time, with the value as ``value``."""
    rows = analytic(spark, root, "weather", ("id", *DEVICE_TIME, value, *columns)).where(where)
    rows = rows.withColumn("value", F.col(value).cast("double")).where("value IS NOT NULL")
    return pings(rows, ("value", *columns)).drop("id")


def sensor_drift_points(spark: SparkSession, root: str) -> DataFrame:
    """When a vehicle's temperature sensor began to drift away from the fleet's."""
    return drift.drift_points(stage(_readings(spark, root, "temperature_celsius"), "temperatures")).select(
        "device_id", "direction", "started_at", "noticed_at", "peak")


def air_quality_map(spark: SparkSession, root: str) -> DataFrame:
    """Air quality per tenth-degree cell and hour, also where no vehicle passed in that hour."""
    known = "abs(latitude) <= 90 AND abs(longitude) <= 180"
    return air.air_quality_map(_readings(spark, root, "air_quality_index", known, POSITION))


def device_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per device and UTC day: pings and mean speed, weather rows and mean temperature,
    distinct incidents."""
    return tracking.device_daily_summary(
        vehicle_pings(spark, root, ("speed",)),
        analytic(spark, root, "weather", ("device_id", "timestamp", "temperature_celsius")),
        analytic(spark, root, "emergency", ("device_id", "timestamp", "id")))


def feed_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Messages, payload bytes and distinct keys per topic and broker hour, for capacity
    tracking."""
    return broker.feed_volume_hourly(messages(spark, root))


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages, offset range, broker time range and empty values per topic and partition."""
    return broker.delivery_summary(messages(spark, root))


def feed_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: delay from event time to broker arrival (count, extremes, mean, exact median
    and 95th percentile)."""
    return broker.feed_lag_stats(_event_times_narrow(spark, root), staged=True)


def late_message_report(spark: SparkSession, root: str, delay_s: float = 120.0) -> DataFrame:
    """Per topic: messages behind a running event-time watermark of ``delay_s``, and how far
    behind."""
    return broker.late_message_report(stage(_event_times_narrow(spark, root), "event-times"),
                                      delay_s)


def _event_times_narrow(spark: SparkSession, root: str) -> DataFrame:
    """topic, broker timestamp and event_time of every feed message, in one scan."""
    m = messages(spark, root).withColumnRenamed("timestamp", "_broker_ts")
    rows = ingest_common(m, ("timestamp",), keep=("topic", "_broker_ts"))
    return rows.select("topic", F.col("_broker_ts").alias("timestamp"),
                       F.col("timestamp").alias("event_time"))


def _device_rows(spark: SparkSession, root: str) -> DataFrame:
    """topic, device_id and event time of every feed message, in one scan."""
    return ingest_common(messages(spark, root), DEVICE_TIME)


def dedup_resent_messages(spark: SparkSession, root: str) -> DataFrame:
    """The broker log without re-sent copies: the first copy of each message with its copy
    count."""
    return broker.dedup_resent_messages(messages(spark, root))


def weather_hourly_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event-time windows of weather readings per sky condition."""
    return incidents.weather_hourly_by_condition(analytic(spark, root, "weather", (
        "timestamp", "condition", "temperature_celsius", "humidity_percent", "precipitation_mm",
        "air_quality_index")))


def air_quality_sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per device: air quality over ten-minute windows sliding every five minutes."""
    return incidents.air_quality_sliding_windows(
        analytic(spark, root, "weather", ("device_id", "timestamp", "air_quality_index")))


def incident_counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Incidents by type, severity (normalised) and status with subtotals (a rollup with
    levels)."""
    return incidents.incident_counts_rollup(
        analytic(spark, root, "emergency", ("type", "severity", "status")))


def incidents_by_weather_condition(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incidents per incident type and the weather the same device reported at that
    moment."""
    return incidents.incidents_by_weather_condition(
        analytic(spark, root, "emergency", ("id", "device_id", "timestamp", "type")),
        analytic(spark, root, "weather", ("device_id", "timestamp", "condition")))


def top_devices_by_incidents(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` devices reporting the most distinct incidents, ranked."""
    return incidents.top_devices_by_incidents(
        analytic(spark, root, "emergency", ("device_id", "id")), k)


def camera_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per traffic camera: records, distinct records, devices, first and last sighting."""
    return incidents.camera_record_counts(parsed(
        spark, root, "traffic", "declared", columns=("camera_id", "id", "device_id", "timestamp")))


def reading_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Readings outside the ranges producers promise, per feed and field."""
    return quality.reading_range_check({
        "vehicle": analytic(spark, root, "vehicle", ("speed",)),
        "gps": parsed(spark, root, "gps", "declared", columns=("speed",)),
        "weather": analytic(spark, root, "weather", (
            "temperature_celsius", "humidity_percent", "precipitation_mm", "wind_speed_kmh",
            "air_quality_index"))})


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often each column of each landed feed table is NULL."""
    return quality.column_null_profile(
        {f"{name}_data": df for name, df in all_declared(spark, root).items()})


def device_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Device ids that differ only in case or surrounding white space, which split one device in
    two."""
    return quality.device_id_variants(_device_rows(spark, root))


def unregistered_devices(spark: SparkSession, root: str) -> DataFrame:
    """Device ids sending data without a planned route."""
    return quality.unregistered_devices(_device_rows(spark, root), tables.routes(spark, root))


def tick_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per device: ticks seen in any feed, ticks complete in all five, and ticks each feed
    misses."""
    return quality.tick_completeness_by_topic(_device_rows(spark, root),
                                              [f.topic for f in FEEDS], [f.name for f in FEEDS])


def join_feeds(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per device tick present in all five feeds."""
    return joins.join_feeds({f.name: analytic(spark, root, f.name) for f in FEEDS})


def approx_distinct_devices_hourly(spark: SparkSession, root: str,
                                   relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct devices per topic and event-time hour (HyperLogLog++)."""
    rows = _device_rows(spark, root)
    rows = rows.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.approx_count_distinct("device_id", relative_error).cast("double")
        .alias("devices_estimate"))


def approx_speed_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile speed per device from mergeable quantile sketches."""
    p = vehicle_pings(spark, root, ("speed",)).where(F.col("speed").isNotNull())
    q = F.percentile_approx(F.col("speed").cast("double"), [0.5, 0.9], accuracy)
    return p.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")) \
        .select("device_id", "readings", F.col("_q")[0].alias("speed_p50"),
                F.col("_q")[1].alias("speed_p90"))
