"""Planned journeys turned into feed messages.

The producer side of the fleet: routes and their planned ticks become event
times, dead-reckoned positions, arrival flags, the ticks of each trip up to
arrival, five feed records per tick and finally keyed JSON messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import journey, messages as msg
from fleetlake.session import new_run_dir, use_utc
from fleetlake.sources import tables
from fleetlake.sources.broker import publish_messages, read_published

# Vehicle description and readings a tick's messages carry.
READINGS = ("vehicle_speed", "gps_speed", "temperature_celsius", "humidity_percent",
            "condition", "precipitation_mm", "wind_speed_kmh", "air_quality_index",
            "incident_type", "severity", "incident_status", "description", "camera_id")
VEHICLE = ("make", "model", "year", "fuel_type", "vehicle_type")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return tables.routes(spark, root), tables.journey_ticks(spark, root)


def route_step(spark: SparkSession, root: str) -> DataFrame:
    """Per route: step count used and the per-tick step in latitude and longitude."""
    use_utc(spark)
    return journey.route_step(tables.routes(spark, root))


def event_clock(spark: SparkSession, root: str) -> DataFrame:
    """Per planned tick: its event time, departure plus the gaps so far."""
    return journey.event_clock(*_inputs(spark, root))


def reconstruct_track(spark: SparkSession, root: str) -> DataFrame:
    """Per planned tick: its dead-reckoned position."""
    return journey.reconstruct_track(*_inputs(spark, root))


def flag_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Dead-reckoned ticks flagged when at or beyond the destination in both axes."""
    return journey.flag_arrival(*_inputs(spark, root))


def trip_until_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Each device's planned ticks strictly before its first arrival."""
    return journey.trip_rows(*_inputs(spark, root))


def assign_record_id(spark: SparkSession, root: str) -> DataFrame:
    """Five stable record ids per planned tick, one per feed."""
    use_utc(spark)
    return msg.assign_record_id(tables.journey_ticks(spark, root))


def round_readings(spark: SparkSession, root: str) -> DataFrame:
    """Temperature, precipitation and wind rounded to one decimal, as sent."""
    use_utc(spark)
    return journey.round_readings(tables.journey_ticks(spark, root))


def split_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Five feed records per kept tick, sharing device and time."""
    return msg.split_feeds(journey.trip_rows(*_inputs(spark, root)))


def journey_messages(routes: DataFrame, ticks: DataFrame,
                     direction: str = msg.DEFAULT_DIRECTION, bucket: str = "fleet-cam-snaps",
                     region: str = "ap-east-9") -> DataFrame:
    """topic, key, value for every feed record of every kept tick.

    The kept ticks carry their readings and the route's vehicle description;
    each becomes five records by a narrow ``inline`` (no join back), and each
    record is encoded with its feed's keys.
    """
    trip = journey.trip_until_arrival(routes, ticks, extra=READINGS)
    trip = trip.join(routes.select("device_id", *VEHICLE), "device_id")
    recs = F.array(*[F.struct(
        F.lit(f"{n}_topic").alias("topic"),
        msg.record_id(F.lit(n), F.col("tick_id")).alias("record_id")) for n in msg.FEED_NAMES])
    records = trip.select("tick_id", "device_id", "event_time", "latitude", "longitude",
                          *READINGS, *VEHICLE, F.inline(recs))
    return msg.encode_messages(records, direction, bucket, region)


def encode_messages(spark: SparkSession, root: str, direction: str = msg.DEFAULT_DIRECTION,
                    bucket: str = "fleet-cam-snaps", region: str = "ap-east-9") -> DataFrame:
    """Keyed JSON messages for every feed record of every kept tick."""
    routes, ticks = _inputs(spark, root)
    return journey_messages(routes, ticks, direction, bucket, region)


def produce_journey_messages(spark: SparkSession, root: str,
                             direction: str = msg.DEFAULT_DIRECTION,
                             target: str | None = None) -> DataFrame:
    """Build the journey messages, publish them, and return what was published."""
    routes, ticks = _inputs(spark, root)
    out = journey_messages(routes, ticks, direction)
    target = target or new_run_dir(spark, "published")
    publish_messages(out, target)
    return read_published(spark, target)
