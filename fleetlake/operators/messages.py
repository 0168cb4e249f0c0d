"""Feed records to keyed broker messages, and the way back.

A kept journey tick becomes five records (vehicle, gps, traffic, weather,
emergency) that share device and event time; every record gets a stable id
and is encoded as a message: key = record id, value = UTF-8 JSON object
with the producer's keys in sending order.  All of it is one narrow
projection with ``inline``/``to_json``: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS
from fleetlake.functions.snapshots import snapshot_url
from fleetlake.operators.journey import round_one_decimal

FEED_NAMES = tuple(f.name for f in FEEDS)

# JSON writer options: every key present (NULL as null) and ISO event times
# with microseconds and no offset.
ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

DEFAULT_DIRECTION = "North-East"


def record_id(feed: Column, tick_id: Column) -> Column:
    """Stable record id: lower-case hex MD5 of '<feed>:<tick_id>'."""
    return F.md5(F.concat(feed, F.lit(":"), tick_id.cast("string")))


def assign_record_id(ticks: DataFrame) -> DataFrame:
    """Five rows per tick, one per feed, with the feed's record id."""
    feeds = F.array(*[F.lit(n) for n in FEED_NAMES])
    t = ticks.select("tick_id", F.explode(feeds).alias("feed"))
    return t.select("tick_id", "feed", record_id(F.col("feed"), F.col("tick_id")).alias("record_id"))


def split_feeds(trip: DataFrame) -> DataFrame:
    """Five feed records per kept tick; gps carries no position."""
    recs = F.array(*[F.struct(
        F.lit(f"{n}_topic").alias("topic"),
        record_id(F.lit(n), F.col("tick_id")).alias("record_id"),
        F.lit(n != "gps").alias("_has_position")) for n in FEED_NAMES])
    t = trip.select("*", F.inline(recs))
    return t.select("topic", "record_id", "tick_id", "device_id", "event_time",
                    F.when(F.col("_has_position"), F.col("latitude")).alias("latitude"),
                    F.when(F.col("_has_position"), F.col("longitude")).alias("longitude"))


def _feed_payloads(direction: str, bucket: str, region: str) -> dict[str, Column]:
    """The JSON object of each feed, keys in the producer's sending order."""
    rid = F.col("record_id")
    ts = F.col("event_time")
    loc = F.array(F.col("latitude"), F.col("longitude"))
    common = [rid.alias("id"), F.col("device_id").alias("device_id")]
    return {
        "vehicle": F.struct(*common, ts.alias("timestamp"), loc.alias("location"),
                            F.col("vehicle_speed").alias("speed"),
                            F.lit(direction).alias("direction"), "make", "model", "year",
                            "fuel_type"),
        "gps": F.struct(*common, ts.alias("timestamp"), F.col("gps_speed").alias("speed"),
                        F.lit(direction).alias("direction"), "vehicle_type"),
        "traffic": F.struct(*common, "camera_id", loc.alias("location"), ts.alias("timestamp"),
                            snapshot_url(rid, bucket, region).alias("snapshot")),
        "weather": F.struct(*common, ts.alias("timestamp"), loc.alias("location"),
                            round_one_decimal(F.col("temperature_celsius"))
                            .alias("temperature_celsius"),
                            "humidity_percent", "condition",
                            round_one_decimal(F.col("precipitation_mm")).alias("precipitation_mm"),
                            round_one_decimal(F.col("wind_speed_kmh")).alias("wind_speed_kmh"),
                            "air_quality_index"),
        "emergency": F.struct(*common, F.col("incident_type").alias("type"), "severity",
                              ts.alias("timestamp"), loc.alias("location"),
                              F.col("incident_status").alias("status"), "description"),
    }


def encode_messages(records: DataFrame, direction: str = DEFAULT_DIRECTION,
                    bucket: str = "fleet-cam-snaps", region: str = "ap-east-9") -> DataFrame:
    """Keyed messages (topic, key, value) from split feed records joined with readings.

    ``records`` holds split_feeds columns plus the tick's readings and the
    route's vehicle description.
    """
    payloads = _feed_payloads(direction, bucket, region)
    value = None
    for name, struct in payloads.items():
        js = F.to_json(struct, ENCODE_OPTIONS)
        cond = F.col("topic") == F.lit(f"{name}_topic")
        value = F.when(cond, js) if value is None else value.when(cond, js)
    return records.select("topic", F.col("record_id").cast("binary").alias("key"),
                          F.encode(value, "UTF-8").alias("value"))
