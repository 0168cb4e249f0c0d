"""Feed definitions: topic, record schemas and the producer's key order.

Each feed has two schema profiles:

* ``declared`` is the consumer schema the lake tables were defined with.
  It loses four fields the producers send: weather wind (declared as
  ``wind_speed_kph`` while ``wind_speed_kmh`` is sent), incident severity
  (declared INT while text is sent), incident status and description.
* ``complete`` reads every field the producers send and adds ``latitude``
  and ``longitude`` decoded from the ``location`` text.

A feed is a value, so a sixth feed needs a new ``Feed`` and no new code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (DataType, FloatType, IntegerType, StringType, StructField,
                               StructType, TimestampType)

# Column types the feed schemas use, by their DDL names.
_TYPES: dict[str, DataType] = {"string": StringType(), "timestamp": TimestampType(),
                               "float": FloatType(), "int": IntegerType()}


def _struct(ddl: str) -> StructType:
    """The StructType of a "name type, name type, ..." column list (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)

# Columns every feed starts with.
_LEADING = "id string, device_id string, timestamp timestamp"


@dataclass(frozen=True)
class Feed:
    name: str
    declared: str
    complete: str
    # JSON keys the producer sends, in sending order.
    producer_keys: tuple[str, ...]
    # Expected JSON type per producer key for contract audits:
    # "string", "number", "integer", "position" or "timestamp".
    key_types: tuple[tuple[str, str], ...]
    has_location: bool = True
    watermark_delay: str = "2 minutes"

    @property
    def topic(self) -> str:
        return f"{self.name}_topic"

    @property
    def table(self) -> str:
        return f"{self.name}_data"

    def schema_ddl(self, profile: str = "declared") -> str:
        if profile == "declared":
            return self.declared
        if profile == "complete":
            return self.complete
        raise ValueError(f"unknown schema profile {profile!r}")

    def schema(self, profile: str = "declared") -> StructType:
        return _struct(self.schema_ddl(profile))

    def columns(self, profile: str = "declared") -> list[str]:
        names = self.schema(profile).fieldNames()
        if profile == "complete" and self.has_location:
            names = names + ["latitude", "longitude"]
        return names


VEHICLE = Feed(
    name="vehicle",
    declared=f"{_LEADING}, location string, speed float, direction string, make string, "
    "model string, year int, fuel_type string",
    complete=f"{_LEADING}, location string, speed float, direction string, make string, "
    "model string, year int, fuel_type string",
    producer_keys=("id", "device_id", "timestamp", "location", "speed", "direction", "make",
                   "model", "year", "fuel_type"),
    key_types=(("speed", "number"), ("year", "integer"), ("location", "position"),
               ("timestamp", "timestamp")),
)

GPS = Feed(
    name="gps",
    declared=f"{_LEADING}, speed float, direction string, vehicle_type string",
    complete=f"{_LEADING}, speed float, direction string, vehicle_type string",
    producer_keys=("id", "device_id", "timestamp", "speed", "direction", "vehicle_type"),
    key_types=(("speed", "number"), ("timestamp", "timestamp")),
    has_location=False,
)

TRAFFIC = Feed(
    name="traffic",
    declared=f"{_LEADING}, location string, camera_id string, snapshot string",
    complete=f"{_LEADING}, location string, camera_id string, snapshot string",
    producer_keys=("id", "device_id", "camera_id", "location", "timestamp", "snapshot"),
    key_types=(("location", "position"), ("timestamp", "timestamp")),
)

WEATHER = Feed(
    name="weather",
    declared=f"{_LEADING}, location string, temperature_celsius float, humidity_percent float, "
    "condition string, precipitation_mm float, wind_speed_kph float, air_quality_index float",
    complete=f"{_LEADING}, location string, temperature_celsius float, humidity_percent float, "
    "condition string, precipitation_mm float, wind_speed_kmh float, air_quality_index float",
    producer_keys=("id", "device_id", "timestamp", "location", "temperature_celsius",
                   "humidity_percent", "condition", "precipitation_mm", "wind_speed_kmh",
                   "air_quality_index"),
    key_types=(("temperature_celsius", "number"), ("humidity_percent", "integer"),
               ("precipitation_mm", "number"), ("wind_speed_kmh", "number"),
               ("air_quality_index", "integer"), ("location", "position"),
               ("timestamp", "timestamp")),
)

EMERGENCY = Feed(
    name="emergency",
    declared=f"{_LEADING}, type string, location string, severity int",
    complete=f"{_LEADING}, type string, location string, severity string, status string, "
    "description string",
    producer_keys=("id", "device_id", "type", "severity", "timestamp", "location", "status",
                   "description"),
    key_types=(("location", "position"), ("timestamp", "timestamp")),
)

FEEDS: tuple[Feed, ...] = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)


def feed_by_name(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise KeyError(f"unknown feed {name!r}")


def feed_by_topic(topic: str) -> Feed:
    for feed in FEEDS:
        if feed.topic == topic:
            return feed
    raise KeyError(f"unknown topic {topic!r}")
