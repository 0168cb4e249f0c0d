"""Messages to typed feed records.

``ingest`` is one narrow step: keep the value, parse it under the feed's
schema, flatten the struct and, for the complete profile, decode the
position.  It has no shuffle and works on batch and streaming frames alike.

The parsed struct comes out of a one-element ``explode``.  A filter on a
parsed field (say ``device_id IS NOT NULL``) is then not pushed below the
parse, where Catalyst would copy the whole ``from_json`` into the filter and
parse every message two or three times.  Since that also stops Catalyst
from pruning the JSON schema, callers name the columns they need
(``columns``) and only those fields are converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.feeds import Feed
from fleetlake.functions.json_fields import decode_position, parse_payload


def feed_messages_of(messages: DataFrame, feed: Feed) -> DataFrame:
    """The messages of one feed's topic (an exact topic match)."""
    return messages.where(F.col("topic") == F.lit(feed.topic))


POSITION = ("latitude", "longitude")


def _schema(feed: Feed, profile: str, columns: tuple[str, ...] | None) -> StructType:
    schema = feed.schema(profile)
    if columns is None:
        return schema
    wanted = set(columns)
    if wanted & set(POSITION):
        wanted.add("location")
    return StructType([f for f in schema.fields if f.name in wanted])


def parse_records(messages: DataFrame, feed: Feed, profile: str = "declared",
                  source_zone: str = "UTC", keep: tuple[str, ...] = (),
                  columns: tuple[str, ...] | None = None) -> DataFrame:
    """Parse already filtered messages of ``feed``; ``keep`` carries envelope columns.

    ``columns`` limits the output to those record columns (all by default).
    """
    schema = _schema(feed, profile, columns)
    parsed = messages.select(*keep, F.explode(F.array(
        parse_payload("value", schema, source_zone))).alias("_r"))
    cols = [F.col(f"_r.{name}").alias(name) for name in schema.fieldNames()]
    out = parsed.select(*keep, *cols)
    with_position = profile == "complete" and feed.has_location and (
        columns is None or bool(set(columns) & set(POSITION)))
    if with_position:
        lat, lon = decode_position(F.col("location"))
        out = out.withColumn("latitude", lat).withColumn("longitude", lon)
    if columns is not None:
        out = out.select(*keep, *[c for c in columns if c in out.columns])
    return out


def ingest(messages: DataFrame, feed: Feed, profile: str = "declared",
           source_zone: str = "UTC", keep: tuple[str, ...] = (),
           columns: tuple[str, ...] | None = None) -> DataFrame:
    """One typed row per message of ``feed``'s topic, broken ones included."""
    return parse_records(feed_messages_of(messages, feed), feed, profile, source_zone, keep,
                         columns)


# Leading columns every feed shares, with the same types and parsing rules.
COMMON = ("id", "device_id", "timestamp")


def ingest_common(messages: DataFrame, columns: tuple[str, ...] = ("device_id", "timestamp"),
                  keep: tuple[str, ...] = ("topic",), source_zone: str = "UTC") -> DataFrame:
    """The shared leading columns of every feed's messages, in one scan and one parse.

    Equal to parsing each topic under its own schema and keeping these
    columns, but the log is read once instead of once per feed.
    """
    from fleetlake.feeds import FEEDS, VEHICLE
    if not set(columns) <= set(COMMON):
        raise ValueError(f"only the shared columns {COMMON} can be parsed across feeds")
    m = messages.where(F.col("topic").isin([f.topic for f in FEEDS]))
    return parse_records(m, VEHICLE, "declared", source_zone, keep, columns)
