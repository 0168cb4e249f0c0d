"""Shared inputs of the plans: parsed feeds and pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, Feed, feed_by_name
from fleetlake.functions.text import strip_space
from fleetlake.operators.ingest import ingest
from fleetlake.operators.pings import PING_VALUES, pings
from fleetlake.session import use_utc
from fleetlake.sources import tables


def log_source(root: str) -> str:
    """The broker log of a table folder, as a stream source path."""
    return tables.table_path(root, tables.FEED_MESSAGES)


def messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.feed_messages(spark, root)


def parsed(spark: SparkSession, root: str, feed: str | Feed, profile: str = "declared",
           source_zone: str = "UTC", columns: tuple[str, ...] | None = None) -> DataFrame:
    f = feed_by_name(feed) if isinstance(feed, str) else feed
    return ingest(messages(spark, root), f, profile, source_zone, columns=columns)


def analytic(spark: SparkSession, root: str, feed: str,
             columns: tuple[str, ...] | None = None) -> DataFrame:
    """A feed parsed as the analytic plans read it (complete profile)."""
    return parsed(spark, root, feed, "complete", columns=columns)


def all_declared(spark: SparkSession, root: str,
                 columns: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    return {f.name: parsed(spark, root, f, "declared", columns=columns) for f in FEEDS}


def vehicle_pings(spark: SparkSession, root: str,
                  values: tuple[str, ...] = PING_VALUES) -> DataFrame:
    """Pings with the given value columns (the id always takes part in the choice)."""
    cols = ("id", "device_id", "timestamp", *[v for v in values if v != "id"])
    return pings(analytic(spark, root, "vehicle", cols), values)


def located_pings(spark: SparkSession, root: str) -> DataFrame:
    """Pings with a position, whose device ids are told apart by letters alone, not by case or space."""
    cols = ("id", "device_id", "timestamp", "latitude", "longitude")
    rows = analytic(spark, root, "vehicle", cols).withColumn("device_id", F.upper(strip_space(F.col("device_id"))))
    return pings(rows, cols[3:]).select(*cols[1:]).where("latitude IS NOT NULL AND longitude IS NOT NULL")
