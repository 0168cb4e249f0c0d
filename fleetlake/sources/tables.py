"""Readers for the fleet tables stored as one Parquet file or folder each.

``root`` is the folder that holds the tables; each table ``name`` lives at
``<root>/<name>.parquet``.  Readers return lazy DataFrames, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_MESSAGES = "feed_messages"
ROUTES = "routes"
JOURNEY_TICKS = "journey_ticks"
SNAPSHOTS = "snapshots"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """The broker log: topic, partition, offset, timestamp, key, value."""
    return read_table(spark, root, FEED_MESSAGES)


def routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROUTES)


def journey_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, JOURNEY_TICKS)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SNAPSHOTS)
