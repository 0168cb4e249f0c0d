"""Data-quality checks over the parsed feeds and the planned routes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import strip_space
from fleetlake.sources.staging import stage

# Inclusive ranges the producers promise, per feed and field.
READING_RANGES = (
    ("vehicle", "speed", 10.0, 40.0),
    ("gps", "speed", 0.0, 40.0),
    ("weather", "temperature_celsius", 24.0, 34.0),
    ("weather", "humidity_percent", 60.0, 90.0),
    ("weather", "precipitation_mm", 0.0, 50.0),
    ("weather", "wind_speed_kmh", 0.0, 50.0),
    ("weather", "air_quality_index", 0.0, 150.0),
)


def reading_range_check(records: dict[str, DataFrame]) -> DataFrame:
    """Readings outside the promised ranges, per feed and field.

    ``records`` maps feed name to its parsed rows.  Each feed is scanned once
    and aggregated to one row, which is then unpivoted to one row per field.
    """
    parts = []
    for feed in dict.fromkeys(f for f, *_ in READING_RANGES):
        checks = [(field, lo, hi) for f, field, lo, hi in READING_RANGES if f == feed]
        aggs = []
        for field, lo, hi in checks:
            v = F.col(field)
            aggs += [F.count(v).alias(f"{field}__checked"),
                     F.count(F.when(v < F.lit(lo).cast("float"), True)).alias(f"{field}__below"),
                     F.count(F.when(F.isnan(v) | (v > F.lit(hi).cast("float")), True))
                     .alias(f"{field}__above")]
        row = records[feed].agg(*aggs)
        stack = ", ".join(f"'{field}', `{field}__checked`, `{field}__below`, `{field}__above`"
                          for field, _, _ in checks)
        parts.append(row.selectExpr(
            f"'{feed}' AS feed",
            f"stack({len(checks)}, {stack}) AS (field, checked, below, above)"))
    return reduce(DataFrame.unionByName, parts)


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, NULL count and NULL fraction per table and column."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        row = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count(F.when(F.col(c).isNull(), True)).alias(f"{c}__nulls")
                       for c in cols])
        stack = ", ".join(f"'{c}', `{c}__nulls`" for c in cols)
        parts.append(row.selectExpr(
            f"'{name}' AS table_name", "__rows AS row_count",
            f"stack({len(cols)}, {stack}) AS (column_name, null_count)"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", "row_count", "null_count",
                      F.when(F.col("row_count") == 0, F.lit(0.0))
                      .otherwise(F.col("null_count") / F.col("row_count")).alias("null_fraction"))


def device_rows(tables: list[DataFrame]) -> DataFrame:
    """device_id and timestamp of every row of the given feed tables."""
    return reduce(DataFrame.unionAll, [t.select("device_id", "timestamp") for t in tables])


def device_id_variants(rows: DataFrame) -> DataFrame:
    """Raw device ids that normalise (trim, upper-case) to the same id as another."""
    per_id = rows.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"))
    # One row per raw id: small, and read by both branches below.
    per_id = stage(per_id.withColumn("normalized_id", F.upper(strip_space(F.col("device_id")))),
                   "device-ids")
    shared = (per_id.groupBy("normalized_id").agg(F.count(F.lit(1)).alias("_ids"))
              .where(F.col("_ids") > 1).select("normalized_id"))
    return per_id.join(shared, "normalized_id").select("normalized_id", "device_id", "rows")


def unregistered_devices(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Device ids that send data but have no planned route."""
    per_id = rows.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    return per_id.join(routes.select("device_id"), "device_id", "left_anti")


def tick_completeness_by_topic(rows: DataFrame, topics: list[str], names: list[str]) -> DataFrame:
    """Like ``tick_completeness``, from one frame of (topic, device_id, timestamp) rows."""
    bit = F.lit(0)
    for i, t in enumerate(topics):
        bit = F.when(F.col("topic") == F.lit(t), F.lit(1 << i)).otherwise(bit)
    tagged = rows.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()) \
        .select("device_id", "timestamp", bit.alias("_bit"))
    return _completeness(tagged, names)


def tick_completeness(feeds: dict[str, DataFrame]) -> DataFrame:
    """Ticks per device present in all five feeds, and ticks missing per feed."""
    names = list(feeds)
    tagged = reduce(DataFrame.unionAll, [
        df.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("device_id", "timestamp", F.lit(1 << i).alias("_bit"))
        for i, df in enumerate(feeds.values())])
    return _completeness(tagged, names)


def _completeness(tagged: DataFrame, names: list[str]) -> DataFrame:
    ticks = tagged.groupBy("device_id", "timestamp").agg(F.bit_or("_bit").alias("_mask"))
    full = (1 << len(names)) - 1
    return ticks.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("_mask") == full, True)).alias("complete_ticks"),
        *[F.count(F.when((F.col("_mask").bitwiseAND(F.lit(1 << i))) == 0, True))
          .alias(f"missing_{n}") for i, n in enumerate(names)])
