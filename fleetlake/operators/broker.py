"""Broker-log analytics: volumes, delivery ranges, lag, lateness, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import hour_start, micros_between
from fleetlake.operators.quantiles import (percentiles_from_counts, summary_from_counts,
                                           value_counts)
from fleetlake.operators.sequence import time_bucket
from fleetlake.sources.staging import stage


def delivery_summary(messages: DataFrame) -> DataFrame:
    """Messages, offset range, broker time range and empty values per topic and partition."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("value").isNull() | (F.length("value") == 0), True))
        .alias("null_values"),
    )


def feed_volume_hourly(messages: DataFrame) -> DataFrame:
    """Messages, payload bytes and distinct keys per topic and broker hour."""
    return messages.groupBy("topic", hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("value_bytes"),
        F.countDistinct("key").alias("distinct_keys"),
    )


def feed_lag_stats(event_times: DataFrame, staged: bool = False) -> DataFrame:
    """Delay from event time to broker arrival per topic, with exact percentiles.

    ``event_times`` has topic, timestamp (broker) and event_time.
    Lags are whole microseconds, so every figure comes from one table of
    per-value counts: the messages are parsed once, and the count table's
    shuffle feeds the summary and the percentile steps.  With ``staged`` the
    count table (bounded by the number of distinct lags) is written once, so
    the log is not parsed again for each step.
    """
    lags = event_times.where(F.col("event_time").isNotNull()).select(
        "topic", micros_between(F.col("timestamp"), F.col("event_time")).alias("lag_us"))
    counts = value_counts(lags, ["topic"], "lag_us")
    if staged:
        counts = stage(counts, "lag-counts")
    stats = summary_from_counts(counts, ["topic"])
    pct = percentiles_from_counts(counts, ["topic"], {"p50": 0.5, "p95": 0.95})
    out = stats.join(pct, "topic", "left")
    return out.select("topic", F.col("n").alias("messages"),
                      (F.col("min") / 1e6).alias("min_lag_s"),
                      (F.col("max") / 1e6).alias("max_lag_s"),
                      (F.col("mean") / 1e6).alias("mean_lag_s"),
                      (F.col("p50") / 1e6).alias("p50_lag_s"),
                      (F.col("p95") / 1e6).alias("p95_lag_s"))


def late_message_report(event_times: DataFrame, delay_s: float = 120.0,
                        bucket_s: int = 60) -> DataFrame:
    """Messages behind a running event-time watermark, per topic.

    watermark(m) is the largest event time among same-topic messages with a
    strictly earlier broker time, minus the delay.  The running maximum is
    taken inside broker-time buckets and carried across buckets from a
    per-bucket summary, so a topic is never one window partition.
    """
    e = event_times.where(F.col("event_time").isNotNull()).select(
        "topic", F.unix_micros("timestamp").alias("_bt"),
        F.unix_micros("event_time").alias("_et"))
    e = e.withColumn("_b", time_bucket(F.timestamp_micros(F.col("_bt")), bucket_s))
    w_in = (Window.partitionBy("topic", "_b").orderBy("_bt")
            .rangeBetween(Window.unboundedPreceding, -1))
    e = e.withColumn("_max_in", F.max("_et").over(w_in))
    per_bucket = e.groupBy("topic", "_b").agg(F.max("_et").alias("_bmax"))
    w_b = Window.partitionBy("topic").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("topic", "_b", F.max("_bmax").over(w_b).alias("_max_before"))
    e = e.join(per_bucket, ["topic", "_b"], "left")
    delay_us = int(round(delay_s * 1_000_000))
    e = e.withColumn("_wm", F.greatest("_max_in", "_max_before") - F.lit(delay_us))
    e = e.withColumn("_late", F.col("_wm").isNotNull() & (F.col("_et") < F.col("_wm")))
    return e.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_late"), True)).alias("late_messages"),
        (F.max(F.when(F.col("_late"), F.col("_wm") - F.col("_et"))) / 1e6)
        .alias("max_late_seconds"))


def dedup_resent_messages(messages: DataFrame) -> DataFrame:
    """Keep the first copy of each re-sent message and count the copies.

    Copies share topic, key and value (key not NULL).  The kept copy has the
    earliest broker time, then lowest partition, then lowest offset.  The
    choice is an aggregate with map-side combining, so a large group of
    copies is reduced before the shuffle.
    """
    keyed = messages.where(F.col("key").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset"))
    groups = keyed.groupBy("topic", "key", "value").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    kept = groups.select("topic", F.col("_first.partition").alias("partition"),
                         F.col("_first.offset").alias("offset"),
                         F.col("_first.timestamp").alias("timestamp"), "key", "value", "copies")
    singles = messages.where(F.col("key").isNull()).select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        F.lit(1).cast("long").alias("copies"))
    return kept.unionByName(singles)
