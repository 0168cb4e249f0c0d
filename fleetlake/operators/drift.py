"""Sensors that begin to drift away from what the fleet measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import hour_start
from fleetlake.operators.sequence import largest_before, running_sums, time_bucket
from fleetlake.operators.tracking import DEFAULT_BUCKET_SECONDS
from fleetlake.sources.staging import stage


def drift_points(readings: DataFrame, slack: float = 1.01, threshold: float = 10.0,
                 bucket_s: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Runs in which a device's readings lie above or below the fleet's hourly mean for long.

    ``readings`` has device_id, timestamp and value, one row per device and
    time.  A score adds up each deviation less the slack and never falls below
    zero; it equals the running sum of these steps less the smallest sum so far,
    and both can be computed in buckets of time, so one device's readings are
    spread over many tasks.
    """
    hour = hour_start(F.col("timestamp"))
    means = readings.groupBy(hour.alias("hour")).agg(F.avg("value").alias("mean"))
    off = F.col("value") - F.col("mean")
    steps = readings.withColumn("hour", hour).join(means, "hour").select("device_id", "timestamp", F.inline(F.array(
        F.struct(F.lit("high").alias("direction"), (off - slack).alias("step")),
        F.struct(F.lit("low").alias("direction"), (-off - slack).alias("step")))))
    keys, bucket = ["device_id", "direction"], time_bucket("timestamp", bucket_s)
    total = stage(running_sums(steps, keys, "timestamp", bucket, {"total": F.col("step")}), "drift-sums")
    low = largest_before(total.withColumn("depth", -F.col("total")), keys, "timestamp", bucket, "depth", "deepest")
    score = F.col("total") + F.greatest(F.lit(0.0), F.col("depth"), F.col("deepest"))
    scored = stage(low.select(*keys, "timestamp", score.alias("score")), "drift-scores")
    runs = running_sums(scored, keys, "timestamp", bucket, {"run": (F.col("score") <= 0).cast("long")})
    return runs.where("score > 0").groupBy(*keys, "run").agg(
        F.min("timestamp").alias("started_at"), F.min(F.when(F.col("score") >= threshold, F.col("timestamp"))).alias("noticed_at"),
        F.max("score").alias("peak")).where("noticed_at IS NOT NULL").drop("run")
