"""Warnings for vehicles that come near another vehicle's incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, VEHICLE
from fleetlake.functions.geo import ground_cell, ground_cells_near, haversine_km
from fleetlake.functions.text import strip_space
from fleetlake.streaming.lake import feed_stream
from fleetlake.streaming.runner import run_to_end, state_partitions, with_trigger

ALERTS = "incident_id string, device_id string, vehicle_time timestamp, distance_km double"


def incident_alerts(spark: SparkSession, source: str, out_root: str, within_km: float = 10.0, period_s: int = 7200,
                    delay: str = "6 hours", trigger: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per active incident and other vehicle that passes near it soon after its report.

    Both streams meet in cells of place and time, so a busy place is spread over
    many tasks.  An alert is written in the micro-batch in which the later of the
    two messages arrives; repeats of a pair are dropped while the watermark
    keeps the pair in mind.  State of either stream goes once no partner can come.
    """
    slot = F.floor(F.unix_seconds("timestamp") / period_s)
    place = (F.col("latitude"), F.col("longitude"), within_km, within_km)
    device = F.upper(strip_space(F.col("device_id")))
    known = "device_id IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"

    def rows(feed):
        return feed_stream(spark, source, feed, "complete", max_files_per_trigger=max_files_per_trigger) \
            .where(known).withWatermark("timestamp", delay)

    incidents = rows(EMERGENCY).where("id IS NOT NULL AND status = 'Active'").select(
        F.col("id").alias("incident_id"), device.alias("reporter"), F.col("timestamp").alias("reported"),
        F.col("latitude").alias("at_latitude"), F.col("longitude").alias("at_longitude"),
        F.explode(ground_cells_near(*place)).alias("cell"), slot.alias("first_slot")) \
        .withColumn("slot", F.explode(F.array("first_slot", F.col("first_slot") + 1)))
    vehicles = rows(VEHICLE).select(device.alias("device_id"), F.col("timestamp").alias("vehicle_time"), "latitude", "longitude",
                                    ground_cell(*place).alias("cell"), slot.alias("slot"))
    soon = (F.col("vehicle_time") >= F.col("reported")) & (
        F.col("vehicle_time") <= F.col("reported") + F.expr(f"INTERVAL {int(period_s)} SECONDS"))
    km = haversine_km(*map(F.col, ("at_latitude", "at_longitude", "latitude", "longitude")))
    v, i = vehicles.alias("v"), incidents.alias("i")
    met = v.join(i, (F.col("v.cell") == F.col("i.cell")) & (F.col("v.slot") == F.col("i.slot")) & soon)
    alerts = (met.where(F.col("device_id") != F.col("reporter")).select("incident_id", "device_id", "vehicle_time", km.alias("distance_km"))
              .where(F.col("distance_km") <= within_km).dropDuplicatesWithinWatermark(["incident_id", "device_id"]))
    with state_partitions(spark):
        writer = (alerts.writeStream.format("parquet").option("path", f"{out_root}/data")
                  .option("checkpointLocation", f"{out_root}/checkpoint"))
        run_to_end([with_trigger(writer, trigger).start()])
    return read_alerts(spark, out_root)


def read_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """The alerts so far, one per incident and vehicle.

    An incident id that was reported again after the watermark had passed may
    have been written twice; its earliest meeting counts.
    """
    first = F.min(F.struct("vehicle_time", "distance_km")).alias("first")
    return spark.read.schema(ALERTS).parquet(f"{out_root}/data").groupBy("incident_id", "device_id").agg(first) \
        .select("incident_id", "device_id", "first.*")
