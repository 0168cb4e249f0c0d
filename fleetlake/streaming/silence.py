"""Alarms for vehicles that fall silent on their way.

Time is broker time.  A reading is a sign of life if it is newer than all that
its vehicle sent before, so late and repeated readings are none.  Each batch
compares signs with the ones before; the last sign of every vehicle is kept for
the next batch, and raises its alarm as soon as the topic has moved on for long
enough, whether or not the vehicle is heard again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import VEHICLE
from fleetlake.operators.sequence import largest_before, previous_values, spread_join
from fleetlake.operators.tracking import DEFAULT_BUCKET_SECONDS, arrived
from fleetlake.streaming.lake import feed_stream
from fleetlake.streaming.runner import run_to_end, with_trigger
from fleetlake.streaming.tables import read_batches, read_before, write_batch, write_version

ALARMS = "device_id string, last_heard timestamp, latitude double, longitude double"
#: The last sign of each vehicle: its place in the topic (``heard``: broker time in
#: microseconds), its event time, and when the vehicle first was at its destination.
#: The row without a device holds the broker time of the topic's last message.
LAST = ("device_id string, place struct<heard: long, partition: int, offset: long>, event_time timestamp, "
        "latitude double, longitude double, there long, raised boolean")


def _watch(routes: DataFrame, out_root: str, limit_s: float):
    limit = int(limit_s * 1_000_000)

    def due(heard: Column, until: Column, there: Column) -> Column:
        return (until - heard > limit) & (there.isNull() | (there > heard + limit))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            last = read_before(spark, f"{out_root}/last", batch_id, LAST)
            heard = F.unix_micros("broker_timestamp")
            now = batch.select(heard.alias("t")).unionAll(last.select("place.heard")).agg(F.max("t")).first()[0]
            bucket = F.floor(F.col("place.heard") / (DEFAULT_BUCKET_SECONDS * 1_000_000))
            rows = batch.where("timestamp IS NOT NULL AND device_id IS NOT NULL").select(
                "device_id", F.struct(heard.alias("heard"), "partition", "offset").alias("place"),
                F.col("timestamp").alias("event_time"), "latitude", "longitude")
            at_goal = arrived(*map(F.col, ("latitude", "longitude", "origin_lat", "origin_lon", "dest_lat", "dest_lon")))
            rows = spread_join(rows, routes, "device_id", bucket).withColumn("there", F.when(at_goal, F.col("place.heard"))) \
                .withColumn("raised", F.lit(False))
            # The last sign so far takes part as the vehicle's first row.
            rows = last.where("device_id IS NOT NULL").unionByName(rows.select(*last.columns))
            goals = rows.groupBy("device_id").agg(F.min("there").alias("there"))
            signs = largest_before(rows.drop("there"), ["device_id"], "place", bucket, "event_time", "newest") \
                .where("newest IS NULL OR event_time > newest").drop("newest").persist()
            kept = ["place", "latitude", "longitude", "raised"]
            gaps = previous_values(signs, ["device_id"], "place", bucket, kept).where(
                (F.col("place.heard") - F.col("prev_place.heard") > limit) & ~F.col("prev_raised"))
            ended = spread_join(gaps, goals, "device_id", bucket).where(
                due(F.col("prev_place.heard"), F.col("place.heard"), F.col("there"))).select(
                "device_id", *[F.col(f"prev_{c}").alias(c) for c in kept[:3]])
            final = signs.groupBy("device_id").agg(F.max_by(F.struct(*[c for c in signs.columns if c != "device_id"]), "place").alias("s")) \
                .select("device_id", "s.*").join(goals, "device_id")
            final = final.withColumn("silent", due(F.col("place.heard"), F.lit(now), F.col("there"))).persist()
            alarms = ended.unionByName(final.where("silent AND NOT raised").select(*ended.columns))
            write_batch(alarms.select("device_id", F.timestamp_micros("place.heard").alias("last_heard"), "latitude", "longitude"),
                        f"{out_root}/data", batch_id)
            clock = spark.createDataFrame([(None, (now, 0, 0), None, None, None, None, False)], LAST)
            state = final.withColumn("raised", F.col("raised") | F.col("silent")).select(*last.columns)
            write_version(state.unionByName(clock), f"{out_root}/last", batch_id)
            final.unpersist()
            signs.unpersist()
        finally:
            batch.unpersist()
    return process


def silence_alarms(spark: SparkSession, source: str, routes: DataFrame, out_root: str, limit_s: float = 600.0,
                   trigger: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alarm per silence of more than ``limit_s`` of a vehicle that has not reached its destination.

    Messages must be read in order of broker time; how they are cut into
    batches makes no difference.  A retried batch replaces its own alarms.
    """
    rows = feed_stream(spark, source, VEHICLE, "complete", keep=("partition", "offset", "broker_timestamp"),
                       max_files_per_trigger=max_files_per_trigger).select(
        "partition", "offset", "broker_timestamp", "device_id", "timestamp", "latitude", "longitude")
    goals = routes.select("device_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon")
    writer = rows.writeStream.option("checkpointLocation", f"{out_root}/checkpoint").foreachBatch(_watch(goals, out_root, limit_s))
    run_to_end([with_trigger(writer, trigger).start()])
    return read_batches(spark, f"{out_root}/data", ALARMS)
