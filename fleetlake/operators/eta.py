"""Predicted arrival times of vehicles under way.

The part of the route still ahead, in planned steps, times the seconds that
vehicles need for a step.  That pace is learnt from finished trips of other
vehicles only: vehicles fall into folds by a hash of their id, and each fold
uses the median pace of all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import seconds_between
from fleetlake.operators.sequence import spread_join, time_bucket
from fleetlake.operators.tracking import DEFAULT_BUCKET_SECONDS, arrival_summary
from fleetlake.sources.staging import stage

FOLDS = 8
DEFAULT_STEPS = 100
#: Seconds a step is planned to take, for want of a finished trip that shows it.
PLANNED_PACE = 45.0


def steps_ahead() -> F.Column:
    """Planned steps from a position to the destination, measured along the route.

    From none to ten times the route, so that a broken position still gives a valid time.
    """
    lat, lon = F.col("dest_lat") - F.col("origin_lat"), F.col("dest_lon") - F.col("origin_lon")
    length = F.nullif(lat * lat + lon * lon, F.lit(0.0))
    left = ((F.col("dest_lat") - F.col("latitude")) * lat + (F.col("dest_lon") - F.col("longitude")) * lon) / length
    return F.least(F.lit(10.0), F.greatest(F.lit(0.0), F.coalesce(left, F.lit(0.0)))) * F.coalesce("steps", F.lit(DEFAULT_STEPS))


def predict_arrivals(routes: DataFrame, pings: DataFrame) -> DataFrame:
    """One row per located ping before its vehicle's arrival: ``device_id``, ``timestamp``,
    ``predicted_arrival``.

    Vehicles that never arrive keep all their pings.  The prediction is never
    earlier than the ping, and NULL only if no other vehicle has arrived.
    """
    arrivals = arrival_summary(routes, pings).select("device_id", "first_arrival_time")
    trips = stage(routes.join(arrivals, "device_id").select(
        "device_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon", "steps", "first_arrival_time"), "trips")
    bucket = time_bucket("timestamp", DEFAULT_BUCKET_SECONDS)
    under_way = stage(
        spread_join(pings.where("latitude IS NOT NULL AND longitude IS NOT NULL"), trips, "device_id", bucket)
        .where("first_arrival_time IS NULL OR timestamp < first_arrival_time")
        .select("device_id", "timestamp", "first_arrival_time", steps_ahead().alias("ahead")), "under-way")

    fold = F.pmod(F.xxhash64("device_id"), F.lit(FOLDS)).cast("int")
    paces = stage(under_way.where("first_arrival_time IS NOT NULL").groupBy("device_id").agg(
        F.sum(seconds_between(F.col("first_arrival_time"), F.col("timestamp"))).alias("seconds"), F.sum("ahead").alias("steps"))
        .where("steps > 0").select("device_id", (F.col("seconds") / F.col("steps")).alias("pace")), "paces")
    learnt = paces.agg(
        F.array(*[F.percentile_approx(F.when(fold != k, F.col("pace")), 0.5, 10_000) for k in range(FOLDS)]).alias("medians"),
        F.coalesce(F.sum("pace"), F.lit(0.0)).alias("all"), F.count("pace").alias("n")).first()
    medians = F.array(*[F.lit(m).cast("double") for m in learnt.medians])
    # With few finished trips all others may share the vehicle's fold; then their mean serves.
    others = ((F.lit(learnt["all"]) - F.coalesce("own", F.lit(0.0)))
              / F.nullif(F.lit(learnt.n) - F.col("own").isNotNull().cast("int"), F.lit(0)))
    # Vehicles that had arrived at their first reading leave no pace, but count as arrived.
    arrived = trips.agg(F.count("first_arrival_time")).first()[0]
    planned = F.when(F.lit(arrived) - F.col("first_arrival_time").isNotNull().cast("int") > 0, PLANNED_PACE)
    pace = (trips.select("device_id", "first_arrival_time").join(paces.withColumnRenamed("pace", "own"), "device_id", "left")
            .select("device_id", F.coalesce(F.get(medians, fold), others, planned).alias("pace")))
    wait = F.make_dt_interval(secs=F.round(F.col("ahead") * F.col("pace"), 6).cast("decimal(18,6)"))
    return spread_join(under_way, pace, "device_id", bucket).select(
        "device_id", "timestamp", (F.col("timestamp") + wait).alias("predicted_arrival"))
