"""Planned journeys: route steps, event clock, dead reckoning and arrival.

A route goes from an origin to a destination in ``steps`` equal steps.
Every tick of a device advances one step plus a random road deviation, and
one gap of seconds.  Positions and times are running sums over a device's
ticks in ``seq`` order; they are computed with the bucketed running sums of
``fleetlake.operators.sequence``, so a device with very many ticks is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.sequence import number_bucket, running_sums, spread_join
from fleetlake.operators.tracking import arrived
from fleetlake.sources.staging import stage

# Route steps used when a route gives none.
DEFAULT_STEPS = 100
# Ticks per bucket when splitting one device's ticks for running sums, and
# buckets per upper-level group: a device's tick count has no bound, so the
# bucket summary is itself split.
SEQ_BUCKET = 1024
SEQ_FANOUT = 1024


def route_step(routes: DataFrame) -> DataFrame:
    """Per-tick step of each route in latitude and longitude."""
    return _with_steps(routes).select("device_id", "steps_used", "step_lat", "step_lon")


def _with_steps(routes: DataFrame) -> DataFrame:
    steps = F.coalesce(F.col("steps"), F.lit(DEFAULT_STEPS))
    ok = steps > 0
    return routes.select(
        "device_id", "departed_at", "origin_lat", "origin_lon", "dest_lat", "dest_lon", steps.cast("int").alias("steps_used"),
        F.when(ok, (F.col("dest_lat") - F.col("origin_lat")) / steps).alias("step_lat"),
        F.when(ok, (F.col("dest_lon") - F.col("origin_lon")) / steps).alias("step_lon"))


def planned_ticks(routes: DataFrame, ticks: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Ticks of routed devices with running gap, tick count and deviation sums.

    Adds event_time (departure plus the gaps so far), the route's step and
    origin/destination, and ``latitude``/``longitude`` (NULL when the route
    has no step).  ``extra`` names further tick columns to carry along.  The
    sums come before the join with the routes: a join would leave each device
    in one partition, and the windows would accept that layout.
    """
    t = ticks.select("tick_id", "device_id", "seq", "gap_s", "jitter_lat", "jitter_lon", *extra)
    t = running_sums(t, ["device_id"], "seq", number_bucket("seq", SEQ_BUCKET), {
        "_gap_total": F.col("gap_s").cast("long"),
        "_n": F.lit(1).cast("long"),
        "_jlat": F.col("jitter_lat"),
        "_jlon": F.col("jitter_lon"),
    }, summary_fanout=SEQ_FANOUT)
    t = spread_join(t, _with_steps(routes), "device_id", number_bucket("seq", SEQ_BUCKET))
    t = t.withColumn("event_time", F.timestamp_add("SECOND", F.col("_gap_total"),
                                                   F.col("departed_at")))
    t = t.withColumn("latitude", F.col("origin_lat") + F.col("_n") * F.col("step_lat")
                     + F.col("_jlat"))
    t = t.withColumn("longitude", F.col("origin_lon") + F.col("_n") * F.col("step_lon")
                     + F.col("_jlon"))
    return t.drop("_gap_total", "_n", "_jlat", "_jlon")


def event_clock(routes: DataFrame, ticks: DataFrame) -> DataFrame:
    return planned_ticks(routes, ticks).select("tick_id", "device_id", "seq", "event_time")


def reconstruct_track(routes: DataFrame, ticks: DataFrame) -> DataFrame:
    return (planned_ticks(routes, ticks).where(F.col("step_lat").isNotNull())
            .select("tick_id", "device_id", "seq", "latitude", "longitude"))


def with_arrival(t: DataFrame) -> DataFrame:
    return t.withColumn("arrived", arrived(F.col("latitude"), F.col("longitude"),
                                           F.col("origin_lat"), F.col("origin_lon"),
                                           F.col("dest_lat"), F.col("dest_lon")))


def flag_arrival(routes: DataFrame, ticks: DataFrame) -> DataFrame:
    t = with_arrival(planned_ticks(routes, ticks).where(F.col("step_lat").isNotNull()))
    return t.select("tick_id", "device_id", "seq", "latitude", "longitude", "arrived")


def cut_at_arrival(t: DataFrame) -> DataFrame:
    """Keep each device's ticks strictly before its first arrived seq."""
    first = (t.where(F.col("arrived")).groupBy("device_id")
             .agg(F.min("seq").alias("_arrival_seq")))
    t = spread_join(t, first, "device_id", number_bucket("seq", SEQ_BUCKET), "left")
    return t.where(F.col("_arrival_seq").isNull() | (F.col("seq") < F.col("_arrival_seq"))) \
        .drop("_arrival_seq")


def trip_until_arrival(routes: DataFrame, ticks: DataFrame,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Ticks before each device's first arrival.

    The flagged ticks feed both the first-arrival aggregate and the cut, so
    they are staged once instead of running the bucketed sums twice.
    """
    t = with_arrival(planned_ticks(routes, ticks, extra).where(F.col("step_lat").isNotNull()))
    return cut_at_arrival(stage(t, "flagged-ticks"))


def trip_rows(routes: DataFrame, ticks: DataFrame) -> DataFrame:
    return trip_until_arrival(routes, ticks).select(
        "tick_id", "device_id", "seq", "event_time", "latitude", "longitude")


def round_one_decimal(c: Column) -> Column:
    """Round to one decimal place, halves away from zero."""
    return F.round(c, 1)


def round_readings(ticks: DataFrame) -> DataFrame:
    return ticks.select("tick_id",
                        round_one_decimal(F.col("temperature_celsius")).alias("temperature_celsius"),
                        round_one_decimal(F.col("precipitation_mm")).alias("precipitation_mm"),
                        round_one_decimal(F.col("wind_speed_kmh")).alias("wind_speed_kmh"))
