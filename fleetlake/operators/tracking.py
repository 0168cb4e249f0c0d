"""Per-device analytics over vehicle pings.

Every order-dependent step (gaps between consecutive pings, distance along
the track, sessions) goes through the bucketed operators of
``fleetlake.operators.sequence``, so a device that sends a large share of
all readings is spread over many tasks.  Plain per-device aggregates
(counts, extremes, latest value) use hash aggregation with map-side
combining, which is balanced under skew by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell, haversine_km
from fleetlake.functions.times import hour_start, seconds_between, utc_date
from fleetlake.operators.sequence import previous_values, running_sums, time_bucket

# Width of the time buckets that split one device's readings, in seconds: a
# device holding a third of all rows still gives bounded tasks, and the bucket
# summary stays at most 2,016 rows per device and week.
DEFAULT_BUCKET_SECONDS = 300
# Copies of each route that a device's pings are spread over when they meet.
ROUTE_SALTS = 16


def tick_gap_check(pings: DataFrame, max_gap_s: float = 120.0,
                   bucket_s: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Spacing between consecutive pings per device and the count of long gaps."""
    p = previous_values(pings.select("device_id", "timestamp"), ["device_id"], "timestamp",
                        time_bucket("timestamp", bucket_s), ["timestamp"])
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    p = p.withColumn("gap", gap)
    return p.groupBy("device_id").agg(
        F.count("gap").alias("intervals"),
        F.min("gap").alias("min_gap_s"),
        F.max("gap").alias("max_gap_s"),
        F.avg("gap").alias("mean_gap_s"),
        F.count(F.when(F.col("gap") > F.lit(float(max_gap_s)), True)).alias("long_gaps"),
    )


def device_trip_summary(pings: DataFrame, bucket_s: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Time span, pings, haversine distance along reported positions and speed."""
    stats = pings.groupBy("device_id").agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("pings"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").cast("double").alias("max_speed"),
    )
    located = pings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("device_id", "timestamp", "latitude", "longitude")
    steps = previous_values(located, ["device_id"], "timestamp",
                            time_bucket("timestamp", bucket_s), ["latitude", "longitude"])
    steps = steps.withColumn("leg", haversine_km(F.col("prev_latitude"), F.col("prev_longitude"),
                                                 F.col("latitude"), F.col("longitude")))
    dist = steps.groupBy("device_id").agg(F.sum("leg").alias("distance_km"))
    out = stats.join(dist, "device_id", "left")
    return out.select("device_id", "first_time", "last_time", "pings",
                      F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
                      "avg_speed", "max_speed")


def latest_device_position(pings: DataFrame) -> DataFrame:
    """Each device's ping with the latest event time (pings are unique per time)."""
    return pings.groupBy("device_id").agg(
        F.max("timestamp").alias("timestamp"),
        F.max_by("latitude", "timestamp").alias("latitude"),
        F.max_by("longitude", "timestamp").alias("longitude"),
        F.max_by("speed", "timestamp").alias("speed"),
    )


def session_pings(pings: DataFrame, gap_s: float = 600.0,
                  bucket_s: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pings with ``session_no``: a ping more than ``gap_s`` after the previous one starts a new session."""
    b = time_bucket("timestamp", bucket_s)
    p = previous_values(pings, ["device_id"], "timestamp", b, ["timestamp"])
    starts = (F.col("prev_timestamp").isNull()
              | (seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
                 > F.lit(float(gap_s)))).cast("long")
    return running_sums(p, ["device_id"], "timestamp", b, {"session_no": starts}).drop("prev_timestamp")


def device_sessions(pings: DataFrame, gap_s: float = 600.0,
                    bucket_s: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Start, end and pings of every driving session."""
    p = session_pings(pings.select("device_id", "timestamp"), gap_s, bucket_s)
    return p.groupBy("device_id", "session_no").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("pings"),
    ).drop("session_no")


def vehicle_density_grid(pings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Pings and distinct devices per grid cell and hour."""
    located = pings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = located.select(grid_cell(F.col("latitude"), cells_per_degree).alias("cell_lat"),
                           grid_cell(F.col("longitude"), cells_per_degree).alias("cell_lon"),
                           hour_start(F.col("timestamp")).alias("hour_start"), "device_id")
    return cells.groupBy("cell_lat", "cell_lon", "hour_start").agg(
        F.count(F.lit(1)).alias("pings"), F.countDistinct("device_id").alias("devices"))


def arrived(lat: F.Column, lon: F.Column, origin_lat: F.Column, origin_lon: F.Column,
            dest_lat: F.Column, dest_lon: F.Column) -> F.Column:
    """At or beyond the destination in both axes, in the direction of travel."""
    lat_ok = F.when(dest_lat >= origin_lat, lat >= dest_lat).otherwise(lat <= dest_lat)
    lon_ok = F.when(dest_lon >= origin_lon, lon >= dest_lon).otherwise(lon <= dest_lon)
    return F.coalesce(lat_ok & lon_ok, F.lit(False))


def arrival_summary(routes: DataFrame, pings: DataFrame, salts: int = ROUTE_SALTS,
                    bucket_s: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per planned route: pings, first arrival time and pings before arrival.

    Every route is repeated once per salt, and a device's pings are spread
    over the salts by time bucket.  Each bucket gives one summary row; only
    those rows meet per device.
    """
    salt = F.pmod(F.col("_bucket"), F.lit(salts))
    r = routes.select("device_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("_salt"))
    p = (pings.select("device_id", "timestamp", "latitude", "longitude",
                      time_bucket("timestamp", bucket_s).alias("_bucket"))
         .withColumn("_salt", salt).join(r, ["device_id", "_salt"]))
    there = arrived(*[F.col(c) for c in ("latitude", "longitude", "origin_lat", "origin_lon",
                                         "dest_lat", "dest_lon")])
    in_bucket = Window.partitionBy("device_id", "_salt", "_bucket")
    p = p.select("device_id", "_salt", "_bucket", "timestamp",
                 F.min(F.when(there, F.col("timestamp"))).over(in_bucket).alias("_first"))
    buckets = p.groupBy("device_id", "_salt", "_bucket").agg(
        F.count(F.lit(1)).alias("_pings"), F.min("_first").alias("_first"),
        F.count(F.when(F.col("timestamp") < F.col("_first"), True)).alias("_before"))
    first = F.min("_first").over(Window.partitionBy("device_id"))
    buckets = buckets.withColumn("first_arrival_time", first)
    before = (F.when(F.col("first_arrival_time").isNull() | (F.col("_first").isNull()
                     & (F.col("_bucket") < time_bucket("first_arrival_time", bucket_s))), F.col("_pings"))
              .when(F.col("_first") == F.col("first_arrival_time"), F.col("_before")))
    found = buckets.groupBy("device_id").agg(
        F.sum("_pings").alias("pings"), F.min("first_arrival_time").alias("first_arrival_time"),
        F.sum(before).alias("pings_before_arrival"))
    return routes.select("device_id", "departed_at").join(found, "device_id", "left").select(
        "device_id", "departed_at", F.coalesce("pings", F.lit(0).cast("long")).alias("pings"),
        F.col("first_arrival_time").isNotNull().alias("arrived"), "first_arrival_time",
        F.coalesce("pings_before_arrival", F.lit(0).cast("long")).alias("pings_before_arrival"))


def device_daily_summary(pings: DataFrame, weather: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per device and UTC day over pings, weather rows and incidents.

    The three inputs are tagged and unioned, then aggregated once, instead of
    two full outer joins.
    """
    p = pings.select("device_id", utc_date(F.col("timestamp")).alias("day"),
                     F.lit(1).alias("_ping"), F.col("speed").cast("double").alias("_speed"),
                     F.lit(None).cast("int").alias("_weather"),
                     F.lit(None).cast("double").alias("_temp"),
                     F.lit(None).cast("string").alias("_incident"))
    w = weather.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "device_id", utc_date(F.col("timestamp")).alias("day"),
        F.lit(None).cast("int").alias("_ping"), F.lit(None).cast("double").alias("_speed"),
        F.lit(1).alias("_weather"), F.col("temperature_celsius").cast("double").alias("_temp"),
        F.lit(None).cast("string").alias("_incident"))
    i = incidents.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "device_id", utc_date(F.col("timestamp")).alias("day"),
        F.lit(None).cast("int").alias("_ping"), F.lit(None).cast("double").alias("_speed"),
        F.lit(None).cast("int").alias("_weather"), F.lit(None).cast("double").alias("_temp"),
        F.col("id").alias("_incident"))
    return p.unionByName(w).unionByName(i).groupBy("device_id", "day").agg(
        F.count("_ping").alias("pings"),
        F.avg("_speed").alias("avg_speed"),
        F.count("_weather").alias("weather_rows"),
        F.avg("_temp").alias("avg_temperature"),
        F.countDistinct("_incident").alias("incidents"))
