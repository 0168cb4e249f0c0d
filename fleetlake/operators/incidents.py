"""Incident, weather and camera analytics over the parsed feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import strip_space
from fleetlake.functions.times import hour_start

# Severity labels the producers send, in their canonical spelling.
SEVERITY_LABELS = ("Low", "Medium", "High")


def normalize_severity(severity: Column) -> Column:
    """Trim white space; low/medium/high in any case become Low/Medium/High."""
    t = strip_space(severity)
    out = t
    for label in SEVERITY_LABELS:
        out = F.when(F.lower(t) == F.lit(label.lower()), F.lit(label)).otherwise(out)
    return out


def incident_counts_rollup(incidents: DataFrame) -> DataFrame:
    """Incidents by (type, severity, status) with subtotals: a ROLLUP with levels."""
    x = incidents.select("type", normalize_severity(F.col("severity")).alias("severity"),
                         "status")
    r = x.rollup("type", "severity", "status").agg(
        F.count(F.lit(1)).alias("incidents"), F.grouping_id().alias("_gid"))
    # grouping_id bits: status=1, severity=2, type=4; rollup only drops from the right.
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return r.select(level.cast("int").alias("level"), "type", "severity", "status", "incidents")


def incidents_by_weather_condition(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Distinct incidents per weather condition seen by the same device at the same moment."""
    w = (weather.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
         .select("device_id", "timestamp", "condition").distinct())
    i = incidents.where(F.col("id").isNotNull()).select("id", "device_id", "timestamp", "type")
    j = i.join(w, ["device_id", "timestamp"], "left")
    return j.groupBy("condition", "type").agg(F.countDistinct("id").alias("incidents"))


def top_devices_by_incidents(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The k devices with the most distinct incident ids, ranked from 1."""
    counts = (incidents.where(F.col("device_id").isNotNull() & F.col("id").isNotNull())
              .groupBy("device_id").agg(F.countDistinct("id").alias("incidents")))
    top = counts.orderBy(F.col("incidents").desc(), F.col("device_id").asc()).limit(k)
    # The window spans at most k rows, so one partition is fine.
    w = Window.orderBy(F.col("incidents").desc(), F.col("device_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "device_id", "incidents")


def camera_record_counts(traffic: DataFrame) -> DataFrame:
    """Records, distinct records, devices and first/last sighting per camera."""
    return traffic.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("id").alias("distinct_records"),
        F.countDistinct("device_id").alias("devices"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def weather_hourly_by_condition(weather: DataFrame) -> DataFrame:
    """Hourly event-time windows of weather readings per sky condition."""
    w = weather.where(F.col("timestamp").isNotNull())
    return w.groupBy(hour_start(F.col("timestamp")).alias("window_start"), "condition").agg(
        *weather_window_aggregates()).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "condition", "readings", "avg_temperature", "avg_humidity", "total_precipitation",
        "max_air_quality")


def weather_window_aggregates() -> list[Column]:
    return [F.count(F.lit(1)).alias("readings"),
            F.avg("temperature_celsius").alias("avg_temperature"),
            F.avg("humidity_percent").alias("avg_humidity"),
            F.sum("precipitation_mm").cast("double").alias("total_precipitation"),
            F.max("air_quality_index").cast("double").alias("max_air_quality")]


def air_quality_sliding_windows(weather: DataFrame, length: str = "10 minutes",
                                slide: str = "5 minutes") -> DataFrame:
    """Per-device air quality over sliding event-time windows."""
    w = weather.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    g = w.groupBy("device_id", F.window("timestamp", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("air_quality_index").alias("avg_air_quality"))
    return g.select("device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "avg_air_quality")
