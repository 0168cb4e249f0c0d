"""Reports of the same incident by several vehicles, merged into one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, ground_cell, ground_cells_near, haversine_km
from fleetlake.operators.components import connected_components
from fleetlake.operators.evidence import nulls_last
from fleetlake.sources.staging import stage

LOCATED = "type IS NOT NULL AND timestamp IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"


def small_cell(lat: Column, lon: Column, km: float) -> Column:
    """A cell of the ground in which no two positions are more than ``km`` apart."""
    side = math.degrees(0.7 * km / EARTH_RADIUS_KM)  # below the square root of a half
    band = F.floor(lat / side)
    widest = F.cos(F.radians(F.least(F.abs(band), F.abs(band + 1)) * side))
    cells = F.ceil(360 / side * widest)
    return F.struct(band.alias("band"), F.pmod(F.floor(lon / 360 * cells), cells).alias("cell"))


def linked_places(reports: DataFrame, within_s: int, within_km: float) -> DataFrame:
    """``a, b``: places with reports of one type that are near each other in time and position."""
    size, slot, near = 4 * within_km, 4 * within_s * 1_000_000, within_s * 1_000_000
    lat, lon, at = F.col("latitude"), F.col("longitude"), F.unix_micros("timestamp")
    points = reports.select("place", "type", "timestamp", "latitude", "longitude").distinct()
    point = F.struct("place", "timestamp", "latitude", "longitude")
    here = points.select("type", ground_cell(lat, lon, size, within_km).alias("cell"), F.floor(at / slot).alias("slot"), point.alias("b"))
    looks = (points.withColumn("cell", F.explode(ground_cells_near(lat, lon, size, within_km)))
             .withColumn("slot", F.explode(F.sequence(F.floor((at - near) / slot), F.floor((at + near) / slot))))
             .select("type", "cell", "slot", point.alias("a")))
    apart = F.abs(F.unix_micros("a.timestamp") - F.unix_micros("b.timestamp"))
    km = haversine_km(*[F.col(f"{p}.{axis}") for p in "ab" for axis in ("latitude", "longitude")])
    return (looks.join(here, ["type", "cell", "slot"])
            .where((F.col("a.place") < F.col("b.place")) & (apart <= near) & (km <= within_km))
            .select(F.col("a.place").alias("a"), F.col("b.place").alias("b")).distinct())


def reported_incidents(incidents: DataFrame, within_s: int = 600, within_km: float = 1.0) -> DataFrame:
    """Every distinct report with the incident it belongs to.

    Reports of one type at most ``within_s`` and ``within_km`` apart tell of the
    same incident, and so do reports joined by a chain of such links.  An
    incident has the id of its earliest report.  A report without type, time
    or a position on earth is an incident of its own.

    All reports of one type in a small cell of place and time are linked, so
    they count as one place; only different places are compared.
    """
    chosen = F.min(F.struct(*nulls_last("timestamp", "latitude", "longitude", "type", "device_id"))).alias("_r")
    reports = stage(incidents.where("id IS NOT NULL").groupBy("id").agg(chosen).select(
        "id", *[f"_r.{c}" for c in ("timestamp", "latitude", "longitude", "type", "device_id")]), "incident-reports")
    located = F.coalesce(F.expr(LOCATED), F.lit(False))
    place = F.struct("type", F.floor(F.unix_micros("timestamp") / (within_s * 1_000_000)).alias("slot"),
                     small_cell(F.col("latitude"), F.col("longitude"), within_km).alias("ground"))
    placed = reports.where(located).withColumn("place", place)
    roots = connected_components(linked_places(placed, within_s, within_km))
    placed = placed.join(roots.withColumnRenamed("node", "place"), "place", "left").withColumn("place", F.coalesce("root", "place"))
    first = placed.groupBy("place").agg(F.min(F.struct("timestamp", "id")).alias("_f")).select("place", F.col("_f.id").alias("incident_id"))
    columns = ["id", "incident_id", "type", "timestamp", "device_id"]
    return placed.join(first, "place").select(*columns).unionByName(
        reports.where(~located).withColumn("incident_id", F.col("id")).select(*columns))


def merge_incident_reports(reports: DataFrame) -> DataFrame:
    """One row per incident from reports that name theirs: when, by how many reports and devices."""
    return reports.groupBy("incident_id").agg(
        F.min("type").alias("type"), F.min("timestamp").alias("first_reported"), F.max("timestamp").alias("last_reported"),
        F.count("*").alias("reports"), F.countDistinct("device_id").alias("devices"))
