"""Camera images that show an incident: near in place and closest in time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from fleetlake.functions.snapshots import named_image


def nulls_last(*names: str) -> list[Column]:
    """Fields that order a struct by the named columns, NULLs last."""
    return [c for n in names for c in (F.col(n).isNull().alias(f"no_{n}"), F.col(n).alias(n))]


def usable_images(snapshots: DataFrame) -> DataFrame:
    """Ids whose latest upload chose an image with content."""
    size = F.octet_length(F.coalesce("primary_image", "secondary_image"))
    last = F.max(F.struct("fetched_at", F.coalesce(size > 0, F.lit(False)).alias("usable")))
    return (snapshots.groupBy(F.col("id").alias("image_id")).agg(last.alias("_last"))
            .where("_last.usable").select("image_id"))


def incident_camera_evidence(incidents: DataFrame, traffic: DataFrame, snapshots: DataFrame,
                             within_s: int = 300, within_km: float = 2.0) -> DataFrame:
    """Per distinct incident id, the usable image closest in time, then in place.

    Both sides meet in slots of time and latitude as large as the limits, each
    incident in its own and the neighbouring slots, so no slot grows with the
    length of the log.  Incidents without time, position or image get NULLs.
    """
    one = F.min(F.struct(*nulls_last("timestamp", "latitude", "longitude"))).alias("_i")
    incidents = incidents.where("id IS NOT NULL").groupBy(F.col("id").alias("incident_id")).agg(one).select(
        "incident_id", "_i.timestamp", "_i.latitude", "_i.longitude")
    band = math.degrees(within_km / EARTH_RADIUS_KM) * 1.001

    def slots(df: DataFrame, reach: int) -> DataFrame:
        time = F.floor(F.unix_micros("timestamp") / (within_s * 1_000_000))
        lat = F.floor(F.col("latitude") / band)
        return (df.withColumn("_time", F.explode(F.sequence(time - reach, time + reach)))
                .withColumn("_band", F.explode(F.sequence(lat - reach, lat + reach))))

    located = "timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    images = (traffic.where(located).select(named_image(F.col("snapshot")).alias("image_id"), "timestamp",
                                            "latitude", "longitude")
              .join(usable_images(snapshots), "image_id"))
    i, c = slots(incidents.where(located), 1).alias("i"), slots(images, 0).alias("c")
    apart = F.abs(F.unix_micros("i.timestamp") - F.unix_micros("c.timestamp"))
    km = haversine_km(*[F.col(f"{side}.{axis}") for side in "ic" for axis in ("latitude", "longitude")])
    best = (i.join(c, ["_time", "_band"]).select("incident_id", "image_id", apart.alias("apart"), km.alias("km"))
            .where((F.col("apart") <= within_s * 1_000_000) & (F.col("km") <= within_km))
            .groupBy("incident_id").agg(F.min(F.struct("apart", "km", "image_id")).alias("_b")))
    return incidents.select("incident_id").join(best, "incident_id", "left").select(
        "incident_id", "_b.image_id", (F.col("_b.apart") / 1e6).alias("seconds_apart"),
        F.col("_b.km").alias("distance_km"))
