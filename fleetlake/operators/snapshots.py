"""Camera snapshots: object naming, image choice, orphan checks and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.snapshots import (chosen_image, chosen_source, named_image,
                                           snapshot_key, snapshot_url)
from fleetlake.sources.staging import stage

CONTENT_TYPE = "image/jpeg"


def snapshot_urls(snapshots: DataFrame, bucket: str, region: str) -> DataFrame:
    """One row per distinct image id with its object key and URL."""
    ids = snapshots.select("id").distinct()
    return ids.select("id", snapshot_key(F.col("id")).alias("object_key"),
                      snapshot_url(F.col("id"), bucket, region).alias("url"))


def snapshot_fallback(snapshots: DataFrame, placeholder: bytes | None = None) -> DataFrame:
    """Each upload's image: primary, else secondary, else the placeholder."""
    p, s = F.col("primary_image"), F.col("secondary_image")
    return snapshots.select("id", "fetched_at", chosen_image(p, s, placeholder).alias("image"),
                            chosen_source(p, s).alias("source"))


def latest_uploads(snapshots: DataFrame) -> DataFrame:
    """The latest upload of each image id (by fetched_at)."""
    latest = snapshots.groupBy("id").agg(
        F.max_by(F.struct("primary_image", "secondary_image"), "fetched_at").alias("_u"))
    return latest.select("id", F.col("_u.primary_image").alias("primary_image"),
                         F.col("_u.secondary_image").alias("secondary_image"))


def snapshot_objects(snapshots: DataFrame, bucket: str, region: str,
                     placeholder: bytes | None = None) -> DataFrame:
    """The objects to store: one per image id, from its latest upload."""
    u = latest_uploads(snapshots)
    key = snapshot_key(F.col("id"))
    return u.select(key.alias("object_key"),
                    chosen_image(F.col("primary_image"), F.col("secondary_image"),
                                 placeholder).alias("content"),
                    F.lit(CONTENT_TYPE).alias("content_type"),
                    snapshot_url(F.col("id"), bucket, region).alias("url"))


def snapshot_orphans(traffic: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Records naming no stored image, and stored images named by no record."""
    named = traffic.select(named_image(F.col("snapshot")).alias("image_id"))
    counts = stage(named.groupBy("image_id").agg(F.count(F.lit(1)).alias("traffic_records")),
                   "named-images")
    stored = stage(snapshots.select(F.col("id").alias("image_id")).distinct(), "stored-images")
    found = counts.where(F.col("image_id").isNotNull())
    missing = found.join(stored, "image_id", "left_anti").select(
        F.lit("missing_image").alias("kind"), "image_id", "traffic_records")
    unreferenced = stored.join(found, "image_id", "left_anti").select(
        F.lit("unreferenced_image").alias("kind"), "image_id",
        F.lit(0).cast("long").alias("traffic_records"))
    nothing = counts.where(F.col("image_id").isNull()).select(
        F.lit("no_image_named").alias("kind"), F.lit(None).cast("string").alias("image_id"),
        "traffic_records")
    return missing.unionByName(unreferenced).unionByName(nothing)
