"""Camera snapshot jobs: naming, image choice, orphan checks and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import evidence
from fleetlake.operators import snapshots as snaps
from fleetlake.plans.common import analytic, parsed
from fleetlake.session import new_run_dir, use_utc
from fleetlake.sources import tables
from fleetlake.sources.objects import read_objects, store_objects

# Bucket and region the camera images are published under by default.
DEFAULT_BUCKET = "fleet-cam-snaps"
DEFAULT_REGION = "ap-east-9"


def snapshot_url(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET,
                 region: str = DEFAULT_REGION) -> DataFrame:
    """Object key and public URL of every stored camera image."""
    use_utc(spark)
    return snaps.snapshot_urls(tables.snapshots(spark, root), bucket, region)


def snapshot_fallback(spark: SparkSession, root: str,
                      placeholder: bytes | None = None) -> DataFrame:
    """Each upload's chosen image and which source it came from."""
    use_utc(spark)
    return snaps.snapshot_fallback(tables.snapshots(spark, root), placeholder)


def snapshot_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Camera records naming no stored image, and stored images no record names."""
    return snaps.snapshot_orphans(parsed(spark, root, "traffic", "declared", columns=("snapshot",)),
                                  tables.snapshots(spark, root))


def store_camera_snapshots(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET,
                           region: str = DEFAULT_REGION, placeholder: bytes | None = None,
                           target: str | None = None) -> DataFrame:
    """Store each image id's chosen image as a JPEG object and return the stored rows."""
    use_utc(spark)
    uploads = tables.snapshots(spark, root)
    objects = snaps.snapshot_objects(uploads, bucket, region, placeholder)
    target = target or new_run_dir(spark, "snapshots")
    store_objects(objects, target)
    return read_objects(spark, target)


def incident_camera_evidence(spark: SparkSession, root: str, within_s: int = 300,
                             within_km: float = 2.0) -> DataFrame:
    """For each incident, the usable camera image taken nearby and closest in time."""
    place = ("timestamp", "latitude", "longitude")
    return evidence.incident_camera_evidence(
        analytic(spark, root, "emergency", ("id", *place)),
        analytic(spark, root, "traffic", ("snapshot", *place)), tables.snapshots(spark, root),
        within_s, within_km)
