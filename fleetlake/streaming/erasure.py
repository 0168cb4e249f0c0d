"""Erasing everything that one device has sent, from the lake and the image store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, TRAFFIC
from fleetlake.functions.snapshots import named_image, snapshot_key
from fleetlake.functions.text import strip_space
from fleetlake.sources.objects import object_table
from fleetlake.sources.staging import stage
from fleetlake.streaming.lake import LakeLayout

REPORT = "table_name string, rows_before long, rows_erased long, rows_after long"


def same_device(device: str) -> Column:
    """Whether a row's device id is the given one, but for case and surrounding white space."""
    return F.upper(strip_space(F.col("device_id"))) == F.upper(strip_space(F.lit(device)))


def erase_device(spark: SparkSession, layout: LakeLayout, images: str, device: str) -> DataFrame:
    """Delete a device's rows and the images that only its rows name; what was removed, per table.

    No data file of the lake holds the rows afterwards, replaced ones included.
    Images go first, since the rows tell which ones to delete: after a stop, run
    it again.  Landing may go on; rows of the device that land later stay until
    the next run.
    """
    gone = same_device(device)
    traffic = layout.table(spark, TRAFFIC).read()
    named = (traffic.groupBy(snapshot_key(named_image(F.col("snapshot"))).alias("object_key"))
             .agg(F.every(F.coalesce(gone, F.lit(False))).alias("only")).where("only").select("object_key"))
    named = stage(named.where("object_key IS NOT NULL"), "erased-images")
    store = object_table(spark, images)
    report = []

    before = store.read().count()
    store.erase(named)
    after = store.read().count()
    report.append(("camera_images", before, before - after, after))
    for feed in FEEDS:
        table = layout.table(spark, feed)
        files = table.files()
        before, found = table.read(files).agg(F.count("*"), F.count_if(gone)).first()
        table.erase(gone)
        report.append((feed.table, before, found, table.read(files).count()))
    return spark.createDataFrame(report, REPORT)
