"""Finding one device's rows in the lake without reading all of it.

Device ids fall into numbered slots by a hash.  An index per table lists, slot
by slot, the files that hold ids of that slot; a search reads only those files.
Files that landed since the last search are indexed first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, Feed
from fleetlake.functions.text import strip_space
from fleetlake.streaming.erasure import same_device
from fleetlake.streaming.lake import LakeLayout, path_exists

SLOTS = 1 << 20
INDEX = "slot int, file_name string"


def _slot(device: Column) -> Column:
    return F.pmod(F.xxhash64(F.upper(strip_space(device))), F.lit(SLOTS)).cast("int")


def files_of_device(spark: SparkSession, layout: LakeLayout, feed: Feed, device: str) -> list[str]:
    """The live files that may hold rows of a device; all others hold none."""
    index = f"{layout.root}/index/{feed.table}"
    live = {path.rsplit("/", 1)[1]: path for path in layout.table(spark, feed).files()}
    known = set()
    if path_exists(spark, index):
        # Slot -1 lists every indexed file.
        known = {r.file_name for r in spark.read.schema(INDEX).parquet(index).where("slot = -1").collect()}
    if new := [path for name, path in live.items() if name not in known]:
        rows = layout.table(spark, feed).read(new).select("device_id", F.col("_metadata.file_name").alias("file_name"))
        entries = rows.where("device_id IS NOT NULL").select(_slot(F.col("device_id")).alias("slot"), "file_name").distinct()
        every = spark.createDataFrame([(-1, path.rsplit("/", 1)[1]) for path in new], INDEX)
        # Sorted, so that a search skips most of the index too.
        entries.unionByName(every).repartitionByRange("slot").sortWithinPartitions("slot").write.mode("append").parquet(index)
    if not live:
        return []
    hits = spark.read.schema(INDEX).parquet(index).where(F.col("slot") == spark.range(1).select(_slot(F.lit(device))).first()[0])
    return sorted({live[r.file_name] for r in hits.collect() if r.file_name in live})


def find_device(spark: SparkSession, layout: LakeLayout, device: str, out_root: str) -> DataFrame:
    """Write a device's rows with all their columns to one folder per table; the rows found.

    Ids match but for case and surrounding white space.
    """
    found = []
    for feed in FEEDS:
        rows = layout.table(spark, feed).read(files_of_device(spark, layout, feed, device)).where(same_device(device))
        rows.write.parquet(f"{out_root}/{feed.table}")
        found.append(spark.read.schema(rows.schema).parquet(f"{out_root}/{feed.table}").select(
            F.lit(feed.table).alias("table_name"), "id", "device_id", "timestamp"))
    return reduce(DataFrame.unionAll, found)
