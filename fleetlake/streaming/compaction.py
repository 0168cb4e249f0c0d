"""Compacting landed tables of many small Parquet files.

Each run merges a table's small files into files near the target size, earlier
runs' files included, and leaves large ones alone.  Landing goes on meanwhile;
readers see the files before or after the change (``sources.file_table``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import FEEDS, Feed
from fleetlake.sources.file_table import FileTable
from fleetlake.streaming.lake import LakeLayout, read_landed

TARGET_BYTES = 128 * 1024 * 1024

REPORT = "table_name string, row_count long, files_before long, bytes_before long, files_after long, bytes_after long"


def files_to_merge(sizes: dict[str, int], target_bytes: int) -> tuple[list[str], int]:
    """The files worth merging and the number of files they make; none if that would save no file.

    Files over half the target stay as they are, unless the whole table fits
    into one file.
    """
    whole = sum(sizes.values()) <= target_bytes
    small = sorted(f for f, size in sizes.items() if whole or 2 * size <= target_bytes)
    count = max(1, math.ceil(sum(sizes[f] for f in small) / target_bytes))
    return (small, count) if count < len(small) else ([], 0)


def compact(table: FileTable, target_bytes: int = TARGET_BYTES) -> None:
    """Merge small files until nothing is left to merge, so that a second run changes nothing."""
    while True:
        old, count = files_to_merge(table.files(), target_bytes)
        if not old:
            return
        table.replace(old, table.read(old).coalesce(count))


def compact_feed(spark: SparkSession, layout: LakeLayout, feed: Feed, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact one feed's landed table; the table as it is read afterwards."""
    compact(layout.table(spark, feed), target_bytes)
    return read_landed(spark, layout, feed)


def compaction_report(spark: SparkSession, layout: LakeLayout, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the five landed tables; rows, and files and bytes before and after, for each."""
    rows = []
    for feed in FEEDS:
        table = layout.table(spark, feed)
        before = table.files()
        compact(table, target_bytes)
        after = table.files()
        rows.append((feed.table, table.read(after).count(), len(before), sum(before.values()), len(after), sum(after.values())))
    return spark.createDataFrame(rows, REPORT)
