import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, FEEDS, TRAFFIC, VEHICLE, WEATHER
from fleetlake.operators.ingest import ingest
from fleetlake.plans import streams
from fleetlake.session import new_run_dir
from fleetlake.sources import tables
from fleetlake.sources.objects import read_objects
from fleetlake.streaming.compaction import compaction_report, files_to_merge
from fleetlake.streaming.erasure import same_device
from fleetlake.streaming.lake import LakeLayout, land_feeds, read_landed
from fleetlake.streaming.search import files_of_device


def same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def message(spark, log, topic, offset, **record):
    at = dt.datetime(2026, 3, 9, 1, 0, tzinfo=dt.timezone.utc)
    row = (topic, 0, offset, at, b"k", json.dumps(record).encode())
    spark.createDataFrame([row], "topic string, partition int, offset long, timestamp timestamp, key binary, value binary") \
        .write.mode("append").parquet(log)


def landed(spark, folder, label, parts=3):
    """A log in several files and the lake it was landed to, one file per micro-batch."""
    run = new_run_dir(spark, label)
    log, layout = f"{run}/feed_messages.parquet", LakeLayout(f"{run}/lake")
    for k in range(parts):
        tables.feed_messages(spark, folder).where(F.col("offset") % parts == k).coalesce(1).write.mode("append").parquet(log)
    land_feeds(spark, log, layout, max_files_per_trigger=1)
    return run, log, layout


def test_only_small_files_are_merged():
    assert files_to_merge({"a": 10, "b": 90}, 100) == (["a", "b"], 1)
    assert files_to_merge({"a": 100}, 100) == ([], 0)
    assert files_to_merge({"a": 10, "b": 90, "c": 20}, 100) == (["a", "c"], 1)
    assert files_to_merge({str(i): 50 for i in range(5)}, 100) == (["0", "1", "2", "3", "4"], 3)
    assert files_to_merge({"a": 60, "b": 60}, 100) == ([], 0)
    assert files_to_merge({}, 100) == ([], 0)


def test_report_of_files_is_steady_and_landing_goes_on(spark, small):
    run, log, layout = landed(spark, small, "report")
    messages = tables.feed_messages(spark, small)
    first = {r.table_name: r for r in compaction_report(spark, layout).collect()}
    for feed in FEEDS:
        r = first[feed.table]
        assert r.row_count == messages.where(F.col("topic") == feed.topic).count()
        assert r.files_before >= 3 and r.files_after == 1 and r.bytes_after > 0
    again = compaction_report(spark, layout).collect()
    assert all((r.files_before, r.bytes_before) == (r.files_after, r.bytes_after)
               == (first[r.table_name].files_after, first[r.table_name].bytes_after) for r in again)
    # New small files are merged with what earlier runs made.
    message(spark, log, VEHICLE.topic, 10**6, id="later", device_id="D")
    land_feeds(spark, log, layout)
    assert len(layout.table(spark, VEHICLE).files()) == 2
    compaction_report(spark, layout)
    assert len(layout.table(spark, VEHICLE).files()) == 1
    assert read_landed(spark, layout, VEHICLE).where("id = 'later'").count() == 1
    assert {r.files_before for r in compaction_report(spark, LakeLayout(f"{run}/nothing")).collect()} == {0}


def files_holding(spark, folder, condition):
    """Parquet files anywhere under a folder with such rows, whatever lists them."""
    found = []
    for base, _, names in os.walk(folder.removeprefix("file:")):
        for name in names:
            if name.endswith(".parquet"):
                rows = spark.read.parquet(f"{base}/{name}")
                if "device_id" in rows.columns and not rows.where(condition).isEmpty():
                    found.append(name)
    return found


def test_an_erased_device_is_in_no_file(spark, small):
    run, log, layout = landed(spark, small, "erase", parts=2)
    streams.lake_file_report(spark, layout.root)  # replaced files hold the rows too
    images = f"{run}/images"
    device = ingest(tables.feed_messages(spark, small), TRAFFIC).where("snapshot IS NOT NULL").groupBy("device_id") \
        .count().orderBy(F.desc("count"), "device_id").first().device_id
    gone = same_device(f" {device.lower()} ")
    before = {f.name: ingest(tables.feed_messages(spark, small), f) for f in FEEDS}
    assert files_holding(spark, layout.root, gone)
    report = {r.table_name: tuple(r)[1:] for r in streams.erase_device_data(
        spark, run_tables(spark, small, run), device, layout.root, images_of(spark, small, images)).collect()}
    assert not files_holding(spark, layout.root, gone)
    for f in FEEDS:
        kept = before[f.name].where(~F.coalesce(gone, F.lit(False)))
        total = before[f.name].count()
        assert report[f.table] == (total, total - kept.count(), kept.count())
        same_rows(read_landed(spark, layout, f), kept)
    traffic = before["traffic"].withColumn("image", F.regexp_extract("snapshot", r"/(traffic_[^/]*\.jpg)\z", 1)).where("image <> ''")
    named = {r.image for r in traffic.where(gone).collect()} - {r.image for r in traffic.where(~F.coalesce(gone, F.lit(False))).collect()}
    stored = {f"traffic_{r.id}.jpg" for r in tables.snapshots(spark, small).select("id").distinct().collect()}
    assert {r.object_key for r in read_objects(spark, images).collect()} == stored - named and stored & named
    assert report["camera_images"] == (len(stored), len(stored & named), len(stored - named))
    again = streams.erase_device_data(spark, run, device, layout.root, images).collect()
    assert {r.rows_erased for r in again} == {0}
    message(spark, log, VEHICLE.topic, 10**6, id="later", device_id="D")
    land_feeds(spark, log, layout)
    assert read_landed(spark, layout, VEHICLE).count() == report["vehicle_data"][2] + 1


def run_tables(spark, small, run):
    tables.snapshots(spark, small).write.parquet(f"{run}/snapshots.parquet")
    return run


def images_of(spark, small, target):
    from fleetlake.plans.snapshots import store_camera_snapshots
    store_camera_snapshots(spark, small, target=target)
    return target


def test_lost_fields_come_back_once_per_row(spark, odd):
    run, log, layout = landed(spark, odd, "backfill", parts=2)
    held_from = "2026-03-05 00:00:00"
    messages = tables.feed_messages(spark, odd)
    held = F.col("timestamp") >= F.lit(held_from).cast("timestamp")
    streams.backfill_lost_fields(spark, run, held_from, layout.root)
    for feed, lost in ((EMERGENCY, ("status", "description")), (WEATHER, ("wind_speed_kmh",))):
        got = read_landed(spark, layout, feed)
        new = ingest(messages.where(held), feed, "complete")
        old = ingest(messages.where(~held), feed, "complete")
        for c in lost:
            old = old.withColumn(c, F.lit(None).cast(old.schema[c].dataType))
        if feed is EMERGENCY:  # the declared column took whole numbers only
            numbers = ingest(messages.where(~held), feed).groupBy(F.col("severity").cast("string").alias("severity")).count()
            merged = new.groupBy("severity").count().unionAll(numbers).groupBy("severity").agg(F.sum("count").alias("count"))
            same_rows(got.groupBy("severity").count(), merged)
        assert got.count() == messages.where(F.col("topic") == feed.topic).count()
        assert new.exceptAll(got).isEmpty()
        same_rows(got.drop("severity"), new.unionByName(old).drop("severity"))
    # Nothing changes the second time, and later messages land with all fields.
    files = layout.table(spark, EMERGENCY).files()
    streams.backfill_lost_fields(spark, run, held_from, layout.root)
    assert layout.table(spark, EMERGENCY).files() == files
    message(spark, log, EMERGENCY.topic, 10**6, id="later", device_id="D", severity="High", status="Active")
    for _ in range(2):
        land_feeds(spark, log, layout)
    late = read_landed(spark, layout, EMERGENCY).where("id = 'later'").collect()
    assert [(r.severity, r.status) for r in late] == [("High", "Active")]


def test_a_search_reads_only_files_that_may_hold_the_device(spark):
    run = new_run_dir(spark, "search")
    log, layout = f"{run}/log", LakeLayout(f"{run}/lake")
    for k, device in enumerate(["D1", "D2", " d1", "D3", None]):
        message(spark, log, VEHICLE.topic, k, id=str(k), device_id=device)
        land_feeds(spark, log, layout)
    held = files_of_device(spark, layout, VEHICLE, "d1 ")
    assert len(held) == 2 and len(layout.table(spark, VEHICLE).files()) >= 5

    def search():
        return sorted((r.table_name, r.id, r.device_id) for r in streams.find_device_rows(spark, layout.root, "D1").collect())

    assert search() == [("vehicle_data", "0", "D1"), ("vehicle_data", "2", " d1")]
    message(spark, log, TRAFFIC.topic, 9, id="9", device_id="D1")
    land_feeds(spark, log, layout)
    assert search() == [("traffic_data", "9", "D1"), ("vehicle_data", "0", "D1"), ("vehicle_data", "2", " d1")]
    streams.lake_file_report(spark, layout.root)
    assert len(search()) == 3
    assert streams.find_device_rows(spark, f"{run}/nothing", "D1").isEmpty()
