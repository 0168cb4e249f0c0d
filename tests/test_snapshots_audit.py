import datetime as dt
import hashlib
import uuid

from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS
from fleetlake.functions.placeholder import PLACEHOLDER_JPEG, placeholder_jpeg
from fleetlake.operators import audit, snapshots
from fleetlake.plans import audit as audit_plans
from fleetlake.plans import snapshots as snapshot_plans
from tests.conftest import messages_df

SNAPS = "id string, fetched_at timestamp_ntz, primary_image binary, secondary_image binary"


def test_placeholder_is_one_constant():
    assert placeholder_jpeg() is PLACEHOLDER_JPEG
    assert hashlib.sha256(PLACEHOLDER_JPEG).hexdigest() == "6b618f852e7589caad3ad71e358be539fe0396735339f52a3dd294bb431b3861"


def test_placeholder_is_a_one_pixel_baseline_jpeg():
    b = placeholder_jpeg()
    assert b[:2] == b"\xff\xd8" and b[-2:] == b"\xff\xd9"
    sof = b.index(b"\xff\xc0")
    assert b[sof + 5:sof + 9] == b"\x00\x01\x00\x01"


def test_fallback_choice(spark):
    t = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([
        ("a", t, bytearray(b"P"), bytearray(b"S")), ("b", t, None, bytearray(b"S")),
        ("c", t, None, None), ("d", t, bytearray(b""), bytearray(b"S"))], SNAPS)
    got = {r.id: (bytes(r.image), r.source) for r in snapshots.snapshot_fallback(df).collect()}
    assert got == {"a": (b"P", "primary"), "b": (b"S", "secondary"),
                   "c": (placeholder_jpeg(), "placeholder"), "d": (b"", "primary")}


def test_stored_objects_use_latest_upload(spark):
    t = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([
        ("a", t, bytearray(b"old"), None), ("a", t + dt.timedelta(hours=1), None, None),
        ("b/c", t, bytearray(b"x"), None)], SNAPS)
    got = {r.object_key: (bytes(r.content), r.url)
           for r in snapshots.snapshot_objects(df, "bkt", "reg").collect()}
    assert got["traffic_a.jpg"][0] == placeholder_jpeg()
    assert got["traffic_b/c.jpg"][1] == "https://bkt.s3.reg.amazonaws.com/traffic_b/c.jpg"


def test_store_camera_snapshots_rerun_replaces(spark, small):
    target = spark.sparkContext.getCheckpointDir() + "/objects-test"
    a = snapshot_plans.store_camera_snapshots(spark, small, target=target)
    n, keys = a.count(), a.select("object_key").distinct().count()
    b = snapshot_plans.store_camera_snapshots(spark, small, target=target)
    assert b.count() == n == keys
    assert b.where(~F.col("url").endswith(F.col("object_key"))).count() == 0


def test_snapshot_orphans(spark):
    t = dt.datetime(2026, 3, 2)
    traffic = spark.createDataFrame([
        ("https://h/x/traffic_a.jpg",), ("https://h/traffic_a.jpg",), ("https://h/traffic_m.jpg",),
        (None,), ("https://h/other.png",)], "snapshot string")
    snaps = spark.createDataFrame([("a", t, None, None), ("u", t, None, None),
                                   ("u", t, None, None)], SNAPS)
    got = sorted(tuple(r) for r in snapshots.snapshot_orphans(traffic, snaps).collect())
    assert got == [("missing_image", "m", 1), ("no_image_named", None, 2),
                   ("unreferenced_image", "u", 0)]


def test_audit_statuses_and_problems(spark):
    # Messages made up for the test, including broken ones.
    rows = [
        ("gps_topic", '{"id":"a","device_id":"D","timestamp":"2026-03-02T07:15:49",'
                      '"speed":3.5,"direction":"N","vehicle_type":"taxi"}'),
        ("gps_topic", '{"id":"b","device_id":"D","timestamp":"2026/03/02 07:15","speed":"3",'
                      '"Direction":"N","vehicle_type":null,"firmware":"x"}'),
        ("gps_topic", None), ("gps_topic", ""), ("gps_topic", "[1]"), ("gps_topic", '{"id":'),
        ("weather_topic", '{"id":"w","device_id":"D","timestamp":1772409600,"location":[1,null],'
                          '"temperature_celsius":30,"humidity_percent":70.5,"condition":"Sunny",'
                          '"precipitation_mm":1.5,"wind_speed_kmh":2,"air_quality_index":40}'),
    ]
    got = {r.offset: (r.status, list(r.problems))
           for r in audit.audit_feed_contract(messages_df(spark, rows)).collect()}
    assert got[0] == ("valid", [])
    assert got[1] == ("invalid", ["missing:direction", "missing:vehicle_type", "type:speed",
                                  "type:timestamp", "unknown:Direction", "unknown:firmware"])
    assert got[2] == ("no_value", []) and got[3] == ("no_value", [])
    assert got[4] == ("unparseable", []) and got[5] == ("unparseable", [])
    assert got[6] == ("invalid", ["type:humidity_percent", "type:location"])


def test_quarantine_partitions_all_messages(spark, small):
    lake = f"{spark.sparkContext.getCheckpointDir()}/quarantine-{uuid.uuid4().hex}"
    audited = audit_plans.audit_feed_contract(spark, small)
    bad = audited.where("status != 'valid'").count()
    for _ in range(2):  # the second run adds nothing
        q = audit_plans.quarantine_bad_messages(spark, small, lake)
        assert q.count() == bad and q.where("status = 'valid'").count() == 0
        landed = sum(spark.read.schema(f.schema("complete")).parquet(f"{lake}/data/{f.table}").count()
                     for f in FEEDS)
        assert landed + bad == audited.count()


def test_payload_key_drift_flags_lost_fields(spark, small):
    got = {(r.topic, r.json_key): r for r in audit_plans.payload_key_drift(spark, small).collect()}
    assert got[("weather_topic", "wind_speed_kmh")].in_declared is False
    assert got[("weather_topic", "wind_speed_kmh")].in_complete is True
    assert got[("weather_topic", "wind_speed_kph")].in_declared is True
    assert got[("emergency_topic", "status")].in_complete is True


def test_objects_export_as_files(spark, tmp_path):
    from fleetlake.sources.objects import export_files
    t = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([("a", t, bytearray(b"A"), None), ("b", t, None, None)], SNAPS)
    export_files(snapshots.snapshot_objects(df, "bkt", "reg"), str(tmp_path / "objects"))
    assert (tmp_path / "objects" / "traffic_a.jpg").read_bytes() == b"A"
    assert (tmp_path / "objects" / "traffic_b.jpg").read_bytes() == placeholder_jpeg()
