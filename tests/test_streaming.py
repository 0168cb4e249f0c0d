import os
import uuid

import pytest
from pyspark.sql import functions as F

from fleetlake import land
from fleetlake.feeds import FEEDS, VEHICLE
from fleetlake.operators.audit import audit_feed_contract
from fleetlake.operators.ingest import ingest
from fleetlake.plans import analytics, streams
from fleetlake.sources import tables
from fleetlake.streaming import jobs
from fleetlake.streaming.lake import (LakeLayout, land_feeds, read_landed, start_landing)
from fleetlake.streaming.runner import run_to_end
from tests.conftest import messages_df


def _run_dir(spark, label):
    return f"{spark.sparkContext.getCheckpointDir()}/{label}-{uuid.uuid4().hex[:8]}"


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landed_tables_equal_ingest(spark, small):
    layout = LakeLayout(_run_dir(spark, "lake"))
    land_feeds(spark, streams.log_source(small), layout)
    msgs = tables.feed_messages(spark, small)
    for f in FEEDS:
        _same_multiset(read_landed(spark, layout, f), ingest(msgs, f, "declared"))


def _vehicle(i, minute, rid=None):
    # Made-up vehicle message for the tests.
    return ("vehicle_topic", f'{{"id":"{rid or i}","device_id":"D","timestamp":'
                             f'"2026-03-02T10:{minute:02d}:00","speed":20}}')


def _write_batch(spark, folder, rows, first_offset):
    df = messages_df(spark, rows).withColumn("offset", F.col("offset") + first_offset)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_restart_lands_every_message_once(spark):
    run = _run_dir(spark, "restart")
    log, layout = f"{run}/log", LakeLayout(f"{run}/lake")
    _write_batch(spark, log, [_vehicle(1, 0), _vehicle(2, 10)], 0)
    land_feeds(spark, log, layout, feeds=(VEHICLE,))
    _write_batch(spark, log, [_vehicle(3, 11), _vehicle(2, 10), _vehicle(4, 1)], 10)
    land_feeds(spark, log, layout, feeds=(VEHICLE,))
    land_feeds(spark, log, layout, feeds=(VEHICLE,))
    _write_batch(spark, log, [_vehicle(5, 1), _vehicle(6, 12)], 20)
    land_feeds(spark, log, layout, feeds=(VEHICLE,))
    land_feeds(spark, log, layout, feeds=(VEHICLE,))
    got = read_landed(spark, layout, VEHICLE)
    assert got.count() == 7
    assert got.where("id = '2'").count() == 2


def test_new_checkpoint_on_landed_table_is_refused(spark):
    run = _run_dir(spark, "pairing")
    log = f"{run}/log"
    _write_batch(spark, log, [_vehicle(1, 0)], 0)
    land_feeds(spark, log, LakeLayout(f"{run}/lake"), feeds=(VEHICLE,))

    class OtherCheckpoint(LakeLayout):
        def checkpoint(self, feed):
            return f"{run}/other-checkpoint"

    with pytest.raises(ValueError):
        start_landing(spark, log, OtherCheckpoint(f"{run}/lake"), VEHICLE)


def test_failure_of_any_feed_fails_the_job(spark):
    run = _run_dir(spark, "fail")
    log = f"{run}/log"
    _write_batch(spark, log, [_vehicle(1, 0)], 0)
    good = start_landing(spark, log, LakeLayout(f"{run}/lake"), VEHICLE)

    def broken(df, batch_id):
        raise RuntimeError("feed sink unavailable")

    from fleetlake.sources.broker import read_log_stream
    bad = (read_log_stream(spark, log).writeStream.foreachBatch(broken)
           .option("checkpointLocation", f"{run}/bad-ckpt").trigger(availableNow=True).start())
    with pytest.raises(Exception):
        run_to_end([good, bad])


def test_late_rows_are_diverted(spark):
    run = _run_dir(spark, "late")
    log = f"{run}/log"
    _write_batch(spark, log, [_vehicle("a", 0), _vehicle("b", 10)], 0)
    _write_batch(spark, log, [_vehicle("c", 11), _vehicle("b", 10), _vehicle("x", 1)], 10)
    _write_batch(spark, log, [_vehicle("y", 1), _vehicle("d", 12)], 20)
    lake = LakeLayout(f"{run}/lake")
    late = jobs.land_with_late_side_output(spark, log, lake, 120.0, max_files_per_trigger=1)
    assert sorted(r.id for r in late.collect()) == ["x", "y"]
    from fleetlake.streaming.tables import read_batches
    landed = read_batches(spark, lake.data(VEHICLE), VEHICLE.declared)
    assert sorted(r.id for r in landed.collect()) == ["a", "b", "b", "c", "d"]


def test_dedup_within_watermark_keeps_first_copy(spark):
    run = _run_dir(spark, "dedup")
    log = f"{run}/log"
    _write_batch(spark, log, [_vehicle("a", 0), _vehicle("b", 10)], 0)
    _write_batch(spark, log, [_vehicle("c", 11), _vehicle("b", 10), _vehicle("x", 1)], 10)
    _write_batch(spark, log, [_vehicle("y", 1), _vehicle("d", 12), _vehicle("a", 0)], 20)
    out = jobs.dedup_within_watermark(spark, log, f"{run}/out", "6 hours")
    assert sorted(r.id for r in out.collect()) == ["a", "b", "c", "d", "x", "y"]


def test_stream_results_equal_batch_results(spark, small):
    _same_multiset(streams.stream_weather_windows(spark, small),
                   analytics.weather_hourly_by_condition(spark, small))
    _same_multiset(streams.stream_latest_device_state(spark, small),
                   analytics.latest_device_position(spark, small))
    _same_multiset(streams.stream_join_feeds(spark, small), analytics.join_feeds(spark, small))
    counts = ingest(tables.feed_messages(spark, small), FEEDS[4], "complete") \
        .groupBy("type", "status").agg(F.count(F.lit(1)).alias("incidents"))
    _same_multiset(streams.stream_incident_counts(spark, small), counts)


def test_stream_sessions_equal_batch(spark, small):
    _same_multiset(streams.stream_device_sessions(spark, small),
                   analytics.device_sessions(spark, small))


def test_stream_sessions_keep_exact_gap_together(spark):
    run = _run_dir(spark, "sessions")
    log = f"{run}/log"
    # Pings 10 minutes apart stay together; 11 minutes apart split; a repeat counts once.
    _write_batch(spark, log, [_vehicle(1, 0), _vehicle(2, 10), _vehicle(3, 10), _vehicle(4, 21)], 0)
    got = sorted((r.session_start.minute, r.session_end.minute, r.pings)
                 for r in jobs.device_sessions_stream(spark, log, f"{run}/out", finish=True).collect())
    assert got == [(0, 10, 2), (21, 21, 1)]


def test_stream_dedup_equals_batch(spark, small):
    got = streams.stream_dedup_within_watermark(spark, small)
    v = ingest(tables.feed_messages(spark, small), VEHICLE, "declared",
               keep=("partition", "offset"))
    keyed = v.where("id IS NOT NULL AND timestamp IS NOT NULL")
    first = keyed.groupBy("id").agg(F.min(F.struct(*[c for c in VEHICLE.columns() if c != "id"]))
                                    .alias("r")).select("id", "r.*")
    loose = v.where("id IS NULL OR timestamp IS NULL").select(*VEHICLE.columns())
    want = first.select(*VEHICLE.columns()).unionByName(loose)
    _same_multiset(got, want)


def test_stream_trip_equals_arrival_cut(spark, small):
    got = streams.stream_trip_until_arrival(spark, small)
    summary = analytics.arrival_summary(spark, small).select("device_id", "first_arrival_time")
    from fleetlake.plans.common import vehicle_pings
    want = (vehicle_pings(spark, small).join(summary, "device_id")
            .where(F.col("first_arrival_time").isNull()
                   | (F.col("timestamp") < F.col("first_arrival_time")))
            .select("device_id", "timestamp", "latitude", "longitude", "speed"))
    _same_multiset(got, want)


def test_feed_health_equals_batch(spark, small):
    got = streams.stream_feed_health(spark, small)
    a = audit_feed_contract(tables.feed_messages(spark, small))
    want = a.groupBy("topic", F.window("timestamp", "5 minutes").start.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("messages"),
             F.count(F.when(F.col("status") != "valid", True)).alias("invalid"))
    _same_multiset(got, want)


def test_catalog_tables_and_preview(spark, small):
    reg = streams.register_lake_tables(spark, small, "fleet_test")
    counts = {r.table_name: r.row_count for r in reg.collect()}
    msgs = tables.feed_messages(spark, small)
    for f in FEEDS:
        assert counts[f.table] == msgs.where(F.col("topic") == f.topic).count()
    from fleetlake.sources.catalog import scan_table
    assert scan_table(spark, "fleet_test.gps_data").count() == counts["gps_data"]
    prev = streams.preview_vehicle_table(spark, small, "fleet_test")
    rows = prev.collect()
    assert len(rows) == 10
    landed = spark.table("fleet_test.vehicle_data")
    assert prev.exceptAll(landed).count() == 0


def test_read_and_replay_topic(spark, small):
    got = streams.read_messages(spark, small, "gps_topic")
    msgs = tables.feed_messages(spark, small).where("topic = 'gps_topic'")
    _same_multiset(got, msgs)
    rep = streams.replay_topic_from_offsets(spark, small, "gps_topic", {0: 5, 2: 1})
    want = msgs.where("(partition = 0 AND offset >= 5) OR (partition = 2 AND offset >= 1) "
                      "OR partition NOT IN (0, 2)")
    _same_multiset(rep, want)


def test_kafka_replay_lists_every_partition():
    from fleetlake.sources.broker import kafka_options, replay_offsets
    assert kafka_options("kafka://a:1,b:2", ["gps_topic"], replay_offsets("gps_topic", {1: 7}, 3), 500) == {
        "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "gps_topic", "maxOffsetsPerTrigger": "500",
        "startingOffsets": '{"gps_topic": {"0": -2, "1": 7, "2": -2}}'}


def test_existing_lake_is_registered_and_refreshed(spark):
    from fleetlake.sources.catalog import refresh
    run = _run_dir(spark, "register")
    log, layout = f"{run}/log", LakeLayout(f"{run}/lake")
    _write_batch(spark, log, [_vehicle(1, 0)], 0)
    land_feeds(spark, log, layout)
    for _ in range(2):
        counts = streams.register_lake_tables(spark, "", "fleet_existing", layout.root)
        assert {r.table_name: r.row_count for r in counts.collect()}["vehicle_data"] == 1
    _write_batch(spark, log, [_vehicle(2, 1)], 10)
    land_feeds(spark, log, layout)
    refresh(spark, ["fleet_existing.vehicle_data"])
    assert spark.table("fleet_existing.vehicle_data").count() == 2


def test_trip_ping_takes_the_smallest_id_and_later_messages(spark):
    """Made-up trip from (0, 0) to (1, 1): the copy that has arrived loses to a smaller id."""
    run = _run_dir(spark, "trip")
    log = f"{run}/log"
    routes = spark.createDataFrame([("D", 0.0, 0.0, 1.0, 1.0)],
                                   "device_id string, origin_lat double, origin_lon double, "
                                   "dest_lat double, dest_lon double")

    def ping(rid, minute, at):
        return ("vehicle_topic", f'{{"id":"{rid}","device_id":"D","timestamp":'
                                 f'"2026-03-02T10:{minute:02d}:00","speed":20,"location":[{at},{at}]}}')

    def minutes():
        out = jobs.trip_until_arrival_stream(spark, log, routes, f"{run}/out", finish=True)
        return sorted(r.timestamp.minute for r in out.collect())

    _write_batch(spark, log, [ping("b", 1, 2), ping("a", 1, 0.5), ping("c", 2, 0.6)], 0)
    assert minutes() == [1, 2]
    _write_batch(spark, log, [ping("d", 3, 0.7), ping("e", 4, 1), ping("f", 5, 0.9)], 10)
    assert minutes() == [1, 2, 3]
    _write_batch(spark, log, [ping("g", 6, 0.9)], 20)
    assert minutes() == [1, 2, 3]


def test_partitioned_landing_prunes_by_date(spark, small):
    got = streams.write_lake_partitioned_by_date(spark, small)
    v = ingest(tables.feed_messages(spark, small), VEHICLE, "declared")
    _same_multiset(got, v.withColumn("event_date", F.to_date("timestamp")))
    day = got.where("event_date IS NOT NULL").first().event_date
    one = got.where(F.col("event_date") == F.lit(day))
    assert "PartitionFilters: [isnotnull(event_date" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == v.where(F.to_date("timestamp") == F.lit(day)).count()


def test_compaction_keeps_rows_and_is_idempotent(spark, small):
    from fleetlake.streaming.compaction import compact_feed
    run = _run_dir(spark, "compact")
    log = f"{run}/log"
    msgs = tables.feed_messages(spark, small)
    for k in range(4):
        msgs.where(F.col("offset") % 4 == k).coalesce(1).write.mode("append").parquet(log)
    layout = LakeLayout(f"{run}/lake")
    land_feeds(spark, log, layout, feeds=(VEHICLE,), max_files_per_trigger=1)
    before = read_landed(spark, layout, VEHICLE)
    n_before = len(before.inputFiles())
    assert n_before >= 4
    after = compact_feed(spark, layout, VEHICLE)
    assert len(after.inputFiles()) == 1
    _same_multiset(after, before)
    again = compact_feed(spark, layout, VEHICLE)
    assert again.inputFiles() == after.inputFiles()
    # Landing goes on, and the next run takes over only what is new.
    _write_batch(spark, log, [_vehicle("later", 5)], 10**6)
    land_feeds(spark, log, layout, feeds=(VEHICLE,))
    _same_multiset(compact_feed(spark, layout, VEHICLE), read_landed(spark, layout, VEHICLE))
    assert read_landed(spark, layout, VEHICLE).where("id = 'later'").count() == 1


def test_one_failed_continuous_query_stops_all(spark):
    from fleetlake.sources.broker import read_log_stream
    run = _run_dir(spark, "supervise")
    log = f"{run}/log"
    _write_batch(spark, log, [_vehicle(1, 0)], 0)
    good = (read_log_stream(spark, log).writeStream.format("noop")
            .option("checkpointLocation", f"{run}/good").trigger(processingTime="1 second").start())

    def broken(df, batch_id):
        raise RuntimeError("feed sink unavailable")

    bad = (read_log_stream(spark, log).writeStream.foreachBatch(broken)
           .option("checkpointLocation", f"{run}/bad").trigger(processingTime="1 second").start())
    with pytest.raises(Exception):
        run_to_end([good, bad])
    assert not good.isActive and not bad.isActive


def test_landing_job_stops_when_its_last_feed_fails(spark):
    from fleetlake.feeds import EMERGENCY
    from fleetlake.sources.broker import session_kafka_options
    run = _run_dir(spark, "job")
    log, layout = f"{run}/log", LakeLayout(f"{run}/lake")
    _write_batch(spark, log, [_vehicle(1, 0)], 0)
    # A file where the last feed's table should be: its query cannot write.
    local = layout.data(EMERGENCY).removeprefix("file:")
    os.makedirs(os.path.dirname(local))
    with open(local, "w") as f:
        f.write("not a folder")
    with pytest.raises(Exception):
        land.main([log, layout.root, "--trigger", "1 second"])
    assert not [q for q in spark.streams.active if (q.name or "").startswith("land_")]
    spark.conf.set("spark.fleetlake.kafka.kafka.security.protocol", "SASL_SSL")
    assert session_kafka_options(spark) == {"kafka.security.protocol": "SASL_SSL"}
    spark.conf.unset("spark.fleetlake.kafka.kafka.security.protocol")


def test_dedup_with_two_minute_watermark_over_three_batches(spark):
    run = _run_dir(spark, "dedup2")
    log = f"{run}/log"
    _write_batch(spark, log, [_vehicle("a", 0), _vehicle("b", 10)], 0)
    _write_batch(spark, log, [_vehicle("c", 11), _vehicle("b", 10), _vehicle("x", 1)], 10)
    _write_batch(spark, log, [_vehicle("y", 1), _vehicle("d", 12)], 20)
    from fleetlake.streaming.lake import feed_stream
    rows = feed_stream(spark, log, VEHICLE, max_files_per_trigger=1)
    out = (rows.withWatermark("timestamp", "2 minutes").dropDuplicatesWithinWatermark(["id"]))
    jobs._run(out, f"{run}/out", f"{run}/ckpt")
    got = sorted(r.id for r in spark.read.schema(VEHICLE.declared).parquet(f"{run}/out").collect())
    # Late rows are judged against the previous batch's watermark: x passes, y is dropped.
    assert got == ["a", "b", "c", "d", "x"]


def test_closed_streams_take_later_messages(spark, tmp_path):
    """A finished run leaves the job open for hours that come later."""
    import datetime as dt
    import json

    from fleetlake.streaming import jobs

    log = str(tmp_path / "log.parquet")

    def send(hours, first):
        rows = []
        for n, hour in enumerate(hours):
            at = dt.datetime(2026, 3, 2, hour, 30, tzinfo=dt.timezone.utc)
            value = {"id": f"r{hour}", "device_id": "d", "timestamp": at.strftime("%Y-%m-%dT%H:%M:%S"), "condition": "Sunny"}
            rows.append(("weather_topic", 0, first + n, at, b"k", json.dumps(value).encode()))
        spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary") \
            .coalesce(1).write.mode("append").parquet(log)

    for n, hours in enumerate([(1, 2), (3, 4)], 1):
        send(hours, 10 * n)
        windows = jobs.weather_windows(spark, log, str(tmp_path / "weather"), finish=True)
        health = jobs.feed_health(spark, log, str(tmp_path / "health"), finish=True)
        assert [r.readings for r in windows.collect()] == [1] * (2 * n)
        assert [r.messages for r in health.collect()] == [1] * (2 * n)
