import datetime as dt
import json

from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, feed_by_topic
from fleetlake.operators import journey
from fleetlake.operators.ingest import parse_records
from fleetlake.plans import journey as journey_plans

ROUTES = "device_id string, origin_lat double, origin_lon double, dest_lat double, " \
         "dest_lon double, steps int, departed_at timestamp_ntz, make string, model string, " \
         "fuel_type string, vehicle_type string, year int"
TICKS = "tick_id bigint, device_id string, seq int, gap_s int, jitter_lat double, jitter_lon double"


def _route(spark, rows):
    return spark.createDataFrame(rows, ROUTES)


def test_arrival_cut_keeps_prefix_before_first_arrival(spark):
    start = dt.datetime(2026, 3, 2, 8, 0)
    routes = _route(spark, [
        # north-west route reached at seq 3; the device leaves the quadrant at seq 4
        ("A", 0.0, 0.0, 3.0, -3.0, 3, start, "m", "x", "d", "p", 2020),
        # never arrives
        ("B", 0.0, 0.0, 10.0, 10.0, 100, start, "m", "x", "d", "p", None),
        # no positive step count: clock only, no track
        ("C", 0.0, 0.0, 1.0, 1.0, 0, start, "m", "x", "d", "p", None)])
    ticks = spark.createDataFrame([
        (1, "A", 1, 30, 0.0, 0.0), (2, "A", 2, 30, 0.0, 0.0), (3, "A", 3, 40, 0.0, 0.0),
        (4, "A", 4, 30, -5.0, 5.0), (5, "B", 2, 60, 0.0, 0.0), (6, "B", 1, 30, 0.0, 0.0),
        (7, "C", 1, 45, 0.0, 0.0), (8, "Z", 1, 45, 0.0, 0.0)], TICKS)
    clock = {r.tick_id: r.event_time for r in journey.event_clock(routes, ticks).collect()}
    assert clock[1] == start + dt.timedelta(seconds=30)
    assert clock[3] == start + dt.timedelta(seconds=100)
    assert clock[5] == start + dt.timedelta(seconds=90)
    assert clock[7] == start + dt.timedelta(seconds=45) and 8 not in clock
    flags = {r.tick_id: r.arrived for r in journey.flag_arrival(routes, ticks).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: False, 5: False, 6: False}
    kept = sorted(r.tick_id for r in journey.trip_rows(routes, ticks).collect())
    assert kept == [1, 2, 5, 6]


def test_exact_destination_counts_as_arrived(spark):
    routes = _route(spark, [("A", 1.0, 1.0, 2.0, 2.0, 1, dt.datetime(2026, 1, 1), "m", "x",
                             "d", "p", 2020)])
    ticks = spark.createDataFrame([(1, "A", 1, 30, 0.0, 0.0)], TICKS)
    assert journey.flag_arrival(routes, ticks).first().arrived is True


def test_kept_ticks_form_a_prefix_and_split_restores_them(spark, small):
    trip = journey_plans.trip_until_arrival(spark, small)
    per_dev = {}
    for r in trip.collect():
        per_dev.setdefault(r.device_id, []).append(r.seq)
    for seqs in per_dev.values():
        assert sorted(seqs) == list(range(1, len(seqs) + 1))
    split = journey_plans.split_feeds(spark, small)
    assert split.count() == 5 * trip.count()
    back = split.groupBy("tick_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.countDistinct("topic").alias("t"))
    assert back.where("n != 5 OR t != 5").count() == 0
    assert back.count() == trip.count()
    assert split.where("topic = 'gps_topic' AND latitude IS NOT NULL").count() == 0


def test_encoded_messages_parse_back_to_ticks(spark, small):
    msgs = journey_plans.encode_messages(spark, small)
    keys = [r.key for r in msgs.select("key").collect()]
    assert len(keys) == len(set(keys))
    trip = {r.tick_id: r for r in journey_plans.trip_until_arrival(spark, small).collect()}
    ids = {r.record_id: r.tick_id for r in journey_plans.assign_record_id(spark, small).collect()}
    for f in FEEDS:
        parsed = parse_records(msgs.where(F.col("topic") == f.topic), f, "complete").collect()
        assert len(parsed) == len(trip)
        for r in parsed:
            t = trip[ids[r.id]]
            assert r.timestamp == t.event_time
            if f.has_location:
                assert (r.latitude, r.longitude) == (t.latitude, t.longitude)
    one = json.loads(msgs.where("topic = 'vehicle_topic'").first().value)
    assert list(one) == list(feed_by_topic("vehicle_topic").producer_keys)


def test_record_ids_are_stable_md5(spark, small):
    import hashlib
    r = journey_plans.assign_record_id(spark, small).first()
    assert r.record_id == hashlib.md5(f"{r.feed}:{r.tick_id}".encode()).hexdigest()


def test_round_readings_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 0.25, -0.25, None)],
                               "tick_id bigint, temperature_celsius double, "
                               "precipitation_mm double, wind_speed_kmh double")
    r = journey.round_readings(df).first()
    assert (r.temperature_celsius, r.precipitation_mm, r.wind_speed_kmh) == (0.3, -0.3, None)


def test_produced_messages_equal_encoded(spark, small):
    produced = journey_plans.produce_journey_messages(spark, small)
    encoded = journey_plans.encode_messages(spark, small)
    assert produced.exceptAll(encoded).count() == 0
    assert encoded.exceptAll(produced).count() == 0
