"""Streams judged by broker time: corrected windows and alarms for silence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import VEHICLE, WEATHER
from fleetlake.operators.ingest import ingest
from fleetlake.operators.sequence import number_bucket, spread_join
from fleetlake.plans import analytics
from fleetlake.session import new_run_dir
from fleetlake.sources import tables
from fleetlake.streaming.corrections import corrected_windows
from fleetlake.streaming.silence import silence_alarms


@pytest.fixture(scope="module")
def log_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def parts(spark, data_dir):
    """The log cut by broker time, and a job runner that adds one part before each run."""
    messages = tables.feed_messages(spark, f"{data_dir}/sf0.01")
    cuts = [None, "2026-03-03 07:10:00", "2026-03-05 12:00:00", None]

    def run(job, label, starts=(0, 1, 2)):
        folder = new_run_dir(spark, label)
        for i in starts:
            low, high = (c and F.lit(c).cast("timestamp") for c in cuts[i:i + 2])
            rows = messages
            rows = rows if low is None else rows.where(F.col("timestamp") >= low)
            rows = rows if high is None or len(starts) == 1 else rows.where(F.col("timestamp") < high)
            rows.coalesce(1).write.mode("append").parquet(f"{folder}/log")
            got = job(f"{folder}/log", f"{folder}/out")
        return got.collect()

    return messages, run


def test_late_readings_correct_their_window_only(spark, log_dir, parts):
    messages, run = parts
    got = {(r.window_start, r.condition): r for r in run(lambda log, out: corrected_windows(spark, log, out, finish=True), "weather")}
    want = {(r.window_start, r.condition): r for r in analytics.weather_hourly_by_condition(spark, log_dir).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        for c in ("window_end", "readings", "avg_temperature", "avg_humidity", "total_precipitation", "max_air_quality"):
            assert r[c] == (pytest.approx(want[key][c], rel=1e-9) if isinstance(r[c], float) else want[key][c]), (key, c)
    rows = sorted(ingest(messages.withColumnRenamed("timestamp", "_broker"), WEATHER, "complete", keep=("_broker",))
                  .where("timestamp IS NOT NULL").select("_broker", "timestamp", "condition").collect())
    first, newest, before = {}, None, None
    for i, r in enumerate(rows):
        if i and r[0] > rows[i - 1][0]:
            before = newest
        newest = r[1] if newest is None else max(newest, r[1])
        start = r[1].replace(minute=0, second=0, microsecond=0)
        late = before is not None and before - dt.timedelta(minutes=2) >= start + dt.timedelta(hours=1)
        first[start, r[2]] = first.get((start, r[2]), 0) + (not late)
    assert {k: r.first_readings for k, r in got.items()} == first
    assert sum(r.readings for r in got.values()) > sum(first.values())
    whole = run(lambda log, out: corrected_windows(spark, log, out, finish=True), "whole", starts=(0,))
    assert {(r.window_start, r.condition): r.first_readings for r in whole} == first


def there(row, route):
    """At or beyond the destination in both axes, in the direction of travel."""
    if row.latitude is None or row.longitude is None:
        return False
    axes = ((row.latitude, route.origin_lat, route.dest_lat), (row.longitude, route.origin_lon, route.dest_lon))
    return all(at >= to if to >= start else at <= to for at, start, to in axes)


def test_each_silence_raises_one_alarm(spark, log_dir, parts):
    messages, run = parts
    routes = {r.device_id: r for r in tables.routes(spark, log_dir).collect()}
    rows = ingest(messages.withColumnRenamed("timestamp", "_broker"), VEHICLE, "complete", keep=("_broker", "partition", "offset")).collect()
    last = max(r["_broker"] for r in rows)
    limit = dt.timedelta(minutes=10)
    devices = {}
    for r in sorted(rows, key=lambda r: (r["_broker"], r.partition, r.offset)):
        if r.timestamp is not None and r.device_id in routes:
            devices.setdefault(r.device_id, []).append(r)
    want = set()
    for name, mine in devices.items():
        signs, newest = [], None
        for r in mine:
            if newest is None or r.timestamp > newest:
                signs.append(r)
                newest = r.timestamp
        for sign, heard in zip(signs, [s["_broker"] for s in signs[1:]] + [last]):
            due = sign["_broker"] + limit
            if heard > due and not any(r["_broker"] <= due and there(r, routes[name]) for r in mine):
                want.add((name, sign["_broker"], sign.latitude, sign.longitude))
    def job(log, out):
        return silence_alarms(spark, log, tables.routes(spark, log_dir), out)

    for starts in ((0, 1, 2), (0,)):
        got = [tuple(r) for r in run(job, "silence", starts)]
        assert set(got) == want and len(got) == len(want) > 10


def test_a_large_key_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit("D").alias("device_id"), F.col("id").alias("seq"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = spread_join(rows, spark.createDataFrame([("D", 7)], "device_id string, x int"), "device_id", number_bucket("seq", 100))
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 20_000 and max(r["count"] for r in tasks) < 10_000
