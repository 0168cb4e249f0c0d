"""Streams that wait on the watermark, over runs that stop at bad moments."""

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.json_fields import parse_payload
from fleetlake.plans import analytics
from fleetlake.session import new_run_dir
from fleetlake.sources import tables
from fleetlake.streaming import jobs


def trips(spark, root):
    from fleetlake.plans.common import vehicle_pings
    arrivals = analytics.arrival_summary(spark, root).select("device_id", "first_arrival_time")
    return vehicle_pings(spark, root).join(arrivals, "device_id").where(
        "first_arrival_time IS NULL OR timestamp < first_arrival_time").select("device_id", "timestamp", "latitude", "longitude", "speed")


def health(spark, root):
    from fleetlake.operators.audit import audit_feed_contract
    return audit_feed_contract(tables.feed_messages(spark, root)).groupBy(
        "topic", F.window("timestamp", "5 minutes").start.alias("window_start")).agg(
        F.count("*").alias("messages"), F.count_if(F.col("status") != "valid").alias("invalid"))


CASES = {
    "weather": (lambda s, root, log, out, **end: jobs.weather_windows(s, log, out, **end), analytics.weather_hourly_by_condition),
    "sessions": (lambda s, root, log, out, **end: jobs.device_sessions_stream(s, log, out, **end), analytics.device_sessions),
    "trips": (lambda s, root, log, out, **end: jobs.trip_until_arrival_stream(s, log, tables.routes(s, root), out, **end), trips),
    "health": (lambda s, root, log, out, **end: jobs.feed_health(s, log, out, **end), health),
}


@pytest.mark.parametrize("case", CASES)
def test_stops_lose_nothing(spark, small, case):
    """A first run ends in the middle of a window, the second before its end marker."""
    job, batch = CASES[case]
    run = new_run_dir(spark, case)
    log, messages = f"{run}/log", tables.feed_messages(spark, small)
    cut = F.lit("2026-03-04 12:02:30").cast("timestamp")
    for part in (F.col("timestamp") < cut, F.col("timestamp") >= cut):
        messages.where(part).coalesce(1).write.mode("append").parquet(log)
        job(spark, small, log, f"{run}/out")
    got, want = job(spark, small, log, f"{run}/out", finish=True), batch(spark, small)
    got = got.select(want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()


def test_a_nested_time_leaves_the_own_one_alone(spark):
    texts = ['{"x": {"timestamp": "2026-03-0212:00:00"}, "timestamp": "2026-03-02T10:00:00"}',
             '{"x": {"timestamp": "2026-03-02T10:00:00"}, "timestamp": "2026-03-0212:00:00"}',
             '{"x": {"timestamp": "2026-03-02T 10:00:00"}}', '{"timestamp": "2026-03-02T 10:00:00"}']
    rows = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    got = [r[0] and r[0].timestamp for r in rows.select(parse_payload("value", "timestamp timestamp")).collect()]
    assert [t and t.hour for t in got] == [10, None, None, None]
