import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F

from fleetlake.functions.geo import ground_cell, ground_cells_near, haversine_km
from fleetlake.operators.together import vehicles_travelling_together
from fleetlake.session import new_run_dir
from fleetlake.streaming.alerts import incident_alerts

START = dt.datetime(2026, 3, 2)


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_near_positions_share_a_cell(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(4000):
        lat = rng.choice([rng.uniform(-90, 90), rng.uniform(89, 90), rng.uniform(-1, 1)])
        lon = rng.choice([rng.uniform(-180, 180), 180.0, -180.0, 179.95])
        turn = 1 / max(1e-3, math.cos(math.radians(lat)))
        lat2 = max(-90.0, min(90.0, lat + rng.uniform(-0.1, 0.1)))
        lon2 = (lon + rng.uniform(-0.1, 0.1) * turn + 180) % 360 - 180
        rows.append((lat, lon, lat2, lon2))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    for size in (10.0, 40.0):
        near = ground_cells_near(F.col("a"), F.col("b"), size, 10.0)
        cell = ground_cell(F.col("c"), F.col("d"), size, 10.0)
        close = df.where(haversine_km(*map(F.col, "abcd")) <= 10)
        assert close.count() > 1000
        assert close.where(~F.array_contains(near, cell)).isEmpty()
        assert df.where(F.size(near) != F.size(F.array_distinct(near))).isEmpty()


def stretches(pings):
    """Every pair of pings compared."""
    met = {}
    for i, (a, t, x, y) in enumerate(pings):
        for b, u, v, w in pings[:i]:
            if a != b and abs((t - u).total_seconds()) <= 60 and km(x, y, v, w) <= 0.5:
                met.setdefault((min(a, b), max(a, b)), set()).update((t, u))
    out = []
    for pair, times in met.items():
        run = []
        for t in sorted(times) + [dt.datetime.max]:
            if run and (t - run[-1]).total_seconds() > 600:
                if (run[-1] - run[0]).total_seconds() >= 600:
                    out.append((*pair, run[0], run[-1]))
                run = []
            run.append(t)
    return sorted(out)


def test_convoys_match_all_pairs(spark):
    rng = random.Random(8)
    pings = {}
    for device in range(12):
        x, y, t = 14.5 + device % 3 * 0.001, 179.999 if device % 2 else 121.0, START
        for _ in range(60):
            t += dt.timedelta(seconds=rng.choice([30, 45, 60, 60, 600.5]))
            x, y = x + rng.uniform(0, 0.002), y + rng.uniform(0, 0.002)
            pings[f"D{device}", t] = (x, (y + 180) % 360 - 180)
    rows = [(*k, *v) for k, v in pings.items()]
    got = vehicles_travelling_together(spark.createDataFrame(rows, "device_id string, timestamp timestamp, latitude double, longitude double"))
    want = stretches(rows)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 5


def test_alerts_match_all_pairs_over_restarts(spark):
    rng = random.Random(2)
    run = new_run_dir(spark, "alerts")
    log, out = f"{run}/log", f"{run}/out"
    reports, rides = [], []
    for part in range(3):
        rows = []
        for k in range(150):
            device = rng.choice(["A", "a ", "B", "C", "D", None])
            at = START + dt.timedelta(hours=part, seconds=rng.randint(-3600, 7200))
            place = [rng.uniform(14.4, 14.8), rng.uniform(121.0, 121.4)] if rng.random() < 0.95 else None
            value = {"id": f"{part}-{k}", "device_id": device, "timestamp": at.isoformat(), "location": place}
            name = device and device.strip().upper()
            if k % 5 == 0:
                value["status"] = rng.choice(["Active", "Active", "Resolved", "active"])
                topic = "emergency_topic"
                if place and name and value["status"] == "Active":
                    reports.append((value["id"], name, at, place))
            else:
                topic = "vehicle_topic"
                if place and name:
                    rides.append((name, at, place))
            rows += [(topic, 0, part * 1000 + k, START, b"k", json.dumps(value).encode())] * rng.choice([1, 1, 2])
        spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary") \
            .coalesce(1).write.mode("append").parquet(log)
        got = incident_alerts(spark, log, out)
        want = {(i, d) for i, reporter, t, p in reports for d, u, q in rides
                if d != reporter and 0 <= (u - t).total_seconds() <= 7200 and km(*p, *q) <= 10}
        found = got.collect()
        assert {(r.incident_id, r.device_id) for r in found} == want and len(found) == len(want) > 10
        assert spark.read.parquet(f"{out}/data").count() == len(want)
        places = {(d, u): q for d, u, q in rides}
        where = {i: p for i, _, _, p in reports}
        assert all(r.distance_km <= 10 and (r.device_id, r.vehicle_time) in places for r in found)
        assert len(where) == len(reports)
