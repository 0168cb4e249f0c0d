import datetime as dt
import math
import random

import pytest

from fleetlake.operators.air import air_quality_map
from fleetlake.operators.drift import drift_points

START = dt.datetime(2026, 3, 2)


def test_drifts_match_a_sequential_pass(spark):
    rng = random.Random(4)
    rows = []
    for d in range(8):
        t, bias = START, 0.0
        for i in range(300):
            t += dt.timedelta(seconds=rng.choice([30, 60, 900]))
            bias = 0.0 if i % 90 == 0 else bias + rng.choice([0, 0, 0.1, -0.1]) * (d % 3)
            rows.append((f"D{d}", t, 25 + bias + rng.uniform(-2, 2)))
    hours = {}
    for _, t, v in rows:
        hours.setdefault(t.replace(minute=0, second=0), []).append(v)
    want = []
    for device in sorted({r[0] for r in rows}):
        for direction, sign in (("high", 1), ("low", -1)):
            score, run = 0.0, []
            for _, t, v in sorted(r for r in rows if r[0] == device) + [(device, dt.datetime.max, None)]:
                mean = v is not None and sum(hours[t.replace(minute=0, second=0)]) / len(hours[t.replace(minute=0, second=0)])
                score = 0.0 if v is None else max(0.0, score + sign * (v - mean) - 1.01)
                if score > 0:
                    run.append((t, score))
                    continue
                noticed = [at for at, s in run if s >= 3]
                if noticed:
                    want.append((device, direction, run[0][0], noticed[0], pytest.approx(max(s for _, s in run))))
                run = []
    got = drift_points(spark.createDataFrame(rows, "device_id string, timestamp timestamp, value double"), threshold=3.0)
    got = sorted(tuple(r) for r in got.select("device_id", "direction", "started_at", "noticed_at", "peak").collect())
    assert got == sorted(want, key=lambda r: r[:3]) and len(got) > 3


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_map_takes_the_nearest_readings(spark):
    rng = random.Random(6)
    towns = [(14.5, 121.0), (14.9, 121.3), (-33.0, 179.98), (51.0, 0.0)]
    rows = []
    for i in range(400):
        hour, (lat, lon) = rng.randint(0, 5), rng.choice(towns[:1] if i % 3 else towns)
        lon = (lon + rng.uniform(-0.1, 0.1) + 180) % 360 - 180
        rows.append((START + dt.timedelta(hours=hour, seconds=i), lat + rng.uniform(-0.1, 0.1), lon, float(rng.randint(0, 150))))
    rows += [(START + dt.timedelta(hours=9), 14.55, 121.05, 10.0), (START + dt.timedelta(hours=9, minutes=1), 14.55, 121.05, 30.0)]
    rows += [(START + dt.timedelta(hours=8, seconds=i), 14.55, 121.05, float(i)) for i in range(12)]  # as near as the eighth
    hours = {}
    for t, lat, lon, v in rows:
        hours.setdefault(t.replace(minute=0, second=0), []).append((lat, lon, v))
    cells = {(math.floor(lat * 10), math.floor(lon * 10)) for _, lat, lon, _ in rows}
    want = {}
    for hour, readings in hours.items():
        for y, x in cells:
            near = sorted((km((y + 0.5) / 10, (x + 0.5) / 10, lat, lon), v) for lat, lon, v in readings)
            last = near[min(8, len(near)) - 1][0]
            near = [(d, v) for d, v in near if d <= last + 1e-9]
            weights = [1 / (1 + d * d) for d, _ in near]
            want[hour, y, x] = (sum(w * v for w, (_, v) in zip(weights, near)) / sum(weights), near[0][0])
    schema = "timestamp timestamp, latitude double, longitude double, value double"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in air_quality_map(spark.createDataFrame(rows, schema)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-6) for k in want)
    assert air_quality_map(spark.createDataFrame([], schema)).isEmpty()
