import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlake.operators.eta import predict_arrivals

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
ROUTE = ("device_id string, origin_lat double, origin_lon double, dest_lat double, dest_lon double, steps int, "
         "departed_at timestamp_ntz")
PING = "device_id string, timestamp timestamp, id string, latitude double, longitude double"


def made_up(devices, seed=3):
    """Invented trips of 20 steps with 30 to 60 seconds a step; every fourth vehicle stops half way."""
    rnd = random.Random(seed)
    routes, pings = [], []
    for d in range(devices):
        name, to = f"D{d}", (rnd.choice([-1, 1]) * 0.2, rnd.choice([-1, 1]) * 0.1)
        routes.append((name, 10.0, 20.0, 10 + to[0], 20 + to[1], 20, START.replace(tzinfo=None)))
        at = START
        for step in range(1, 11 if d % 4 == 3 else 24):
            at += dt.timedelta(seconds=rnd.randint(30, 60))
            pings.append((name, at, str(step), 10 + to[0] * (step + 0.01) / 20, 20 + to[1] * (step + 0.01) / 20))
    return routes, pings


def test_predictions_cover_every_ping_under_way(spark):
    routes, pings = made_up(24)
    odd = [("D0", START, "x", None, 20.0), ("nowhere", START, "y", 1.0, 1.0), ("D1", START, "z", 1e30, -1e30)]
    got = predict_arrivals(spark.createDataFrame(routes, ROUTE), spark.createDataFrame(pings + odd, PING)) \
        .select("device_id", F.unix_seconds("timestamp"), F.unix_seconds("predicted_arrival")).collect()
    arrival = {d: int(at.timestamp()) for d, at, step, *_ in pings if step == "20"}
    want = {(d, int(at.timestamp())) for d, at, step, *_ in pings if int(step) < 20} | {("D1", int(START.timestamp()))}
    assert {r[:2] for r in map(tuple, got)} == want and len(got) == len(want)
    assert all(p >= t for _, t, p in got)
    near = [abs(p - arrival[d]) <= 180 for d, t, p in got if d in arrival and t > START.timestamp()]
    assert sum(near) > 0.9 * len(near)


def test_a_trip_is_not_learnt_from_itself(spark):
    routes, pings = made_up(1)
    alone = predict_arrivals(spark.createDataFrame(routes, ROUTE), spark.createDataFrame(pings, PING)).collect()
    assert len(alone) == 19 and all(r.predicted_arrival is None for r in alone)
    routes, pings = made_up(2)
    slow = [(d, START + 3 * (at - START), *rest) if d == "D0" else (d, at, *rest) for d, at, *rest in pings]
    wait = [{(r.device_id, round((r.predicted_arrival - r.timestamp).total_seconds())) for r in predict_arrivals(
        spark.createDataFrame(routes, ROUTE), spark.createDataFrame(p, PING)).where("device_id = 'D0'").collect()}
        for p in (pings, slow)]
    assert wait[0] == wait[1] and len(wait[0]) == 19


def test_arrival_at_the_first_reading_counts(spark):
    """D0 is there at once, so it shows no pace; D1 still gets a prediction."""
    routes, pings = made_up(2)
    there = [p for p in pings if p[0] == "D0" and int(p[2]) >= 20] + [p for p in pings if p[0] == "D1" and int(p[2]) < 20]
    got = predict_arrivals(spark.createDataFrame(routes, ROUTE), spark.createDataFrame(there, PING)).collect()
    assert len(got) == 19 and all(r.predicted_arrival > r.timestamp for r in got)
