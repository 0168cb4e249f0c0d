import datetime as dt
import math
import random
import statistics

from fleetlake.operators.reports import merge_incident_reports, reported_incidents
from fleetlake.operators.travel import area_travel_times

START = dt.datetime(2026, 3, 2)
REPORT = "id string, device_id string, type string, timestamp timestamp, latitude double, longitude double"


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def merged(reports):
    """Every pair of reports compared; reports maps an id to device, type, time and position."""
    group = {i: i for i in reports}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(reports)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            (_, k, t, *p), (_, m, u, *q) = reports[i], reports[j]
            if None not in (k, t, *p, m, u, *q) and k == m and abs((t - u).total_seconds()) <= 600 and km(*p, *q) <= 1:
                group[top(i)] = top(j)
    out = []
    for root in {top(i) for i in ids}:
        own = [i for i in ids if top(i) == root]
        first = min(own, key=lambda i: (reports[i][2] or START, i))
        times = [reports[i][2] for i in own if reports[i][2]]
        out.append((first, reports[first][1], min(times, default=None), max(times, default=None), len(own),
                    len({reports[i][0] for i in own} - {None})))
    return sorted(out)


def test_reports_of_one_incident_are_merged(spark):
    rng = random.Random(3)
    rows = []
    for n in range(600):
        lat, lon = rng.choice([(1.3, 103.8), (59.9, 179.999), (-0.001, 0.0)])
        rows.append((f"r{n}", rng.choice(["a", "b", "c", None]), rng.choice(["Accident", "Roadblock", "accident"]),
                     START + dt.timedelta(seconds=rng.randrange(20_000)), lat + rng.uniform(-0.03, 0.03),
                     (lon + rng.uniform(-0.03, 0.03) + 180) % 360 - 180))
    # A long chain, whose ends are far apart.
    rows += [(f"s{n}", "d", "Roadblock", START + dt.timedelta(days=1, minutes=9 * n), 10 + n * 0.008, 20.0) for n in range(40)]
    rows += [("t1", "a", None, START, 1.0, 1.0), ("t2", "a", None, START, 1.0, 1.0), ("t3", "a", "x", None, 1.0, 1.0),
             ("t4", None, "x", START, None, 1.0), ("t5", None, "x", START, 1.0, None)]
    want = merged({r[0]: r[1:] for r in rows})
    # Repeated and later rows of the same id change nothing.
    again = [rows[0], (None, "a", "x", START, 1.0, 1.0), ("r5", "z", "y", START + dt.timedelta(days=9), 1.0, 1.0)]
    reports = reported_incidents(spark.createDataFrame(rows + again, REPORT))
    assert reports.count() == len(rows)
    got = sorted(tuple(r) for r in merge_incident_reports(reports).collect())
    assert got == want
    assert any(r[4] == 40 for r in got)
    assert merge_incident_reports(reported_incidents(spark.createDataFrame([], REPORT))).count() == 0


def test_travel_times_between_areas(spark):
    rng = random.Random(4)
    pings, trips = [], []
    for device in range(30):
        at, lat, lon = START, rng.uniform(-0.6, 0.6), rng.uniform(-0.6, 0.6)
        entered = {}
        for _ in range(120):
            pause = rng.choice([30, 60, 600, 601] if rng.random() < 0.1 else [45.5])
            at += dt.timedelta(seconds=pause)
            if pause > 600:
                trips.append(entered)
                entered = {}
            lat, lon = lat + rng.uniform(-0.1, 0.12), lon + rng.uniform(-0.12, 0.1)
            place = rng.choices([(lat, lon), (None, lon), (lat, 200.0)], [20, 1, 1])[0]
            pings.append((f"d{device}", at, *place))
            if place == (lat, lon):
                entered.setdefault((math.floor(lat / 0.25), math.floor(lon / 0.25)), at)
        trips.append(entered)
    took = {}
    for entered in trips:
        for a, t in entered.items():
            for b, u in entered.items():
                if t < u:
                    took.setdefault((*a, *b), []).append((u - t).total_seconds() / 60)
    got = area_travel_times(spark.createDataFrame(pings, "device_id string, timestamp timestamp, latitude double, longitude double")).collect()
    assert len(got) == len(took) and any(len(t) % 2 == 0 for t in took.values())
    for r in got:
        times = took[tuple(r)[:4]]
        assert r.trips == len(times)
        assert math.isclose(r.fastest_minutes, min(times)) and math.isclose(r.median_minutes, statistics.median(times))
