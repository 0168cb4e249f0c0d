import datetime as dt
import math

import pytest

from fleetlake.functions.geo import EARTH_RADIUS_KM
from fleetlake.plans import analytics
from tests.compare import assert_same_rows
from tests.python_feeds import by_device, feed_rows, messages, pings, seconds

DIRS = ["small", "odd"]


def _collect(df):
    return [tuple(r) for r in df.collect()]


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("d", DIRS)
def test_tick_gap_check(spark, request, d):
    root = request.getfixturevalue(d)
    want = []
    for dev, rs in by_device(pings(root)).items():
        gaps = [seconds(b["timestamp"], a["timestamp"]) for a, b in zip(rs, rs[1:])]
        want.append((dev, len(gaps), min(gaps) if gaps else None, max(gaps) if gaps else None,
                     sum(gaps) / len(gaps) if gaps else None, sum(g > 120 for g in gaps)))
    assert_same_rows(_collect(analytics.tick_gap_check(spark, root)), want, rel=1e-9)


@pytest.mark.parametrize("d", DIRS)
def test_device_trip_summary(spark, request, d):
    root = request.getfixturevalue(d)
    want = []
    for dev, rs in by_device(pings(root)).items():
        pos = [(r["latitude"], r["longitude"]) for r in rs
               if r["latitude"] is not None and r["longitude"] is not None]
        dist = sum(_hav(a, b) for a, b in zip(pos, pos[1:]))
        sp = [r["speed"] for r in rs if r["speed"] is not None]
        want.append((dev, rs[0]["timestamp"], rs[-1]["timestamp"], len(rs), dist,
                     sum(sp) / len(sp) if sp else None, max(sp) if sp else None))
    assert_same_rows(_collect(analytics.device_trip_summary(spark, root)), want, rel=1e-9)


@pytest.mark.parametrize("d", DIRS)
def test_latest_device_position(spark, request, d):
    root = request.getfixturevalue(d)
    want = [(dev, rs[-1]["timestamp"], rs[-1]["latitude"], rs[-1]["longitude"], rs[-1]["speed"])
            for dev, rs in by_device(pings(root)).items()]
    assert_same_rows(_collect(analytics.latest_device_position(spark, root)), want, rel=1e-7)


@pytest.mark.parametrize("d", DIRS)
def test_device_sessions(spark, request, d):
    root = request.getfixturevalue(d)
    want = []
    for dev, rs in by_device(pings(root)).items():
        start = prev = rs[0]["timestamp"]
        n = 1
        for r in rs[1:]:
            if seconds(r["timestamp"], prev) > 600:
                want.append((dev, start, prev, n))
                start, n = r["timestamp"], 0
            prev = r["timestamp"]
            n += 1
        want.append((dev, start, prev, n))
    assert_same_rows(_collect(analytics.device_sessions(spark, root)), want)


@pytest.mark.parametrize("d", DIRS)
def test_vehicle_density_grid(spark, request, d):
    root = request.getfixturevalue(d)
    cells = {}
    for r in pings(root):
        if r["latitude"] is None or r["longitude"] is None:
            continue
        k = (math.floor(r["latitude"] * 100), math.floor(r["longitude"] * 100),
             r["timestamp"].replace(minute=0, second=0, microsecond=0))
        cells.setdefault(k, []).append(r["device_id"])
    want = [(*k, len(v), len(set(v))) for k, v in cells.items()]
    assert_same_rows(_collect(analytics.vehicle_density_grid(spark, root)), want)


@pytest.mark.parametrize("d", DIRS)
def test_late_message_report(spark, request, d):
    root = request.getfixturevalue(d)
    want = []
    for f in ["vehicle", "gps", "traffic", "weather", "emergency"]:
        rows = [(r["_broker_ts"], r["timestamp"]) for r in feed_rows(root, f, "declared")
                if r["timestamp"] is not None]
        late, worst = 0, None
        for bt, et in rows:
            earlier = [e for b, e in rows if b < bt]
            if earlier:
                wm = max(earlier) - dt.timedelta(minutes=2)
                if et < wm:
                    late += 1
                    worst = max(worst or 0.0, seconds(wm, et))
        if rows:
            want.append((f"{f}_topic", len(rows), late, worst))
    assert_same_rows(_collect(analytics.late_message_report(spark, root)), want, rel=1e-9)


@pytest.mark.parametrize("d", DIRS)
def test_feed_lag_stats(spark, request, d):
    root = request.getfixturevalue(d)
    want = []
    for f in ["vehicle", "gps", "traffic", "weather", "emergency"]:
        lags = sorted(seconds(r["_broker_ts"], r["timestamp"])
                      for r in feed_rows(root, f, "declared") if r["timestamp"] is not None)
        if not lags:
            continue
        n = len(lags)
        want.append((f"{f}_topic", n, lags[0], lags[-1], sum(lags) / n,
                     lags[math.ceil(0.5 * n) - 1], lags[math.ceil(0.95 * n) - 1]))
    assert_same_rows(_collect(analytics.feed_lag_stats(spark, root)), want, rel=1e-9)


@pytest.mark.parametrize("d", DIRS)
def test_tick_completeness(spark, request, d):
    root = request.getfixturevalue(d)
    names = ["vehicle", "gps", "traffic", "weather", "emergency"]
    present = {}
    for i, f in enumerate(names):
        for r in feed_rows(root, f, "declared"):
            if r["device_id"] is not None and r["timestamp"] is not None:
                present.setdefault((r["device_id"], r["timestamp"]), set()).add(f)
    devs = {}
    for (dev, _), fs in present.items():
        devs.setdefault(dev, []).append(fs)
    want = [(dev, len(t), sum(len(fs) == 5 for fs in t),
             *[sum(n not in fs for fs in t) for n in names]) for dev, t in devs.items()]
    assert_same_rows(_collect(analytics.tick_completeness(spark, root)), want)


@pytest.mark.parametrize("d", DIRS)
def test_incident_counts_rollup(spark, request, d):
    root = request.getfixturevalue(d)
    from collections import Counter
    rows = []
    for r in feed_rows(root, "emergency", "complete"):
        s = r["severity"]
        if s is not None:
            s = s.strip()
            s = {"low": "Low", "medium": "Medium", "high": "High"}.get(s.lower(), s)
        rows.append((r["type"], s, r["status"]))
    want = [(0, *k, n) for k, n in Counter(rows).items()]
    want += [(1, *k, None, n) for k, n in Counter(r[:2] for r in rows).items()]
    want += [(2, k, None, None, n) for (k,), n in Counter(r[:1] for r in rows).items()]
    want += [(3, None, None, None, len(rows))]
    assert_same_rows(_collect(analytics.incident_counts_rollup(spark, root)), want)


@pytest.mark.parametrize("d", DIRS)
def test_top_devices_and_cameras(spark, request, d):
    root = request.getfixturevalue(d)
    ids = {}
    for r in feed_rows(root, "emergency", "complete"):
        if r["device_id"] is not None and r["id"] is not None:
            ids.setdefault(r["device_id"], set()).add(r["id"])
    ranked = sorted(ids.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:10]
    want = [(i + 1, dev, len(s)) for i, (dev, s) in enumerate(ranked)]
    assert _collect(analytics.top_devices_by_incidents(spark, root).orderBy("rank")) == want
    cams = {}
    for r in feed_rows(root, "traffic", "declared"):
        cams.setdefault(r["camera_id"], []).append(r)
    want = []
    for cam, rs in cams.items():
        ts = [r["timestamp"] for r in rs if r["timestamp"] is not None]
        want.append((cam, len(rs), len({r["id"] for r in rs if r["id"] is not None}),
                     len({r["device_id"] for r in rs if r["device_id"] is not None}),
                     min(ts) if ts else None, max(ts) if ts else None))
    assert_same_rows(_collect(analytics.camera_record_counts(spark, root)), want)


@pytest.mark.parametrize("d", DIRS)
def test_device_id_checks(spark, request, d):
    import re
    root = request.getfixturevalue(d)
    from collections import Counter
    counts = Counter()
    seen = {}
    for f in ["vehicle", "gps", "traffic", "weather", "emergency"]:
        for r in feed_rows(root, f, "declared"):
            if r["device_id"] is not None:
                counts[r["device_id"]] += 1
                if r["timestamp"] is not None:
                    seen.setdefault(r["device_id"], []).append(r["timestamp"])
    norm = {k: re.sub(r"^\s+|\s+$", "", k).upper() for k in counts}
    groups = Counter(norm.values())
    want = [(norm[k], k, n) for k, n in counts.items() if groups[norm[k]] > 1]
    assert_same_rows(_collect(analytics.device_id_variants(spark, root)), want)
    import duckdb
    routed = {r[0] for r in duckdb.connect().execute(
        f"SELECT device_id FROM '{root}/routes.parquet'").fetchall()}
    want = [(k, n, min(seen[k]) if k in seen else None, max(seen[k]) if k in seen else None)
            for k, n in counts.items() if k not in routed]
    assert_same_rows(_collect(analytics.unregistered_devices(spark, root)), want)


@pytest.mark.parametrize("d", DIRS)
def test_weather_windows_and_incidents(spark, request, d):
    root = request.getfixturevalue(d)
    w = [r for r in feed_rows(root, "weather", "complete") if r["timestamp"] is not None]
    groups = {}
    for r in w:
        k = (r["timestamp"].replace(minute=0, second=0, microsecond=0), r["condition"])
        groups.setdefault(k, []).append(r)

    def avg(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    want = []
    for (start, cond), rs in groups.items():
        pr = [r["precipitation_mm"] for r in rs if r["precipitation_mm"] is not None]
        aq = [r["air_quality_index"] for r in rs if r["air_quality_index"] is not None]
        want.append((start, start + dt.timedelta(hours=1), cond, len(rs),
                     avg([r["temperature_celsius"] for r in rs]),
                     avg([r["humidity_percent"] for r in rs]),
                     sum(pr) if pr else None, max(aq) if aq else None))
    assert_same_rows(_collect(analytics.weather_hourly_by_condition(spark, root)), want,
                     rel=1e-9)
    cond_at = {}
    for r in feed_rows(root, "weather", "complete"):
        if r["device_id"] is not None and r["timestamp"] is not None:
            cond_at.setdefault((r["device_id"], r["timestamp"]), set()).add(r["condition"])
    pairs = {}
    for r in feed_rows(root, "emergency", "complete"):
        if r["id"] is None:
            continue
        conds = cond_at.get((r["device_id"], r["timestamp"]), {None}) \
            if r["device_id"] is not None and r["timestamp"] is not None else {None}
        for c in conds:
            pairs.setdefault((c, r["type"]), set()).add(r["id"])
    want = [(c, t, len(s)) for (c, t), s in pairs.items()]
    assert_same_rows(_collect(analytics.incidents_by_weather_condition(spark, root)), want)


@pytest.mark.parametrize("d", DIRS)
def test_air_quality_sliding_windows(spark, request, d):
    root = request.getfixturevalue(d)
    groups = {}
    for r in feed_rows(root, "weather", "complete"):
        if r["device_id"] is None or r["timestamp"] is None:
            continue
        t = r["timestamp"]
        base = t.replace(second=0, microsecond=0, minute=t.minute - t.minute % 5)
        for s in (base, base - dt.timedelta(minutes=5)):
            groups.setdefault((r["device_id"], s), []).append(r["air_quality_index"])
    want = []
    for (dev, s), xs in groups.items():
        vals = [x for x in xs if x is not None]
        want.append((dev, s, s + dt.timedelta(minutes=10), len(xs),
                     sum(vals) / len(vals) if vals else None))
    assert_same_rows(_collect(analytics.air_quality_sliding_windows(spark, root)), want, rel=1e-9)


@pytest.mark.parametrize("d", DIRS)
def test_delivery_and_volume_laws(spark, request, d):
    root = request.getfixturevalue(d)
    total = len(messages(root))
    assert analytics.delivery_summary(spark, root).groupBy().sum("messages").first()[0] == total
    assert analytics.dedup_resent_messages(spark, root).groupBy().sum("copies").first()[0] == total


@pytest.mark.parametrize("d", DIRS)
def test_join_feeds_counts(spark, request, d):
    root = request.getfixturevalue(d)
    from collections import Counter
    counts = {}
    for f in ["vehicle", "gps", "traffic", "weather", "emergency"]:
        counts[f] = Counter((r["device_id"], r["timestamp"]) for r in feed_rows(root, f, "complete")
                            if r["device_id"] is not None and r["timestamp"] is not None)
    want = sum(math.prod(counts[f][k] for f in counts) for k in counts["vehicle"])
    assert analytics.join_feeds(spark, root).count() == want


@pytest.mark.parametrize("d", DIRS)
def test_reading_range_and_null_profile(spark, request, d):
    root = request.getfixturevalue(d)
    from fleetlake.operators.quality import READING_RANGES
    import numpy as np
    profile = {"vehicle": "complete", "gps": "declared", "weather": "complete"}
    want = []
    for feed, field, lo, hi in READING_RANGES:
        vals = [r[field] for r in feed_rows(root, feed, profile[feed]) if r[field] is not None]
        want.append((feed, field, len(vals), sum(v < np.float32(lo) for v in vals),
                     sum(math.isnan(v) or v > np.float32(hi) for v in vals)))
    assert_same_rows(_collect(analytics.reading_range_check(spark, root)), want)
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count)
           for r in analytics.column_null_profile(spark, root).collect()}
    for f in ["vehicle", "gps", "traffic", "weather", "emergency"]:
        rows = feed_rows(root, f, "declared")
        for c in [k for k in rows[0] if not k.startswith("_")]:
            assert got[(f"{f}_data", c)] == (len(rows), sum(r[c] is None for r in rows))


@pytest.mark.parametrize("d", DIRS)
def test_approximations_within_bounds(spark, request, d):
    root = request.getfixturevalue(d)
    est = {(r.topic, r.hour_start): r.devices_estimate
           for r in analytics.approx_distinct_devices_hourly(spark, root).collect()}
    exact = {}
    for f in ["vehicle", "gps", "traffic", "weather", "emergency"]:
        for r in feed_rows(root, f, "declared"):
            if r["device_id"] is not None and r["timestamp"] is not None:
                k = (f"{f}_topic", r["timestamp"].replace(minute=0, second=0, microsecond=0))
                exact.setdefault(k, set()).add(r["device_id"])
    assert set(est) == set(exact)
    for k, devs in exact.items():
        assert abs(est[k] - len(devs)) <= 0.05 * len(devs)
    q = {r.device_id: r for r in analytics.approx_speed_quantiles(spark, root).collect()}
    for dev, rs in by_device(pings(root)).items():
        sp = sorted(r["speed"] for r in rs if r["speed"] is not None)
        if not sp:
            assert dev not in q
            continue
        n = len(sp)
        assert q[dev].readings == n
        for p, got in ((0.5, q[dev].speed_p50), (0.9, q[dev].speed_p90)):
            ranks = [i + 1 for i, v in enumerate(sp) if v == got]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("d", DIRS)
def test_device_daily_summary(spark, request, d):
    root = request.getfixturevalue(d)
    days = {}

    def slot(dev, ts):
        return days.setdefault((dev, ts.date()), {"p": [], "w": [], "i": set()})

    for r in pings(root):
        slot(r["device_id"], r["timestamp"])["p"].append(r["speed"])
    for r in feed_rows(root, "weather", "complete"):
        if r["device_id"] is not None and r["timestamp"] is not None:
            slot(r["device_id"], r["timestamp"])["w"].append(r["temperature_celsius"])
    for r in feed_rows(root, "emergency", "complete"):
        if r["device_id"] is not None and r["timestamp"] is not None:
            s = slot(r["device_id"], r["timestamp"])
            if r["id"] is not None:
                s["i"].add(r["id"])

    def avg(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    want = [(dev, day, len(s["p"]), avg(s["p"]), len(s["w"]), avg(s["w"]), len(s["i"]))
            for (dev, day), s in days.items()]
    got = [(r[0], r[1], *r[2:]) for r in _collect(analytics.device_daily_summary(spark, root))]
    assert_same_rows(got, want, rel=1e-9)


@pytest.mark.parametrize("d", DIRS)
def test_audit_feed_contract(spark, request, d):
    import json
    from fleetlake.feeds import FEEDS
    from fleetlake.plans import audit as audit_plans
    from tests.reference_parse import parse_time

    def num(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    checks = {"number": num,
              "integer": lambda v: isinstance(v, int) and not isinstance(v, bool),
              "position": lambda v: isinstance(v, list) and len(v) == 2 and all(num(x) for x in v),
              "timestamp": lambda v: parse_time(v) is not None,
              "string": lambda v: isinstance(v, str)}
    root = request.getfixturevalue(d)
    want = {}
    for topic, p, o, _, _, v in messages(root):
        feed = next((f for f in FEEDS if f.topic == topic), None)
        if feed is None:
            continue
        if v is None or len(v) == 0:
            want[(topic, p, o)] = ("no_value", [])
            continue
        try:
            obj = json.loads(v.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            obj = None
        if not isinstance(obj, dict):
            want[(topic, p, o)] = ("unparseable", [])
            continue
        kinds = dict(feed.key_types)
        probs = set()
        for k in feed.producer_keys:
            if obj.get(k) is None:
                probs.add(f"missing:{k}")
            elif not checks[kinds.get(k, "string")](obj[k]):
                probs.add(f"type:{k}")
        probs |= {f"unknown:{k}" for k in obj if k not in feed.producer_keys}
        want[(topic, p, o)] = ("valid" if not probs else "invalid", sorted(probs))
    got = {(r.topic, r.partition, r.offset): (r.status, list(r.problems))
           for r in audit_plans.audit_feed_contract(spark, root).collect()}
    assert got == want
