"""Parsed feeds and pings computed in plain Python from the raw broker log (test oracle)."""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

import duckdb

from fleetlake.feeds import FEEDS
from tests.reference_parse import ddl_columns, parse


@lru_cache(maxsize=None)
def messages(root: str) -> tuple:
    rows = duckdb.connect().execute(
        f"SELECT topic, \"partition\", \"offset\", \"timestamp\", key, value "
        f"FROM '{root}/feed_messages.parquet'").fetchall()
    out = []
    for t, p, o, ts, k, v in rows:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append((t, p, o, ts, None if k is None else bytes(k), None if v is None else bytes(v)))
    return tuple(out)


@lru_cache(maxsize=None)
def feed_rows(root: str, feed: str, profile: str) -> tuple:
    f = next(x for x in FEEDS if x.name == feed)
    cols = ddl_columns(f.schema_ddl(profile))
    out = []
    for t, p, o, ts, k, v in messages(root):
        if t == f.topic:
            r = parse(v, cols, profile == "complete" and f.has_location)
            r["_broker_ts"], r["_partition"], r["_offset"] = ts, p, o
            out.append(r)
    return tuple(out)


def _id_key(r):
    return (r["id"] is None, r["id"] or "", tuple(str(r.get(c)) for c in sorted(r)))


@lru_cache(maxsize=None)
def pings(root: str) -> tuple:
    best = {}
    for r in feed_rows(root, "vehicle", "complete"):
        if r["device_id"] is None or r["timestamp"] is None:
            continue
        k = (r["device_id"], r["timestamp"])
        if k not in best or _id_key(r) < _id_key(best[k]):
            best[k] = r
    return tuple(sorted(best.values(), key=lambda r: (r["device_id"], r["timestamp"])))


def by_device(rows) -> dict:
    out = {}
    for r in rows:
        out.setdefault(r["device_id"], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r["timestamp"])
    return out


def seconds(a: dt.datetime, b: dt.datetime) -> float:
    return (a - b) / dt.timedelta(microseconds=1) / 1e6
