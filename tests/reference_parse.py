"""A plain-Python statement of the payload parsing rules, used as a test oracle."""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np

_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?"
                 r"(Z|[+-]\d{2}:\d{2})?$")


def _reject(_):
    raise ValueError("non-standard number")


def load_object(value: bytes | None):
    if value is None or len(value) == 0:
        return None
    try:
        o = json.loads(bytes(value).decode("utf-8"), parse_constant=_reject)
    except (ValueError, UnicodeDecodeError):
        return None
    return o if isinstance(o, dict) else None


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_time(v, zone=dt.timezone.utc):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime.fromtimestamp(v, dt.timezone.utc).replace(tzinfo=None)
    if not isinstance(v, str):
        return None
    m = _TS.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    us = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), us)
    except ValueError:
        return None
    if off is None:
        t = t.replace(tzinfo=zone)
    elif off == "Z":
        t = t.replace(tzinfo=dt.timezone.utc)
    else:
        sign = 1 if off[0] == "+" else -1
        t = t.replace(tzinfo=dt.timezone(sign * dt.timedelta(hours=int(off[1:3]),
                                                             minutes=int(off[4:6]))))
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def field(o: dict | None, name: str, kind: str):
    if o is None or name not in o or o[name] is None:
        return None
    v = o[name]
    if kind == "string":
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    if kind == "float":
        return float(np.float32(v)) if _num(v) else None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
    if kind == "timestamp":
        return parse_time(v)
    raise ValueError(kind)


def position(text):
    if text is None:
        return None, None
    try:
        a = json.loads(text, parse_constant=_reject)
    except ValueError:
        return None, None
    if not isinstance(a, list) or not all(x is None or _num(x) for x in a):
        return None, None
    lat = float(a[0]) if len(a) > 0 and a[0] is not None else None
    lon = float(a[1]) if len(a) > 1 and a[1] is not None else None
    return lat, lon


def parse(value: bytes | None, columns: list[tuple[str, str]], decode_position: bool) -> dict:
    o = load_object(value)
    row = {name: field(o, name, kind) for name, kind in columns}
    if decode_position:
        row["latitude"], row["longitude"] = position(row.get("location"))
    return row


def ddl_columns(ddl: str) -> list[tuple[str, str]]:
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split()
        out.append((name, {"string": "string", "float": "float", "int": "int",
                           "timestamp": "timestamp"}[typ]))
    return out
