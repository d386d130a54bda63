"""A plain-Python model of the feed rules, used to check the Spark jobs row by row.

It reads the same Parquet tables with PyArrow and applies the parsing and
labelling rules one message at a time, the slow and obvious way.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$")
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
DECIMAL_TEXT = re.compile(r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|nan|inf|infinity)$", re.I)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
REQUIRED = ("bus_id", "driver_id", "next_station", "timestamp", "lat", "lon", "speed_kmh", "acceleration_ms2")


def rows(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def text(b):
    return None if b is None else b.decode("utf-8", "replace")


def parse_instant(s):
    if not isinstance(s, str):
        return None
    m = ISO.match(s)
    if not m:
        return None
    date, time, _, zone = m.groups()
    try:
        t = dt.datetime.fromisoformat(f"{date}T{time}{zone or '+00:00'}".replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc)


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def load_obj(value):
    t = text(value)
    if t is None:
        return None
    try:
        obj = json.loads(t)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def lenient(value) -> dict:
    obj = load_obj(value)
    out = dict.fromkeys(
        ["event_id", "bus_id", "driver_id", "next_station", "event_ts", "lat", "lon", "speed_kmh", "acceleration_ms2", "ingestion_ts"]
    )
    if obj is None:
        return out

    def exact_int(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX else None

    out["event_id"] = obj.get("event_id") if isinstance(obj.get("event_id"), str) else None
    for f in ("bus_id", "driver_id", "next_station"):
        out[f] = exact_int(obj.get(f))
    for f in ("lat", "lon", "speed_kmh", "acceleration_ms2"):
        v = obj.get(f)
        out[f] = float(v) if is_num(v) else None
    out["event_ts"] = parse_instant(obj.get("timestamp"))
    out["ingestion_ts"] = parse_instant(obj.get("ingestion_ts"))
    return out


def coerce_id(v):
    if is_num(v):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        n = int(v)
    elif isinstance(v, str) and INT_TEXT.match(v.strip()):
        n = int(v.strip())
    else:
        return None
    return n if INT_MIN <= n <= INT_MAX else None


def coerce_measure(v):
    if is_num(v):
        return float(v)
    if isinstance(v, str) and DECIMAL_TEXT.match(v.strip()):
        return float(v.strip())
    return None


def strict(value, n_stations: int) -> tuple[str | None, dict]:
    """(reason, coerced fields); reason is None when accepted."""
    obj = load_obj(value)
    if obj is None:
        return "not_object", {}
    if any(obj.get(f) is None for f in REQUIRED):
        return "missing_field", {}
    bus, drv = coerce_id(obj["bus_id"]), coerce_id(obj["driver_id"])
    if bus is None or drv is None:
        return "bad_id", {}
    ns = obj["next_station"]
    if not (isinstance(ns, int) and not isinstance(ns, bool) and 0 <= ns < n_stations):
        return "bad_station", {}
    lat = float(obj["lat"]) if is_num(obj["lat"]) else None
    lon = float(obj["lon"]) if is_num(obj["lon"]) else None
    speed, accel = coerce_measure(obj["speed_kmh"]), coerce_measure(obj["acceleration_ms2"])
    if None in (lat, lon, speed, accel):
        return "bad_number", {}
    ts = parse_instant(obj["timestamp"])
    if ts is None:
        return "bad_timestamp", {}
    eid = obj.get("event_id") if isinstance(obj.get("event_id"), str) else None
    return None, dict(
        event_id=eid, bus_id=bus, driver_id=drv, next_station=ns, event_ts=ts,
        lat=lat, lon=lon, speed_kmh=speed, acceleration_ms2=accel,
    )


def stations(base: str) -> list[dict]:
    docs = rows(base, "route_docs")
    body = max(docs, key=lambda r: r["version"])["body"]
    return json.loads(body)


def e6(x):
    if x is None or not math.isfinite(x):
        return None
    return round(x * 1_000_000)


def label(ev: dict, st: dict) -> str:
    pts = [(st["lat"], st["lon"])] + [(p["lat"], p["lon"]) for p in st.get("previous") or []]
    keys = {(e6(a), e6(b)) for a, b in pts}
    pos = (e6(ev["lat"]), e6(ev["lon"]))
    if None in pos or pos not in keys:
        return "OFF_ROUTE"
    speed, accel = ev["speed_kmh"], ev["acceleration_ms2"]
    if not math.isnan(speed) and speed > float(st["max_speed"]):
        return "OVERSPEED"
    if not math.isnan(accel) and accel < -3.0:
        return "HARSH_BRAKE"
    return "NORMAL"


def classified(base: str) -> dict[tuple, dict]:
    """Accepted, labelled events keyed by (topic, partition, offset)."""
    route = stations(base)
    out = {}
    for r in rows(base, "bus_messages"):
        reason, ev = strict(r["value"], len(route))
        if reason is None:
            ev["event_type"] = label(ev, route[ev["next_station"]])
            ev["broker_ts"] = r["timestamp"]
            out[(r["topic"], r["partition"], r["offset"])] = ev
    return out


def silver_kept(ev: dict) -> bool:
    if None in (ev["event_id"], ev["bus_id"], ev["lat"], ev["lon"], ev["event_ts"]):
        return False
    if math.isnan(ev["lat"]) or not -90 <= ev["lat"] <= 90:
        return False
    if math.isnan(ev["lon"]) or not -180 <= ev["lon"] <= 180:
        return False
    s = ev["speed_kmh"]
    return s is not None and (math.isnan(s) or s >= 0)


def py_round2(x):
    return x if x is None or not math.isfinite(x) else round(x, 2)
