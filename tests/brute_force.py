"""Row-by-row Python versions of the payload rules, used to check the Spark expressions.

They follow the rules as stated in the library's docstrings, one record at a time, with the
standard library's strict JSON parser. They are slow and only meant for small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

_WS = " \t\n\r"
_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\Z")
ABSENT = object()


def _reject_constant(name):
    raise ValueError(name)


def decode(data: bytes):
    """(text or None, parsed value or ABSENT when not exactly one JSON value)."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None, ABSENT
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return text, ABSENT
    return text, value


def kind(v) -> str | None:
    if v is ABSENT:
        return None
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def payload_kind(data: bytes) -> str:
    if len(data) == 0:
        return "empty"
    text, value = decode(data)
    if text is None:
        return "not_utf8"
    if value is ABSENT:
        return "not_json"
    return {"object": "object", "array": "array"}.get(kind(value), "scalar")


def time_value(v):
    k = kind(v)
    if k == "string" and _TIME.match(v):
        s = v.rstrip("Z").replace("T", " ")
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S"
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            return ABSENT
    if k == "integer" and abs(v) <= (2**63 - 1) // 1000:
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
    return ABSENT


def typed(name: str, v):
    """(typed value, fits) for one of the ten trip fields; absent and null give (None, True)."""
    k = kind(v)
    if k is None or k == "null":
        return None, True
    if name in ("trip_id",):
        ok = k == "integer" and -(2**63) <= v < 2**63
        return (v if ok else None), ok
    if name == "passenger_count":
        ok = k == "integer" and -(2**31) <= v < 2**31
        return (v if ok else None), ok
    if name in ("pickup_datetime", "dropoff_datetime"):
        t = time_value(v)
        return (None, False) if t is ABSENT else (t, True)
    ok = k in ("integer", "decimal")
    return (float(v) if ok else None), ok


TRIP_FIELDS = [
    "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "trip_id",
    "trip_distance", "passenger_count", "pickup_datetime", "dropoff_datetime", "total_amount",
]
HANDLER_ORDER = ["pickup_longitude", "pickup_latitude", "dropoff_latitude", "dropoff_longitude"]


def handler(data: bytes) -> tuple[str, str | None]:
    """(decision, reason) by the delivery handler's rule."""
    _, doc = decode(data)
    if not isinstance(doc, dict):
        return "error", "not_json"
    if "type" not in doc:
        return "error", "missing_field"
    if doc["type"] != "trip" or not isinstance(doc["type"], str):
        return "drop", None
    for name in HANDLER_ORDER:
        if name not in doc:
            return "error", "missing_field"
        v = doc[name]
        if (kind(v) in ("integer", "decimal") and v == 0) or v is False:
            return "drop", None
    if "trip_id" not in doc:
        return "error", "missing_field"
    return "keep", None


def convert(data: bytes):
    """The ten typed values, or None when a field is not of its kind."""
    _, doc = decode(data)
    out = {}
    for name in TRIP_FIELDS:
        value, ok = typed(name, doc.get(name, ABSENT))
        if not ok:
            return None
        out[name] = value
    return out


def sql_counted(data: bytes) -> bool:
    _, doc = decode(data)
    if not isinstance(doc, dict) or doc.get("type", ABSENT) != "trip" or not isinstance(doc.get("type"), str):
        return False
    for name in ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]:
        v = doc.get(name, ABSENT)
        if kind(v) not in ("integer", "decimal") or v == 0 or (isinstance(v, float) and math.isnan(v)):
            return False
    for name in TRIP_FIELDS:
        if name.endswith("_latitude") or name.endswith("_longitude"):
            continue
        if not typed(name, doc.get(name, ABSENT))[1]:
            return False
    return True


def land_outcome(data: bytes) -> tuple[str, str | None]:
    """('landed'|'dropped'|'error', reason)."""
    decision, reason = handler(data)
    if decision == "drop":
        return "dropped", None
    if decision == "error":
        return "error", reason
    return ("landed", None) if convert(data) is not None else ("error", "bad_value")


_DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def tick(data: bytes) -> tuple[str, str | None, float | None]:
    """(status, ticker text, price) as the ticker jobs read a tick payload."""
    _, doc = decode(data)
    if not isinstance(doc, dict) or "TICKER" not in doc:
        return "error", None, None
    t = doc["TICKER"]
    k = kind(t)
    if k == "string":
        ticker = t
    elif k == "null":
        ticker = "null"
    elif k == "integer":
        ticker = str(t)
    elif k == "decimal":
        ticker = repr(float(t)) if abs(t) >= 1e-3 and abs(t) < 1e7 else None
    elif k == "boolean":
        ticker = "true" if t else "false"
    else:
        ticker = ""
    if "PRICE" not in doc:
        return "no_price", ticker, None
    p = doc["PRICE"]
    pk = kind(p)
    if pk in ("integer", "decimal"):
        price = float(p)
    elif pk == "string" and _DECIMAL_TEXT.match(p.strip()):
        price = float(p.strip())
    elif p is True:
        price = 1.0
    else:
        price = 0.0
    return "ok", ticker, price


THROTTLED = "ServiceUnavailableException"


def b64(text: str | None) -> bytes | None:
    import base64
    import binascii

    if text is None:
        return None
    compact = re.sub(r"\s", "", text)
    if len(compact) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", compact):
        return None
    try:
        return base64.b64decode(compact, validate=True)
    except binascii.Error:
        return None


def deliver(batch: dict, faults: dict, retries: int = 3, seed: int = 35) -> list[tuple]:
    """Outcome rows of one batch row, by simulating the handler's sends."""
    rows = []
    kept = []
    for position, element in enumerate(batch["records"]):
        seq = element["kinesis"]["sequenceNumber"]
        data = b64(element["kinesis"]["data"])
        decision = "error" if data is None else handler(data)[0]
        trip_id = None
        if decision == "keep":
            _, doc = decode(data)
            v = doc.get("trip_id")
            trip_id = v if kind(v) == "integer" and -(2**63) <= v < 2**63 else None
            kept.append(position)
        rows.append([batch["batch_id"], position, seq, trip_id, {"drop": "dropped", "error": "error"}.get(decision), 0, 0.0, None])

    def code(position, attempt):
        return faults.get((batch["batch_id"], rows[position][2], attempt))

    if kept and all(code(p, 0) is not None for p in kept):
        for p in kept:
            rows[p][4:8] = ["failed", 1, 0.0, code(p, 0)]
        return [tuple(r) for r in rows]
    for p in kept:
        last = None
        for attempt in range(retries + 1):
            c = code(p, attempt)
            if c is None:
                rows[p][4:6] = ["delivered", attempt + 1]
                break
            last = c
            if c != THROTTLED:
                rows[p][4:6] = ["error", attempt + 1]
                break
        else:
            rows[p][4:6] = ["failed", retries + 1]
        rows[p][7] = last
        rows[p][6] = sum(2 * seed**n / 1000 for n in range(1, rows[p][5]))
    return [tuple(r) for r in rows]
