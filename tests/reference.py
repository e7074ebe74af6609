"""Plain-Python statements of the decoding rules, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re

NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
FIELDS = ["CityName", "Temperature", "Humidity", "CreationTime"]


class _Pairs(list):
    pass


class _Number(str):
    pass


def _dump(v) -> str:
    """Compact JSON of a parsed value, numbers as written."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _Number):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, _Pairs):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(x) for k, x in v) + "}"
    return "[" + ",".join(_dump(x) for x in v) + "]"


def _text(v):
    """A JSON value as text, the way a string-valued map holds it."""
    if v is None:
        return None
    if isinstance(v, _Number):
        return str(v)
    if isinstance(v, str) and not isinstance(v, _Number):
        return v
    return _dump(v)


def decode_message(value: bytes | None, by: str = "position"):
    """(reason, CityName, Temperature, Humidity, CreationTime) of one topic value."""
    if value is None:
        return ("null_value", None, None, None, None)
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_utf8", None, None, None, None)
    try:
        doc = json.loads(text, object_pairs_hook=_Pairs, parse_float=_Number, parse_int=_Number,
                         parse_constant=_Number)
    except ValueError:
        return ("bad_json", None, None, None, None)
    if not isinstance(doc, _Pairs):
        return ("bad_json", None, None, None, None)
    keys = [k for k, _ in doc]
    if by == "name among others":
        if any(keys.count(f) != 1 for f in FIELDS):
            return ("bad_shape", None, None, None, None)
    elif len(keys) != 4 or len(set(keys)) != 4:
        return ("bad_shape", None, None, None, None)
    if by != "position":
        if by == "name" and set(keys) != set(FIELDS):
            return ("bad_shape", None, None, None, None)
        d = dict(doc)
        raw = [d[f] for f in FIELDS]
    else:
        raw = [v for _, v in doc]
    city, temp, hum, time = (_text(v) for v in raw)
    t = h = ct = None
    ok = True
    if temp is not None:
        if NUMERIC.match(temp) and math.isfinite(float(temp)):
            t = float(temp)
        else:
            ok = False
    if hum is not None:
        h = None
        if NUMERIC.match(hum):
            r = decimal.Decimal(hum.strip()).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
            if -2**31 <= r < 2**31:
                h = int(r)
        ok = ok and h is not None
    if time is not None:
        try:
            ct = dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S") if TIME.match(time) else None
        except ValueError:
            ct = None
        ok = ok and ct is not None
    if city is not None and len(city) > 255:
        ok = False
    if not ok:
        return ("bad_value", None, None, None, None)
    return (None, city, t, h, ct)


def _strict_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def classify_response(body: str | None):
    """(reason, CityName, Temperature, Humidity) of one landed API response."""
    if body is None:
        return ("no_response", None, None, None)
    try:
        doc = json.loads(body, object_pairs_hook=_strict_pairs, parse_constant=_no_constants)
    except ValueError:
        return ("bad_json", None, None, None)
    if not isinstance(doc, dict):
        return ("bad_json", None, None, None)
    main = doc.get("main")
    if "name" not in doc or not isinstance(main, dict) or "temp" not in main or "humidity" not in main:
        return ("bad_shape", None, None, None)
    t, h = main["temp"], main["humidity"]
    if t is not None and (isinstance(t, bool) or not isinstance(t, (int, float))):
        return ("bad_value", None, None, None)
    if h is not None:
        if isinstance(h, bool) or not isinstance(h, (int, float)):
            return ("bad_value", None, None, None)
        if isinstance(h, float) and not h.is_integer():
            return ("bad_value", None, None, None)
        if not -2**31 <= int(h) < 2**31:
            return ("bad_value", None, None, None)
    name = doc["name"]
    return (None, name if (name is None or isinstance(name, str)) else json.dumps(name),
            None if t is None else float(t), None if h is None else int(h))
