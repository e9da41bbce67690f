"""An independent, plain-Python statement of the feed record rules, used to check the
Spark loaders file by file."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from zoneinfo import ZoneInfo

WS = "[ \t\n\r\f\v]*"
INT_TEXT = re.compile(f"^{WS}([+-]?[0-9]+){WS}$")
DEC_TEXT = re.compile(
    f"^{WS}([+-]?(?:(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))){WS}$"
)
MIN_MS, MAX_MS = -62135596800000, 253402300799999
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def parse_array(content):
    """The list of elements, or None when the content is not one JSON array."""
    try:
        v = json.loads(content, parse_constant=_no_constants)
    except (ValueError, _Bad):
        return None
    return v if isinstance(v, list) else None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def integer(v):
    if _is_number(v):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        return int(v)
    if isinstance(v, str):
        m = INT_TEXT.match(v)
        return int(m.group(1)) if m else None
    return None


def decimal_comma(v):
    if not isinstance(v, str):
        return None
    m = DEC_TEXT.match(v.replace(",", "."))
    return float(m.group(1)) if m else None


def local_time(ms, tz):
    if ms is None or not (MIN_MS <= ms <= MAX_MS):
        return None
    t = EPOCH + dt.timedelta(milliseconds=ms)
    return t.astimezone(ZoneInfo(tz)).replace(tzinfo=None)


def strict(rec, tz="America/Sao_Paulo"):
    """(reason, row): reason is None for an accepted record."""
    if not isinstance(rec, dict):
        return "not_object", None
    for key in ("ordem", "linha"):
        if key not in rec:
            return key, None
    speed = integer(rec.get("velocidade"))
    if speed is None:
        return "velocidade", None
    lat = decimal_comma(rec.get("latitude"))
    if lat is None:
        return "latitude", None
    lon = decimal_comma(rec.get("longitude"))
    if lon is None:
        return "longitude", None
    ts = local_time(integer(rec.get("datahoraservidor")), tz)
    if ts is None:
        return "datahoraservidor", None

    def text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)

    return None, (text(rec["ordem"]), text(rec["linha"]), float(speed), ts, lon, lat)


def lenient(rec, tz="America/Sao_Paulo"):
    """The lake row (latitude, longitude, datahora) or None when the record is dropped."""
    if not isinstance(rec, dict):
        return None
    lat, lon = decimal_comma(rec.get("latitude")), decimal_comma(rec.get("longitude"))
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        return None
    ts = local_time(integer(rec.get("datahoraservidor")), tz)
    if ts is None:
        return None
    return lat, lon, ts
