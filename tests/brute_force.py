"""Plain-Python statements of the query rules, used as test oracles.

Everything here works row by row on Python objects read with pyarrow; none
of it shares code with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1
INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1
ABSENT = object()

# Java's Character.isWhitespace set (what String.isBlank tests).
JAVA_WHITESPACE = set(
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH) // dt.timedelta(milliseconds=1)


def wrap(n: int) -> int:
    return (n + (1 << 63)) % (1 << 64) - (1 << 63)


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _reject_constant(name):
    raise ValueError(name)


def parse_object(value):
    """The JSON object a value holds (last duplicate key wins), else None."""
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_constant=_reject_constant, parse_float=Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def is_number(x) -> bool:
    return isinstance(x, (int, Decimal)) and not isinstance(x, bool)


def scalar_text(x):
    if x is ABSENT or x is None or isinstance(x, (dict, list)):
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, str):
        return x
    return str(x)


def string_only(x):
    return x if isinstance(x, str) else None


def number(x):
    """A JSON number or a string holding a number, as float."""
    if is_number(x):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x.strip())
        except ValueError:
            return None
    return None


def json_number(x):
    return float(x) if is_number(x) else None


def whole(x, lo=LONG_MIN, hi=LONG_MAX):
    if is_number(x):
        if x == int(x) and lo <= int(x) <= hi:
            return int(x)
        return None
    if isinstance(x, str):
        s = x.strip()
        body = s[1:] if s[:1] in "+-" else s
        if body.isdigit() and body.isascii():
            v = int(s)
            return v if lo <= v <= hi else None
    return None


def json_whole(x, lo=LONG_MIN, hi=LONG_MAX):
    return whole(x, lo, hi) if is_number(x) else None


def lenient_long(x) -> int:
    """Quantity as the producers' JSON library reads it leniently."""
    if isinstance(x, bool):
        return int(x)
    if isinstance(x, int):
        return x if LONG_MIN <= x <= LONG_MAX else 0
    if isinstance(x, Decimal):
        t = int(x)
        return t if LONG_MIN <= t <= LONG_MAX else 0
    if isinstance(x, str):
        s = x.strip()
        body = s[1:] if s[:1] in "+-" else s
        if body.isdigit() and body.isascii():
            v = int(s)
            return v if LONG_MIN <= v <= LONG_MAX else 0
        try:
            f = float(s)
        except ValueError:
            return 0
        if math.isnan(f) or math.isinf(f):
            return 0
        t = int(f)
        return t if LONG_MIN <= t <= LONG_MAX else 0
    return 0


def is_blank(s: str) -> bool:
    return all(c in JAVA_WHITESPACE for c in s)


def present(obj, f) -> bool:
    return f in obj and obj[f] is not None


def compact(x) -> str:
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False, default=str)


# --- per-message verdicts ------------------------------------------------------

def product_sale(obj):
    """(name, quantity) of a valid sale, else None."""
    if obj is None:
        return None
    name = scalar_text(obj.get("product_name", ABSENT))
    qty = lenient_long(obj.get("quantity"))
    if name is None or is_blank(name) or qty <= 0:
        return None
    return name, qty


def country(obj):
    if obj is None or "country" not in obj:
        return None
    x = obj["country"]
    if x is None:
        return "null"
    if isinstance(x, (dict, list)):
        return ""
    return scalar_text(x)


PROFILE_FIELDS = ["customer_id", "first_name", "last_name", "email", "country", "city"]


def profile(obj):
    if obj is None or not all(present(obj, f) for f in PROFILE_FIELDS):
        return None
    return {f: compact(obj[f]) if not isinstance(obj[f], (bool, int, Decimal)) else scalar_text(obj[f]) for f in PROFILE_FIELDS}


def location(obj):
    if obj is None or not (present(obj, "latitude") and present(obj, "longitude")):
        return None
    return number(obj["latitude"]), number(obj["longitude"])


# --- whole queries -------------------------------------------------------------

def messages(data_dir: str, topic: str = "sale_messages") -> list[dict]:
    rows = distinct(read_rows(data_dir, topic))
    for r in rows:
        r["obj"] = parse_object(r["value"])
        r["record_ms"] = ms(r["timestamp"])
    return rows


def valid_sales(msgs):
    out = []
    for r in msgs:
        s = product_sale(r["obj"])
        if s:
            out.append({**r, "product_name": s[0], "quantity": s[1]})
    return out


def late_flags(sales):
    """Marks each valid sale with stream_time and late (per partition, offsets in order)."""
    by_part = defaultdict(list)
    for s in sales:
        by_part[s["partition"]].append(s)
    out = []
    for rows in by_part.values():
        clock = None
        for s in sorted(rows, key=lambda r: r["offset"]):
            ws = s["record_ms"] - s["record_ms"] % 60000
            late = clock is not None and ws + 60000 <= clock
            out.append({**s, "window_start": ws, "stream_time": clock, "late": late})
            clock = s["record_ms"] if clock is None else max(clock, s["record_ms"])
    return out


def window_sums(sales, size=60000, key="product_name"):
    acc = defaultdict(int)
    for s in sales:
        acc[(s["record_ms"] - s["record_ms"] % size, s[key])] += s["quantity"]
    return {k: wrap(v) for k, v in acc.items()}


def product_window_stream(msgs):
    kept = [s for s in late_flags(valid_sales(msgs)) if not s["late"]]
    return window_sums(kept)


def country_counts(msgs):
    acc = defaultdict(int)
    for r in msgs:
        c = country(r["obj"])
        if c is not None:
            acc[c] += 1
    return dict(acc)


def latest(rows, key, fields, order=("record_ms", "partition", "offset")):
    """Per key, each field's latest non-null value in write order."""
    out = {}
    for r in sorted(rows, key=lambda r: tuple(r[o] for o in order)):
        k = r[key] if isinstance(key, str) else tuple(r[x] for x in key)
        cur = out.setdefault(k, {f: None for f in fields})
        for f in fields:
            if r[f] is not None:
                cur[f] = r[f]
    return out


def normalize_country(t: str) -> str:
    return unicodedata.normalize("NFKC", t).strip().lower()
