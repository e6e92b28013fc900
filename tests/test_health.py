"""Topic-health queries: DuckDB oracle SQL where SQL states the answer, the
plain-Python rules elsewhere."""

from __future__ import annotations

import math
from collections import Counter

import brute_force as bf
import duckdb
import pytest

from salesflow.operators import diagnostics
from salesflow.plans import health_queries as q


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW sale_messages AS SELECT * FROM read_parquet('{data_dir}/sale_messages.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "tzinfo") and v is not None and hasattr(v, "timestamp"):
                v = bf.ms(v)
            if isinstance(v, float):
                v = round(v, 9)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("redelivered_messages", diagnostics.REDELIVERED_MESSAGES_SQL),
        ("partition_offset_gaps", diagnostics.PARTITION_OFFSET_GAPS_SQL),
        ("message_rate_per_minute", diagnostics.MESSAGE_RATE_PER_MINUTE_SQL),
        ("partition_lateness", diagnostics.PARTITION_LATENESS_SQL),
        ("hot_keys", diagnostics.HOT_KEYS_SQL),
    ],
)
def test_against_sql(spark, data_dir, name, sql):
    got = getattr(q, name)(spark, data_dir).collect()
    assert _norm(got) == _norm(_duck(data_dir, sql))


def test_clock_skew(spark, data_dir):
    per = {}
    for m in bf.messages(data_dir):
        obj = m["obj"]
        if obj is None:
            continue
        t = bf.json_whole(obj.get("timestamp"))
        if t is None:
            continue
        per.setdefault(m["partition"], []).append(m["record_ms"] - t)
    got = {r[0]: r[1:] for r in q.clock_skew_by_partition(spark, data_dir).collect()}
    assert set(got) == set(per)
    for p, skews in per.items():
        n, lo, hi, avg = got[p]
        assert (n, lo, hi) == (len(skews), min(skews), max(skews))
        assert math.isclose(avg, sum(skews) / len(skews), rel_tol=1e-9)


def test_key_mismatch(spark, data_dir):
    want = set()
    for m in bf.messages(data_dir):
        if m["obj"] is None:
            continue
        cid = bf.string_only(m["obj"].get("customer_id"))
        if m["key"] is None or cid is None or cid != m["key"]:
            want.add((m["partition"], m["offset"], m["key"], cid))
    assert set(tuple(r) for r in q.key_mismatch(spark, data_dir).collect()) == want


def test_redelivered_counts_raw_rows(spark, data_dir):
    raw = Counter((r["partition"], r["offset"]) for r in bf.read_rows(data_dir, "sale_messages"))
    got = {(r[0], r[1]): r[2] for r in q.redelivered_messages(spark, data_dir).collect()}
    assert got == {k: v for k, v in raw.items() if v > 1}
