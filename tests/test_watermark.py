"""The watermark stream against its rule in plain Python."""

from __future__ import annotations

from collections import defaultdict

import brute_force as bf

from salesflow.plans import stream_queries as sq

HOUR, MINUTE = 3_600_000, 60_000


def test_watermark_window_stream(spark, odd_dir):
    msgs = bf.messages(odd_dir)
    clocks, arrival = {}, {}
    for m in sorted(msgs, key=lambda m: m["offset"]):
        clocks[m["partition"]] = max(clocks.get(m["partition"], 0), m["record_ms"])
        arrival[m["partition"], m["offset"]] = clocks[m["partition"]] // HOUR
    batches = defaultdict(list)
    for s in bf.valid_sales(msgs):
        batches[arrival[s["partition"], s["offset"]]].append(s)
    totals, watermark = defaultdict(int), None
    for hour in sorted(batches):
        for s in batches[hour]:
            start = s["record_ms"] // MINUTE * MINUTE
            if watermark is None or start + MINUTE > watermark:
                totals[start, s["product_name"]] += s["quantity"]
        watermark = max([watermark or 0, *(s["record_ms"] for s in batches[hour])])
    exact = {(r[0], r[1]): r[2] for r in sq.product_window_stream(spark, odd_dir).collect()}
    want = {
        k: (bf.wrap(totals.get(k, 0)), exact.get(k, 0), bf.wrap(bf.wrap(totals.get(k, 0)) - exact.get(k, 0)))
        for k in totals.keys() | exact.keys()
    }
    got = {(r[0], r[1]): tuple(r)[2:] for r in sq.watermark_window_stream(spark, odd_dir).collect()}
    assert got == want
