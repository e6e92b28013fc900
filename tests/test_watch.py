"""Figures of the watched streams against plain Python."""

from __future__ import annotations

from collections import defaultdict

import brute_force as bf
import pyarrow.parquet as pq

from salesflow.plans import stream_queries as sq

HOUR = 3_600_000


def test_stream_tap(spark, odd_dir):
    msgs = bf.messages(odd_dir)
    clocks, batches = {}, defaultdict(list)
    for m in sorted(msgs, key=lambda m: m["offset"]):
        clocks[m["partition"]] = max(clocks.get(m["partition"], 0), m["record_ms"])
        batches[clocks[m["partition"]] // HOUR * HOUR].append(m["obj"])
    want = {}
    for hour, values in batches.items():
        n = len(values)
        want["profile", hour] = n, n, sum(bf.profile(v) is None for v in values)
        want["location", hour] = n, n, sum(bf.location(v) is None for v in values)
        want["country", hour] = n, len({bf.country(v) for v in values} - {None}), 0
    got = sq.stream_tap(spark, odd_dir).collect()
    assert {(r[0], bf.ms(r[1])): tuple(r)[2:] for r in got} == want and len(got) == len(want)
