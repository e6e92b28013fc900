"""Stored tables filled in batches equal those filled at once."""

from __future__ import annotations

import datetime as dt
import json

import brute_force as bf

from salesflow.operators import tables
from salesflow.plans import stream_queries as sq
from salesflow.plans import table_queries as tq
from salesflow.schemas import PROFILE_FIELDS
from salesflow.sources.tables import LOCATION_TOPIC, read_messages
from salesflow.streaming import upserts


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_merging_in_batches_with_a_replay_equals_one_merge(spark, odd_dir):
    assert _rows(tq.profile_merge_replay(spark, odd_dir)) == _rows(tq.customer_profile_sink(spark, odd_dir))


def test_sinks_account_for_every_message(spark, odd_dir):
    report = {r["table_name"]: r for r in tq.table_sinks_run(spark, odd_dir).collect()}
    want = {
        "sales_raw": tq.sales_raw_ingest,
        "customer_profile": tq.customer_profile_sink,
        "geo": tq.geo_sink,
        "customer_counts_by_country": tq.country_count_sink,
        "top_product_per_window": tq.top_product_sink,
    }
    assert set(report) == set(want)
    for name, query in want.items():
        row = report[name]
        assert row["table_rows"] == query(spark, odd_dir).count()
        assert row["messages_in"] == row["null_values"] + row["accepted"] + row["rejected"] > 0


def test_tables_rebuilt_from_the_sales_topic(spark, odd_dir):
    report = {r["table_name"]: tuple(r)[1:] for r in tq.sales_tables_rebuild(spark, odd_dir).collect()}
    msgs = bf.messages(odd_dir)
    objects = [m for m in msgs if m["obj"] is not None]
    profile = lambda o: all(o.get(n) is not None for n in PROFILE_FIELDS) and isinstance(o["customer_id"], str)
    point = lambda o: o.get("latitude") is not None and o.get("longitude") is not None
    reached = {
        "sales_raw": [m for m in objects if isinstance(m["obj"].get("order_id"), str)],
        "customer_profile": [m for m in objects if profile(m["obj"])],
        "geo": [m for m in objects if point(m["obj"])],
        "customer_counts_by_country": [m for m in objects if bf.country(m["obj"]) is not None],
    }
    keys = {
        "sales_raw": lambda m: m["obj"]["order_id"],
        "customer_profile": lambda m: m["obj"]["customer_id"],
        "geo": lambda m: (m["partition"], m["offset"]),
        "customer_counts_by_country": lambda m: bf.country(m["obj"]),
    }
    for name, found in reached.items():
        n, stored, newest = report[name]
        assert (n, stored, bf.ms(newest)) == (len(found), len(set(map(keys[name], found))), max(m["record_ms"] for m in found)), name
    kept = sq.product_window_stream(spark, odd_dir).count()
    accepted = sq.sales_processor_fanout(spark, odd_dir).where("branch = 'product'").first()["accepted"]
    assert report["top_product_per_window"][:2] == (accepted, kept)


def test_derived_topics(spark, odd_dir):
    found = {}
    for r in tq.derived_topics_publish(spark, odd_dir).collect():
        found.setdefault(r.topic, []).append((r.key, r.value and json.loads(r.value)))
    msgs = bf.messages(odd_dir)
    profile = lambda o: {n: o[n] for n in PROFILE_FIELDS} if o and all(o.get(n) is not None for n in PROFILE_FIELDS) else None
    # fractions compare as floats; JSON keeps their values, not their zeros
    plain = lambda x: json.dumps(x, default=float, sort_keys=True)
    want = sorted(plain((m["key"], profile(m["obj"]))) for m in msgs)
    assert sorted(map(plain, found["customer-profile"])) == want
    assert len(found["location"]) == len(msgs)
    assert dict(found["customer-count-by-country"]) == {r[0]: r[1] for r in sq.country_count_stream(spark, odd_dir).collect()}
    totals = {(int(k), v["product_name"]): v["quantity"] for k, v in found["top-product-1min-window"]}
    assert totals == {(r[0], r[1]): r[2] for r in sq.product_window_stream(spark, odd_dir).collect()}


def test_time_of_storing_is_kept(spark, odd_dir, tmp_path):
    msgs, root = read_messages(spark, odd_dir, LOCATION_TOPIC), str(tmp_path)
    stamps = []
    for batch_id in range(3):
        upserts.process_batch(msgs, batch_id, upserts.GEO, root)
        stamps.append(_rows(upserts.current(spark, upserts.GEO, root).select("id", "received_at")))
    assert stamps[0] == stamps[1] == stamps[2]
