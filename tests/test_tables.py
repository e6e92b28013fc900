"""Key-table sinks and stored-history reads against their plain rules."""

from __future__ import annotations

import json
from collections import Counter
import math
import re

import brute_force as bf

from salesflow.plans import table_queries as q
from salesflow.schemas import PROFILE_VALUE_FIELDS, SALE_FIELDS

DECIMAL_INT = re.compile(r"-?[0-9]+\Z")


def _msgs(d, topic):
    return bf.messages(d, topic)


def test_sales_raw_ingest(spark, data_dir):
    rows = []
    for m in _msgs(data_dir, "sale_messages"):
        obj = m["obj"]
        if obj is None or not isinstance(obj.get("order_id"), str):
            continue
        r = {"order_id": obj["order_id"], "record_ms": m["record_ms"], "partition": m["partition"], "offset": m["offset"]}
        for name, dtype in SALE_FIELDS:
            if name == "order_id":
                continue
            x = obj.get(name, bf.ABSENT)
            s = dtype.simpleString()
            r[name] = bf.scalar_text(x) if s == "string" else bf.whole(x, bf.INT_MIN, bf.INT_MAX) if s == "int" else bf.whole(x) if s == "bigint" else bf.number(x)
        rows.append(r)
    fields = [n for n, _ in SALE_FIELDS if n != "order_id"]
    want = bf.latest(rows, "order_id", fields)
    got = {r["order_id"]: r.asDict() for r in q.sales_raw_ingest(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for f in fields:
            a, b = got[k][f], w[f]
            if isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-12), (k, f)
            else:
                assert a == b, (k, f)


def test_customer_profile_sink(spark, data_dir):
    stored = {r["customer_id"]: r for r in bf.read_rows(data_dir, "profile_store")}
    rows = []
    for m in _msgs(data_dir, "profile_messages"):
        obj = m["obj"]
        if obj is None or not isinstance(obj.get("customer_id"), str):
            continue
        rows.append({"customer_id": obj["customer_id"], "record_ms": m["record_ms"], "partition": m["partition"],
                     "offset": m["offset"], **{f: bf.scalar_text(obj.get(f, bf.ABSENT)) for f in PROFILE_VALUE_FIELDS}})
    merged = bf.latest(rows, "customer_id", PROFILE_VALUE_FIELDS)
    want = {}
    for cid in set(stored) | set(merged):
        s = stored.get(cid, {})
        m = merged.get(cid, {})
        want[cid] = {f: m.get(f) if m.get(f) is not None else s.get(f) for f in PROFILE_VALUE_FIELDS}
    got = {r["customer_id"]: {f: r[f] for f in PROFILE_VALUE_FIELDS} for r in q.customer_profile_sink(spark, data_dir).collect()}
    assert got == want
    # changes against the store follow from the merged table
    changes = {(r[0], r[1]): (r[2], r[3]) for r in q.profile_changes_vs_store(spark, data_dir).collect()}
    expect = {}
    for cid, vals in want.items():
        s = stored.get(cid, {})
        for f in PROFILE_VALUE_FIELDS:
            if s.get(f) != vals[f]:
                expect[(cid, f)] = (s.get(f), vals[f])
    assert changes == expect


def test_geo_sink_and_documents(spark, data_dir):
    rows, docs = [], {}
    for m in _msgs(data_dir, "location_messages"):
        obj = m["obj"]
        if obj is None or not isinstance(obj.get("id"), str):
            continue
        lat, lon = bf.number(obj.get("latitude")), bf.number(obj.get("longitude"))
        rows.append({"id": obj["id"], "record_ms": m["record_ms"], "partition": m["partition"], "offset": m["offset"],
                     "latitude": lat, "longitude": lon})
        ok = lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180
        docs[(m["partition"], m["offset"])] = (obj["id"], lat, lon, (lat, lon) if ok else None)
    want = bf.latest(rows, "id", ["latitude", "longitude"])
    got_rows = q.geo_sink(spark, data_dir).collect()
    assert all(r["received_at"] is not None for r in got_rows)
    got = {r["id"]: {"latitude": r["latitude"], "longitude": r["longitude"]} for r in got_rows}
    assert got == want
    got_docs = {(r[0], r[1]): (r[2], r[3], r[4], (r[5]["lat"], r[5]["lon"]) if r[5] else None)
                for r in q.geo_point_documents(spark, data_dir).collect()}
    assert got_docs == docs


def _usable_counts(d):
    out = []
    for m in _msgs(d, "country_count_messages"):
        v = m["value"]
        if v is not None and DECIMAL_INT.match(v) and bf.LONG_MIN <= int(v) <= bf.LONG_MAX:
            out.append({**m, "customer_count": int(v)})
    return out


def test_country_count_sink(spark, data_dir):
    usable = _usable_counts(data_dir)
    rows = q.country_count_sink(spark, data_dir).collect()
    assert len(rows) == len(usable)
    assert len({r["id"] for r in rows}) == len(rows) and all(r["id"] for r in rows)
    assert sorted((r["country"], r["customer_count"]) for r in rows) == sorted((u["key"], u["customer_count"]) for u in usable)


def test_country_changelog_latest(spark, data_dir):
    rows = [{**u, "country": u["key"]} for u in _usable_counts(data_dir)]
    want = {k: v["customer_count"] for k, v in bf.latest(rows, "country", ["customer_count"]).items()}
    got = {r[0]: r[1] for r in q.country_changelog_latest(spark, data_dir).collect()}
    assert got == want


def test_top_product_sink(spark, data_dir):
    rows = []
    for m in _msgs(data_dir, "window_messages"):
        key, obj = m["key"], m["obj"]
        if key is None or not DECIMAL_INT.match(key) or obj is None:
            continue
        name, qty = obj.get("product_name"), bf.json_whole(obj.get("quantity"))
        if not isinstance(name, str) or qty is None or not (bf.LONG_MIN <= int(key) <= bf.LONG_MAX):
            continue
        rows.append({"k": (int(key), name), "quantity": qty, "record_ms": m["record_ms"], "partition": m["partition"], "offset": m["offset"]})
    want = {k: v["quantity"] for k, v in bf.latest(rows, "k", ["quantity"]).items()}
    got = {(r[0], r[1]): r[2] for r in q.top_product_sink(spark, data_dir).collect()}
    assert got == want


def test_history_reads(spark, data_dir):
    hist = bf.read_rows(data_dir, "count_history")
    scan = q.country_counts_scan(spark, data_dir).collect()
    assert sorted(tuple(r) for r in scan) == sorted((h["id"], h["country"], h["customer_count"]) for h in hist)
    names = {"Kenya", "Madagascar", "Cameroon", "United States of America"}
    got_in = sorted(tuple(r) for r in q.country_counts_in(spark, data_dir).collect())
    assert got_in == sorted((h["id"], h["country"], h["customer_count"]) for h in hist if h["country"] in names)
    cur = {}
    for h in hist:
        cur[h["country"]] = max(cur.get(h["country"], h["customer_count"]), h["customer_count"])
    assert {r[0]: r[1] for r in q.current_country_counts(spark, data_dir).collect()} == cur


def test_sales_publish_round_trip(spark, data_dir):
    records = bf.read_rows(data_dir, "order_records")
    rows = q.sales_publish(spark, data_dir).collect()
    assert len(rows) == len(records)
    names = [n for n, _ in SALE_FIELDS]
    got = sorted(((r["key"], json.dumps([json.loads(r["value"])[n] for n in names])) for r in rows), key=repr)
    for r in rows:
        assert set(json.loads(r["value"])) == set(names)
    want = sorted(((rec["customer_id"], json.dumps([rec[n] for n in names])) for rec in records), key=repr)
    assert got == want


def test_sink_quarantine(spark, data_dir):
    got = Counter(r["topic"] for r in q.sink_quarantine(spark, data_dir).collect())
    sales = sum(1 for m in _msgs(data_dir, "sale_messages") if m["obj"] is None or not isinstance(m["obj"].get("order_id"), str))
    counts = len(_msgs(data_dir, "country_count_messages")) - len(_usable_counts(data_dir))
    profiles = sum(
        1 for m in _msgs(data_dir, "profile_messages")
        if m["value"] is not None and (m["obj"] is None or not isinstance(m["obj"].get("customer_id"), str))
    )
    assert got["sale_messages"] == sales
    assert got["country_count_messages"] == counts
    assert got["profile_messages"] == profiles


def test_history_reads_match_sql(spark, data_dir):
    import duckdb

    from salesflow.operators import tables

    con = duckdb.connect()
    con.execute(f"CREATE VIEW count_history AS SELECT * FROM read_parquet('{data_dir}/count_history.parquet')")
    for fn, sql in [
        (q.country_counts_scan, tables.COUNT_HISTORY_SCAN_SQL),
        (q.country_counts_in, tables.COUNT_HISTORY_IN_SQL),
        (q.current_country_counts, tables.CURRENT_COUNTS_SQL),
    ]:
        got = sorted(tuple(r) for r in fn(spark, data_dir).collect())
        assert got == sorted(con.execute(sql).fetchall())


def test_country_count_reconciliation(spark, data_dir):
    hist = bf.read_rows(data_dir, "count_history")
    stored = {}
    for h in hist:
        stored[h["country"]] = max(stored.get(h["country"], h["customer_count"]), h["customer_count"])
    fresh = bf.country_counts(bf.messages(data_dir))
    want = {
        c: (stored.get(c), fresh.get(c), None if c not in stored or c not in fresh else fresh[c] - stored[c])
        for c in set(stored) | set(fresh)
    }
    got = {r[0]: tuple(r[1:]) for r in q.country_count_reconciliation(spark, data_dir).collect()}
    assert got == want


def test_map_fields_fills_typed_columns(spark):
    from pyspark.sql import functions as F

    from salesflow.operators import tables
    from salesflow.schemas import COUNT_HISTORY_SCHEMA

    # made-up count messages: a good one, one whose value is not a number
    rows = [("Kenya", "12", 0, 5, "2026-03-02 00:00:00"), ("KENYA ", "twelve", 0, 6, "2026-03-02 00:00:01")]
    msgs = spark.createDataFrame(rows, "key string, value string, partition int, offset bigint, ts string").select(
        "key", "value", "partition", "offset", F.to_timestamp("ts").alias("timestamp")
    )
    mapped = tables.map_fields(
        msgs,
        {"id": tables.generated_id("count"), "country": tables.from_key(), "customer_count": tables.from_value()},
        COUNT_HISTORY_SCHEMA,
    )
    assert [f.simpleString() for f in [mapped.schema]] == [COUNT_HISTORY_SCHEMA.simpleString()]
    got = sorted((r["country"], r["customer_count"]) for r in mapped.collect())
    assert got == [("KENYA ", None), ("Kenya", 12)]
    assert mapped.select("id").distinct().count() == 2

    # a field of the value can fill a column too
    sale = spark.createDataFrame(
        [("c1", '{"order_id":"o1","quantity":"3"}', 0, 1, "2026-03-02 00:00:00")],
        "key string, value string, partition int, offset bigint, ts string",
    ).select("key", "value", "partition", "offset", F.to_timestamp("ts").alias("timestamp"))
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    schema = StructType([StructField("order_id", StringType()), StructField("quantity", IntegerType())])
    out = tables.map_fields(sale, {"order_id": tables.from_field("order_id"), "quantity": tables.from_field("quantity")}, schema)
    assert out.collect()[0].asDict() == {"order_id": "o1", "quantity": 3}
