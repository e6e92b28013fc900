"""Baskets, visits and payload fields against plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import brute_force as bf
import pytest

from salesflow.operators import customers, payloads
from salesflow.plans import health_queries, report_queries


def with_customer(sales):
    return [s for s in sales if isinstance(s["obj"].get("customer_id"), str)]


def baskets_by_hand(baskets, k=5):
    buyers = defaultdict(set)
    for customer, products in baskets.items():
        for p in products:
            buyers[p].add(customer)
    for p in buyers:
        common = sorted((-len(buyers[p] & buyers[q]), q.encode(), q) for q in buyers if q != p and buyers[p] & buyers[q])
        for rank, (n, _, q) in enumerate(common[:k], 1):
            yield p, rank, q, -n, len(buyers[p]), -n / len(buyers[p])


def test_products_bought_together(spark, data_dir):
    baskets = defaultdict(set)
    for s in with_customer(bf.valid_sales(bf.messages(data_dir))):
        baskets[s["obj"]["customer_id"]].add(s["product_name"])
    got = report_queries.products_bought_together(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == sorted(baskets_by_hand(baskets))


def test_one_customer_who_bought_everything(spark):
    baskets = {"all": {f"p{i}" for i in range(90)}, **{f"c{i}": {f"p{i}", f"p{i * 7 % 90}", "p1"} for i in range(60)}}
    bought = spark.createDataFrame([(c, p) for c, ps in baskets.items() for p in ps], "customer_id string, product string")
    want = Counter((p, q) for ps in baskets.values() for p in ps for q in ps if p != q)
    for split in (4, 1000):
        got = {(r[0], r[1]): r[2] for r in customers.common_customers(bought, split).collect()}
        assert got == want


def visits_by_hand(rows):
    """rows: customer, ms, order id or None, units of a valid sale."""
    for customer, messages in groupby(sorted(rows, key=lambda r: (r[0], r[1])), key=lambda r: r[0]):
        visit = []
        for row in [*messages, None]:
            if visit and (row is None or row[1] - visit[-1][1] >= 30 * 60_000):
                orders = {r[2] for r in visit} - {None}
                yield customer, visit[0][1], visit[-1][1], len(visit), len(orders), bf.wrap(sum(r[3] for r in visit))
                visit = []
            visit.append(row)


def got_visits(df):
    return sorted((r[0], bf.ms(r[1]), bf.ms(r[2]), *r[3:]) for r in df.collect())


def test_customer_visits(spark, data_dir):
    msgs = bf.messages(data_dir)
    units = {(s["partition"], s["offset"]): s["quantity"] for s in bf.valid_sales(msgs)}
    rows = [
        (m["obj"]["customer_id"], m["record_ms"], bf.string_only(m["obj"].get("order_id")), units.get((m["partition"], m["offset"]), 0))
        for m in msgs
        if m["obj"] is not None and isinstance(m["obj"].get("customer_id"), str)
    ]
    got = got_visits(report_queries.customer_visits(spark, data_dir))
    assert got == sorted(visits_by_hand(rows))
    assert sum(r[3] for r in got) == len(rows)


def sale_messages(spark, sales):
    """Messages made up for the test from (milliseconds, payload)."""
    rows = [(None, v if isinstance(v, str) else json.dumps(v), i % 3, i, t) for i, (t, v) in enumerate(sales)]
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset long, ms long")
    return df.selectExpr("key", "value", "partition", "offset", "timestamp_millis(ms) as timestamp")


def test_visits_end_after_exactly_thirty_quiet_minutes(spark):
    half_hour = 30 * 60_000
    times = [10, 10 + half_hour - 1, 10 + 2 * half_hour - 2, 10 + 3 * half_hour - 2, 10 + 3 * half_hour - 2]
    sale = {"customer_id": "c", "order_id": "o", "product_name": "p", "quantity": 2}
    got = got_visits(customers.customer_visits(sale_messages(spark, [(t, sale) for t in times])))
    assert got == [("c", times[0], times[2], 3, 1, 6), ("c", times[3], times[4], 2, 1, 4)]


def type_by_hand(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    return {str: "string", int: "integer", Decimal: "decimal", list: "array", dict: "object"}[type(x)]


def fields_by_hand(msgs):
    times = defaultdict(list)
    for m in msgs:
        for name, x in (m["obj"] or {}).items():
            times[name, type_by_hand(x)].append(m["record_ms"])
    return sorted((*key, len(t), min(t), max(t)) for key, t in times.items())


def test_payload_field_types(spark, data_dir):
    got = health_queries.payload_field_types(spark, data_dir).collect()
    assert sorted((*r[:3], bf.ms(r[3]), bf.ms(r[4])) for r in got) == fields_by_hand(bf.messages(data_dir))


@pytest.mark.parametrize(
    "text,kind",
    [("1", "integer"), ("1.0", "decimal"), ("1e2", "decimal"), ("-0", "integer"), ("9" * 19, "integer"), ("9" * 30, "integer"),
     ("9" * 30 + ".0", "decimal"), ("9" * 60, "integer"), ("1e60", "decimal"), ('"1"', "string"), ("null", "null"), ("[1]", "array"),
     ("{}", "object"), ("true", "boolean")],
)
def test_json_types_of_numbers_as_written(spark, text, kind):
    msgs = sale_messages(spark, [(0, '{"a": "first", "a": ' + text + ', "b\\u0041 ": 1}')])
    assert {r.field: r.json_type for r in payloads.payload_field_types(msgs).collect()} == {"a": kind, "bA ": "integer"}


def test_a_message_is_one_row_until_copies_are_gone(spark):
    """Field names with odd characters, made up for the test, come back unchanged."""
    odd = {"": 1, " a  b ": "x", 'q"\\\n\x01': 1.5, "é😀,[": None, "{}": {"inner": 1}}
    msgs = sale_messages(spark, [(0, odd), (5, odd), (9, {})])
    assert payloads.payload_fields(msgs.unionByName(msgs)).count() == 3
    got = payloads.payload_field_types(msgs.unionByName(msgs)).collect()
    assert {(r.field, r.json_type, r.messages) for r in got} == {(k, type_by_hand(Decimal(x) if isinstance(x, float) else x), 2) for k, x in odd.items()}
