"""Column rules on made-up inputs: the edge cases of each branch and the
64-bit wrapping sum."""

from __future__ import annotations

import json

import brute_force as bf
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesflow.functions import json_fields as jf
from salesflow.functions.numeric import wrapping_sum
from salesflow.operators import branches
from salesflow.operators.messages import with_parsed_value

# A made-up base sale; each case below changes one thing.
BASE = {
    "order_id": "o1", "customer_id": "c1", "product_id": "p1", "timestamp": 1704067200000,
    "product_name": "red widget", "category": "ECONOMY", "quantity": 2, "price": 9.5, "city": "CITY_1",
    "country": "NATION_1", "latitude": -1.25, "longitude": 36.75, "first_name": "First1",
    "last_name": "Last1", "email": "user1@example.com",
}
DROP = object()


def _value(**changes):
    rec = dict(BASE)
    for k, v in changes.items():
        if v is DROP:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec)


# (value text, profile ok, location ok, country counted as, units summed)
CASES = [
    (_value(), True, True, "NATION_1", 2),
    ('{"order_id":"o1","customer_id"', False, False, None, None),
    ("{'order_id':'o1','quantity':2}", False, False, None, None),
    (None, False, False, None, None),
    (_value(country=DROP), False, True, None, 2),
    (_value(country=None), False, True, "null", 2),
    (_value(country=""), True, True, "", 2),
    (_value(country={"a": 1}), True, True, "", 2),
    (_value(country=7), True, True, "7", 2),
    (_value(country=7.0), True, True, "7.0", 2),
    (_value(country=0.5), True, True, "0.5", 2),
    (_value(country="7.0"), True, True, "7.0", 2),
    ('{"country":"first","country":7.0}', False, False, "7.0", None),
    (_value(email=DROP), False, True, "NATION_1", 2),
    (_value(latitude=None), True, False, "NATION_1", 2),
    (_value(latitude=999), True, True, "NATION_1", 2),
    (_value(product_name=None), True, True, "NATION_1", None),
    (_value(product_name=" \t"), True, True, "NATION_1", None),
    (_value(product_name=[1]), True, True, "NATION_1", None),
    (_value(product_name=" a "), True, True, "NATION_1", 2),
    (_value(product_name=" "), True, True, "NATION_1", 2),
    (_value(quantity=DROP), True, True, "NATION_1", None),
    (_value(quantity=0), True, True, "NATION_1", None),
    (_value(quantity=-1), True, True, "NATION_1", None),
    (_value(quantity=0.5), True, True, "NATION_1", None),
    (_value(quantity="abc"), True, True, "NATION_1", None),
    (_value(quantity="3"), True, True, "NATION_1", 3),
    (_value(quantity=2.9), True, True, "NATION_1", 2),
    (_value(quantity="2.9"), True, True, "NATION_1", 2),
    (_value(quantity=True), True, True, "NATION_1", 1),
    ('{"product_name":"x","quantity":1,"quantity":4}', False, False, None, 4),
]


def test_branch_edge_cases(spark):
    rows = [("c1", v, 0, i, "2024-01-01 00:00:00") for i, (v, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset bigint, ts string").select(
        "key", "value", "partition", "offset", F.to_timestamp("ts").alias("timestamp")
    )
    parsed = branches.with_product_sale(with_parsed_value(df))
    out = parsed.select(
        "offset",
        branches.profile_valid().alias("profile"),
        branches.location_valid().alias("location"),
        branches.country_text().alias("country"),
        F.when(F.col("sale_valid"), F.col("quantity")).alias("units"),
    ).collect()
    got = {r["offset"]: (r["profile"], r["location"], r["country"], r["units"]) for r in out}
    for i, (value, *want) in enumerate(CASES):
        assert got[i] == tuple(want), value


def test_container_text_keeps_its_order(spark):
    # made-up message: fields out of alphabetical order, spaces and a repeated field
    value = '{"email": {"a": 1}, "email": {"z": 1, "a": [2, 3.0]}, "city": [1, "b"]}'
    df = spark.createDataFrame([("k", value, 0, 0)], "key string, value string, partition int, offset bigint")
    parsed = with_parsed_value(df.withColumn("timestamp", F.current_timestamp()))
    got = parsed.select(jf.raw_text("v", "email"), jf.raw_text("v", "city"), jf.scalar_text("v", "city")).first()
    assert tuple(got) == ('{"z":1,"a":[2,3.0]}', '[1,"b"]', None)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=bf.LONG_MIN, max_value=bf.LONG_MAX), min_size=1, max_size=40))
def test_wrapping_sum(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "q bigint")
    assert df.agg(wrapping_sum(F.col("q"))).first()[0] == bf.wrap(sum(values))


def test_salted_top_k_matches_a_plain_sort(spark):
    import random

    from salesflow.operators.windows import top_k

    rng = random.Random(5)
    # made-up totals: one large group with many ties, and a small one
    rows = [("big", f"n{i:04d}", rng.randint(1, 20)) for i in range(1500)] + [("small", "a", 1), ("small", "b", 1)]
    df = spark.createDataFrame(rows, "g string, name string, q bigint")
    ranked = top_k(df, ["g"], [F.col("q").desc(), F.col("name")], 3, salt_col="name", salt_buckets=16).collect()
    got = {(r["g"], r["rank"]): (r["name"], r["q"]) for r in ranked}
    want = {}
    for g in ("big", "small"):
        items = sorted(((-q, n) for gg, n, q in rows if gg == g))[:3]
        for i, (nq, n) in enumerate(items, start=1):
            want[(g, i)] = (n, -nq)
    assert got == want


def test_wrapping_sum_independent_of_ansi_mode(spark):
    values = [bf.LONG_MAX, bf.LONG_MAX, 5, bf.LONG_MIN, -3, bf.LONG_MAX]
    df = spark.createDataFrame([(v,) for v in values], "q bigint")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(df.agg(wrapping_sum(F.col("q"))).first()[0])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert results == [bf.wrap(sum(values))] * 2


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=0, max_value=2),            # partition
            st.integers(min_value=0, max_value=60),           # offset
            st.integers(min_value=0, max_value=400_000),      # message time, ms
            st.integers(min_value=1, max_value=4),            # quantity
        ),
        min_size=1,
        max_size=60,
        unique_by=lambda r: (r[0], r[1]),
    ),
    st.integers(min_value=0, max_value=4),
)
def test_stream_clock_matches_the_rule(spark, sales, bits):
    from salesflow.operators.windows import with_stream_clock

    # made-up valid sales in random offset order per partition
    rows = [(p, o, t, "p", q) for p, o, t, q in sales]
    df = spark.createDataFrame(rows, "partition int, offset bigint, record_ms bigint, product_name string, quantity bigint")
    got = {
        (r["partition"], r["offset"]): (r["stream_time"], r["late"])
        for r in with_stream_clock(df, bucket_bits=bits, materialize_rows=False).collect()
    }
    want = {}
    for p in {s[0] for s in sales}:
        clock = None
        for _, o, t, _q in sorted((s for s in sales if s[0] == p), key=lambda s: s[1]):
            late = clock is not None and t - t % 60000 + 60000 <= clock
            want[(p, o)] = (clock, late)
            clock = t if clock is None else max(clock, t)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["k1", "k2", "k3"]),                       # key
            st.integers(min_value=0, max_value=5),                     # message time, s
            st.integers(min_value=0, max_value=1),                     # partition
            st.integers(min_value=0, max_value=30),                    # offset
            st.one_of(st.none(), st.sampled_from(["a", "b", " c"])),   # field 1
            st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),  # field 2
        ),
        min_size=1,
        max_size=40,
        unique_by=lambda r: (r[2], r[3]),
    )
)
def test_latest_per_key_matches_the_rule(spark, writes):
    import datetime as dt

    from salesflow.operators.tables import latest_per_key

    # made-up writes; the last non-null value of each field wins in write order
    rows = [
        (k, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=t), p, o, a, b)
        for k, t, p, o, a, b in writes
    ]
    df = spark.createDataFrame(rows, "k string, record_ts timestamp, partition int, offset bigint, a string, b bigint")
    got = {r["k"]: (r["a"], r["b"]) for r in latest_per_key(df, ["k"], ["a", "b"]).collect()}
    want = {}
    for k, t, p, o, a, b in sorted(writes, key=lambda w: (w[1], w[2], w[3])):
        cur = want.setdefault(k, [None, None])
        if a is not None:
            cur[0] = a
        if b is not None:
            cur[1] = b
    assert got == {k: tuple(v) for k, v in want.items()}


def test_text_behind_a_value_that_closes_a_bracket_is_no_json(spark):
    values = ['{"country":"X"}]', '{"country":"X"}] junk', '{"country":"X"}],[{}', '{"country":"X"}}', '{"country":"X"}]}', '{"country":["]"]}', ' {"a":[{}]} ']
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    assert {r.i for r in frame.where(jf.parse_json_value("v").isNotNull()).collect()} == {5, 6}
