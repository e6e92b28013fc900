"""Reports, approximate answers, sampling and profile history."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import brute_force as bf
import pytest

from salesflow.plans import report_queries as r
from salesflow.plans import stream_queries as sq
from salesflow.plans import table_queries as tq


@pytest.fixture(scope="module")
def cache():
    store = {}

    def get(d):
        if d not in store:
            msgs = bf.messages(d)
            sales = bf.valid_sales(msgs)
            for s in sales:
                s["country"] = bf.country(s["obj"])
                s["category"] = bf.string_only(s["obj"].get("category"))
                s["price"] = bf.json_number(s["obj"].get("price"))
            store[d] = (msgs, sales)
        return store[d]

    return get


def _day(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()


def test_product_daily_totals(spark, data_dir, cache):
    _, sales = cache(data_dir)
    units, n = defaultdict(int), Counter()
    for s in sales:
        k = (_day(s["record_ms"]), s["product_name"])
        units[k] += s["quantity"]
        n[k] += 1
    got = {(x[0], x[1]): (x[2], x[3]) for x in r.product_daily_totals(spark, data_dir).collect()}
    assert got == {k: (bf.wrap(units[k]), n[k]) for k in units}


def test_category_window_totals(spark, data_dir, cache):
    _, sales = cache(data_dir)
    got = {(x[0], x[1]): x[2] for x in r.category_window_totals(spark, data_dir).collect()}
    assert got == bf.window_sums(sales, key="category")


def test_top_products_per_hour(spark, data_dir, cache):
    _, sales = cache(data_dir)
    totals = bf.window_sums(sales, size=3_600_000)
    by_hour = defaultdict(list)
    for (h, name), q in totals.items():
        by_hour[h].append((-q, name.encode("utf-8"), name, q))
    want = {}
    for h, items in by_hour.items():
        for rank, item in enumerate(sorted(items)[:3], start=1):
            want[(h, rank)] = (item[2], item[3])
    got = {(bf.ms(x[0]), x[1]): (x[2], x[3]) for x in r.top_products_per_hour(spark, data_dir).collect()}
    assert got == want


def test_revenue_and_category_share(spark, data_dir, cache):
    _, sales = cache(data_dir)
    counted = [s for s in sales if s["country"] is not None]
    acc = defaultdict(lambda: [0, 0, 0.0])
    for s in counted:
        if s["price"] is None:
            continue
        a = acc[(_day(s["record_ms"]), s["country"])]
        a[0] += 1
        a[1] += s["quantity"]
        a[2] += s["quantity"] * s["price"]
    got = {(x[0], x[1]): x[2:] for x in r.revenue_by_country_day(spark, data_dir).collect()}
    assert set(got) == set(acc)
    for k, (n, u, rev) in acc.items():
        assert got[k][0] == n and got[k][1] == bf.wrap(u)
        assert math.isclose(got[k][2], rev, rel_tol=1e-9, abs_tol=1e-6)
    units = defaultdict(int)
    for s in counted:
        units[(s["country"], s["category"])] += s["quantity"]
    share = {x[0:2]: (x[2], x[3]) for x in map(tuple, r.category_share_by_country(spark, data_dir).collect())}
    assert {k: v[0] for k, v in share.items()} == {k: bf.wrap(v) for k, v in units.items()}
    sums = defaultdict(float)
    for (c, _), (_, sh) in share.items():
        sums[c] += sh
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sums.values())


def test_hourly_active_customers(spark, data_dir, cache):
    msgs, _ = cache(data_dir)
    n, cust = Counter(), defaultdict(set)
    for m in msgs:
        if m["obj"] is None:
            continue
        h = m["record_ms"] // 3_600_000 * 3_600_000
        n[h] += 1
        cid = bf.string_only(m["obj"].get("customer_id"))
        cust[h]
        if cid is not None:
            cust[h].add(cid)
    got = {bf.ms(x[0]): (x[1], x[2]) for x in r.hourly_active_customers(spark, data_dir).collect()}
    assert got == {h: (n[h], len(cust[h])) for h in n}


def test_customer_sales_summary(spark, data_dir):
    raw = tq.sales_raw_ingest(spark, data_dir).collect()
    acc = {}
    for row in raw:
        if row["customer_id"] is None:
            continue
        a = acc.setdefault(row["customer_id"], [0, None, None, [], []])
        a[0] += 1
        if row["quantity"] is not None:
            a[1] = (a[1] or 0) + row["quantity"]
            if row["price"] is not None:
                a[2] = (a[2] or 0.0) + row["quantity"] * row["price"]
        if row["timestamp"] is not None:
            a[3].append(row["timestamp"])
    got = {x[0]: x[1:] for x in r.customer_sales_summary(spark, data_dir).collect()}
    assert set(got) == set(acc)
    for c, (orders, units, spend, ts, _) in acc.items():
        g = got[c]
        assert g[0] == orders and g[1] == units
        assert (g[2] is None and spend is None) or math.isclose(g[2], spend, rel_tol=1e-9, abs_tol=1e-6)
        assert (g[3], g[4]) == ((min(ts), max(ts)) if ts else (None, None))


def test_duplicate_orders(spark, data_dir, cache):
    msgs, _ = cache(data_dir)
    groups = defaultdict(list)
    for m in msgs:
        if m["obj"] is not None and isinstance(m["obj"].get("order_id"), str):
            groups[m["obj"]["order_id"]].append(m)
    want = {
        k: (len(v), len({m["value"] for m in v}), min(m["record_ms"] for m in v), max(m["record_ms"] for m in v))
        for k, v in groups.items() if len(v) >= 2
    }
    got = {x[0]: (x[1], x[2], bf.ms(x[3]), bf.ms(x[4])) for x in r.duplicate_orders(spark, data_dir).collect()}
    assert got == want


def test_country_text_variants(spark, data_dir, cache):
    msgs, _ = cache(data_dir)
    counts = bf.country_counts(msgs)
    groups = defaultdict(dict)
    for text, n in counts.items():
        groups[bf.normalize_country(text)][text] = n
    want = {(norm, t): n for norm, texts in groups.items() if len(texts) >= 2 for t, n in texts.items()}
    got = {(x[0], x[1]): x[2] for x in sq.country_text_variants(spark, data_dir).collect()}
    assert got == want


def test_country_sample(spark, data_dir, cache):
    msgs, _ = cache(data_dir)
    by_id = {(m["partition"], m["offset"]): m for m in msgs}
    counts = bf.country_counts(msgs)
    rows = sq.country_sample_sales(spark, data_dir).collect()
    ids = [(x["partition"], x["offset"]) for x in rows]
    assert len(ids) == len(set(ids))
    per = Counter(x["country"] for x in rows)
    assert per == Counter({c: min(5, n) for c, n in counts.items()})
    for x in rows:
        m = by_id[(x["partition"], x["offset"])]
        assert bf.country(m["obj"]) == x["country"] and m["value"] == x["value"]


def test_approximations(spark, data_dir, cache):
    msgs, sales = cache(data_dir)
    # distinct customers per country within 5%
    exact = {x[0]: x[1] for x in sq.distinct_customers_by_country(spark, data_dir).collect()}
    approx = {x[0]: x[1] for x in r.approx_distinct_customers_by_country(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - n) <= 0.05 * n for c, n in exact.items())
    # distinct products per hour within 5%
    names = defaultdict(set)
    for s in sales:
        names[s["record_ms"] // 3_600_000 * 3_600_000].add(s["product_name"])
    got = {bf.ms(x[0]): x[1] for x in r.approx_distinct_products_per_hour(spark, data_dir).collect()}
    assert set(got) == set(names)
    assert all(abs(got[h] - len(v)) <= 0.05 * len(v) for h, v in names.items())
    # heavy hitters by units
    units = defaultdict(int)
    for s in sales:
        units[s["product_name"]] += s["quantity"]
    total = sum(units.values())
    hh = {x[0]: x[1] for x in r.approx_product_heavy_hitters(spark, data_dir).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(hh)
    assert all(units[p] >= 0.005 * total and abs(hh[p] - units[p]) <= 0.005 * total for p in hh)
    # hot keys by share of distinct messages
    keys = Counter(m["key"] for m in msgs if m["key"] is not None)
    n = len(msgs)
    hot = {x[0]: x[1] for x in r.approx_hot_customers(spark, data_dir).collect()}
    assert {k for k, c in keys.items() if c >= 0.05 * n} <= set(hot)
    assert all(keys[k] >= 0.025 * n and abs(hot[k] - keys[k] / n) <= 0.005 for k in hot)


def test_price_quantiles(spark, data_dir, cache):
    msgs, _ = cache(data_dir)
    prices = defaultdict(list)
    for m in msgs:
        c = bf.country(m["obj"])
        if c is None:
            continue
        p = bf.json_number(m["obj"].get("price"))
        if p is not None:
            prices[c].append(p)
    got = {x[0]: x[1:] for x in r.approx_price_quantiles_by_country(spark, data_dir).collect()}
    assert set(got) == set(prices)
    for c, ps in prices.items():
        ps.sort()
        n = len(ps)
        assert got[c][0] == n
        for q, v in zip((0.5, 0.9, 0.99), got[c][1:]):
            assert v in ps
            ranks = [i + 1 for i, p in enumerate(ps) if p == v]
            tol = max(1.0, 0.01 * n)
            assert any(abs(rk - q * n) <= tol for rk in ranks), (c, q, v)


def test_profile_history(spark, data_dir):
    msgs = bf.messages(data_dir, "profile_messages")
    fields = ["city", "country", "email", "first_name", "last_name"]
    per = defaultdict(list)
    for m in msgs:
        obj = m["obj"]
        if obj is None or not isinstance(obj.get("customer_id"), str):
            continue
        tup = tuple(bf.scalar_text(obj.get(f, bf.ABSENT)) for f in fields)
        per[obj["customer_id"]].append(((m["record_ms"], m["partition"], m["offset"]), tup))
    want = {}
    for cid, items in per.items():
        items.sort()
        versions = []
        for order, tup in items:
            if not versions or versions[-1][1] != tup:
                versions.append((order[0], tup))
        for i, (start, tup) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want[(cid, i + 1)] = (*tup, start, end)
    got = {}
    for x in tq.customer_profile_history(spark, data_dir).collect():
        got[(x[0], x[1])] = (*x[2:7], bf.ms(x[7]), bf.ms(x[8]) if x[8] else None)
    assert got == want


def test_identity_components(spark, data_dir):

    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    edges = []
    for m in bf.messages(data_dir, "profile_messages"):
        obj = m["obj"]
        if obj is None or not isinstance(obj.get("customer_id"), str) or not isinstance(obj.get("email"), str):
            continue
        edges.append((obj["customer_id"], "e:" + obj["email"].strip().lower()))
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    comps = defaultdict(list)
    for a, _ in edges:
        comps[find(a)]
    for node in {a for a, _ in edges}:
        comps[find(node)].append(node)
    want = {}
    for members in comps.values():
        ms = sorted(members, key=lambda s: s.encode("utf-8"))
        for node in ms:
            want[node] = (ms[0], len(ms))
    got = {x[0]: (x[1], x[2]) for x in tq.customer_identity_components(spark, data_dir).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    from salesflow.operators.graph import connected_components

    # made-up chain c000 - e0 - c001 - e1 - ... - c119, ids out of order
    n = 120
    edges = [(f"c{i:03d}", f"e{i}") for i in range(n - 1)] + [(f"c{i + 1:03d}", f"e{i}") for i in range(n - 1)]
    edges.append(("z_alone", "e_private"))
    df = spark.createDataFrame(edges, "node string, link string")
    got = {r[0]: (r[1], r[2]) for r in connected_components(df).collect()}
    assert got["z_alone"] == ("z_alone", 1)
    assert all(got[f"c{i:03d}"] == ("c000", n) for i in range(n))


def test_country_sample_has_five_rows_or_all(spark, data_dir, cache):
    """Every country gets exactly min(5, n) rows."""
    from salesflow.operators import countries
    from salesflow.sources.tables import SALES_TOPIC, read_messages

    msgs, _ = cache(data_dir)
    counts = bf.country_counts(msgs)
    counted = countries.counted_messages(read_messages(spark, data_dir, SALES_TOPIC))
    rows = countries.sample_per_country(counted, k=5).collect()
    assert Counter(r["country"] for r in rows) == Counter({c: min(5, n) for c, n in counts.items()})
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)
