"""Recommendations on purchases made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd

from salesflow.operators import recommendations


def taste_purchases():
    """Customers who buy from one of four groups of products, and one purchase of each kept back."""
    rng = random.Random(3)
    bought, kept_back = [], {}
    for c in range(160):
        basket = rng.sample([f"g{c % 4} p{i}" for i in range(10)], 7)
        kept_back[f"c{c}"] = basket.pop()
        bought += [(f"c{c}", p) for p in basket]
    return bought + [("buys all", p) for p in sorted({p for _, p in bought})], kept_back


def test_recommendations_beat_the_most_popular_products(spark):
    bought, kept_back = taste_purchases()
    df = spark.createDataFrame(bought, "customer_id string, product_name string")
    got = recommendations.recommend(df, k=4).collect()
    popular = [p for p, _ in Counter(p for _, p in bought).most_common(4)]
    hits = sum(kept_back.get(r.customer_id) == r.product_name for r in got)
    assert hits > 0.8 * len(kept_back) > 2 * sum(p in popular for p in kept_back.values())
    assert not {(r.customer_id, r.product_name) for r in got} & set(bought)
    assert Counter(r.customer_id for r in got) == {c: 4 for c in kept_back}
    in_blocks = recommendations.recommend(df, k=4, block=13).collect()
    assert sorted(r[:3] for r in in_blocks) == sorted(r[:3] for r in got)


def test_no_purchases_give_no_recommendations(spark):
    empty = spark.createDataFrame([], "customer_id string, product_name string")
    assert recommendations.recommend(empty).collect() == []


def test_numbers_follow_the_order_of_names(spark):
    names = [f"n{i * 37 % 101:03}" for i in range(101)]
    df = spark.createDataFrame([(n,) for n in names * 2], "name string").repartition(7)
    assert sorted(map(tuple, recommendations.numbered(df, "name", "n").collect())) == [(n, i) for i, n in enumerate(sorted(names))]


def test_best_new_products_against_all_scores(spark):
    rng = np.random.default_rng(1)
    factors = rng.integers(-2, 3, (20, 3)).astype(float)  # many ties
    people = rng.integers(-2, 3, (150, 3)).astype(float)
    bought = [sorted(rng.choice(20, size=n % 21, replace=False).tolist()) for n in range(150)]
    rows = [(c, people[c].tolist(), bought[c]) for c in range(150)]
    df = spark.createDataFrame(rows, "customer int, features array<float>, bought array<int>")
    table = pd.DataFrame({"id": range(20), "features": list(factors)})
    got = recommendations.best_new_products(df, table, 3).collect()
    want = []
    for c in range(150):
        scores = sorted((-float(people[c] @ factors[p]), p) for p in range(20) if p not in bought[c])
        want += [(c, p, -s) for s, p in scores[:3]]
    assert sorted(map(tuple, got)) == sorted(want)
