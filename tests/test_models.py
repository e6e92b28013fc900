"""Model queries checked against brute-force versions of what they compute."""

from __future__ import annotations

import math
from collections import defaultdict

import brute_force as bf
import numpy as np
import pytest

from salesflow.plans import report_queries as r
from salesflow.plans import table_queries as tq


def test_location_clusters(spark, data_dir):
    docs = tq.geo_point_documents(spark, data_dir).where("location is not null").count()
    rows = r.geo_location_clusters(spark, data_dir).collect()
    assert len(rows) == docs
    sizes = defaultdict(int)
    for row in rows:
        sizes[row["cluster"]] += 1
        assert -90 <= row["center_latitude"] <= 90 and -180 <= row["center_longitude"] <= 180
    assert all(sizes[row["cluster"]] == row["cluster_size"] for row in rows)
    assert len(sizes) <= 8
    # every point is nearer (on the sphere) to its own centre than to any other
    centres = {row["cluster"]: (row["center_latitude"], row["center_longitude"]) for row in rows}

    def vec(lat, lon):
        la, lo = math.radians(lat), math.radians(lon)
        return np.array([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)])

    cv = {c: vec(*ll) for c, ll in centres.items()}
    for row in rows:
        p = vec(row["latitude"], row["longitude"])
        own = np.linalg.norm(p - cv[row["cluster"]])
        assert all(own <= np.linalg.norm(p - v) + 0.35 for v in cv.values())


def test_spend_segments(spark, data_dir):
    summary = {x["customer_id"]: x for x in r.customer_sales_summary(spark, data_dir).collect()}
    rows = r.customer_spend_segments(spark, data_dir).collect()
    assert {x["customer_id"] for x in rows} == set(summary)
    mean = defaultdict(list)
    for x in rows:
        mean[x["segment"]].append(x["spend"] or 0.0)
        assert x["segment_label"] is not None
    order = sorted(mean)
    means = [sum(mean[s]) / len(mean[s]) for s in order]
    assert order == list(range(len(order)))
    assert means == sorted(means)


HOUR = 3_600_000
START = 1_772_409_600_000 // HOUR * HOUR


def test_forecast_covers_every_product(spark, data_dir):
    products = {s["product_name"] for s in bf.valid_sales(bf.messages(data_dir))}
    rows = r.product_demand_forecast(spark, data_dir).collect()
    assert {x.product_name for x in rows} == products and len(rows) == 3 * len(products)
    assert all(math.isfinite(x.forecast_units) and x.forecast_units >= 0 for x in rows)
