"""Tile counts, the topic archive and the sales fact table against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute_force as bf
import duckdb

from salesflow.operators import archive, tiles, warehouse
from salesflow.plans import table_queries as q

TOPICS = ["sale_messages", "profile_messages", "location_messages", "country_count_messages", "window_messages"]


def tile_by_hand(lat, lon, zoom):
    n = 2**zoom
    if abs(lat) > 86:
        y = 0 if lat > 0 else n - 1
    else:
        a = math.radians(lat)
        y = math.floor((1 - math.log(math.tan(a) + 1 / math.cos(a)) / math.pi) / 2 * n)
    return zoom, min(max(math.floor((lon + 180) / 360 * n), 0), n - 1), min(max(y, 0), n - 1)


def test_tile_counts(spark, data_dir):
    points = [r.location for r in q.geo_point_documents(spark, data_dir).collect() if r.location]
    want = Counter(tile_by_hand(p.lat, p.lon, z) for p in points for z in range(13))
    assert {tuple(r)[:3]: r.points for r in q.geo_tile_counts(spark, data_dir).collect()} == want


def test_tiles_at_the_edges(spark):
    points = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (85.06, 179.999), (-85.06, 0.0), None]
    df = spark.createDataFrame([(p,) for p in points], "location struct<lat:double,lon:double>")
    got = {tuple(r) for r in tiles.tile_counts(df, 1).collect()}
    assert got == {(0, 0, 0, 5), (1, 1, 0, 2), (1, 0, 1, 1), (1, 1, 1, 2)}


def test_topic_archive(spark, data_dir):
    for topic in TOPICS:
        duckdb.read_parquet(f"{data_dir}/{topic}.parquet").create_view(topic, replace=True)
    got = q.topic_archive(spark, data_dir)
    assert got.columns == ["topic", "day", "partition", "messages", "null_values", "min_offset", "max_offset", "value_bytes"]
    assert sorted(map(tuple, got.collect())) == sorted(duckdb.sql(archive.TOPIC_ARCHIVE_SQL).fetchall())


def test_archive_returns_every_message_once(spark, odd_dir, tmp_path):
    msgs = spark.read.parquet(f"{odd_dir}/sale_messages.parquet")
    folder = str(tmp_path / "archive")
    archive.archive_topics({"sales": msgs.where("offset % 3 = 0")}, folder)
    archive.archive_topics({"sales": msgs}, folder)  # adds the rest
    back = archive.read_archive(spark, folder).select(msgs.columns)
    assert back.count() == msgs.select("partition", "offset").distinct().count()
    assert back.exceptAll(msgs).count() == 0


def facts_by_hand(orders, history, stored):
    versions = defaultdict(list)
    for cid, city, country in stored:
        versions[cid].append((-math.inf, 0, city, country))
    for cid, version, city, country, start in history:
        versions[cid].append((start, version, city, country))
    for order in orders:
        cid, time = order[1], order[3]
        fitting = [v for v in versions[cid] if v[0] <= time] if cid is not None and time is not None else []
        yield (*order, *(max(fitting, key=lambda v: v[1])[1:] if fitting else (None,) * 3))


def test_sales_fact_load(spark, data_dir):
    orders = [tuple(r) for r in q.sales_raw_ingest(spark, data_dir).select(warehouse.FACT_COLUMNS).collect()]
    history = [(r[0], r.version, r.city, r.country, bf.ms(r.valid_from)) for r in q.customer_profile_history(spark, data_dir).collect()]
    stored = {(r["customer_id"], r["city"], r["country"]) for r in bf.read_rows(data_dir, "profile_store")}
    got = q.sales_fact_load(spark, data_dir).collect()
    assert Counter(map(tuple, got)) == Counter(facts_by_hand(orders, history, stored))


def test_profile_at_the_time_of_an_order(spark, tmp_path):
    hour = 3_600_000
    starts = [5, 10, 10, 2 * hour, 2 * hour + 1]  # version 2 is replaced in the same millisecond
    history = [("c", n, f"city {n}", None, None, None, None, t) for n, t in enumerate(starts, 1)]
    columns = "customer_id string, version int, city string, country string, email string, first_name string, last_name string"
    history = spark.createDataFrame(history, f"{columns}, ms long").selectExpr(
        "*", "timestamp_millis(ms) as valid_from", "timestamp_millis(lead(ms) over (order by version)) as valid_to"
    )
    stored = spark.createDataFrame([(c, f"old {c}", None, None, None, None) for c in ("c", "d")], columns.replace("version int, ", ""))
    times = [-(1 << 63), 4, 5, 9, 10, hour, 2 * hour - 1, 2 * hour, 2 * hour + 1, 9 * hour, (1 << 63) - 1, None]
    sales = [(f"{c} {t}", c, "p", t, 1, 1.0) for c in ("c", "d", "e", None) for t in times]
    orders = spark.createDataFrame(sales, "order_id string, customer_id string, product_id string, timestamp long, quantity int, price double")
    for _ in range(2):  # a second load changes nothing
        warehouse.load_warehouse(orders, history, stored, str(tmp_path))
        got = {r.order_id: r.profile_version for r in spark.read.parquet(f"{tmp_path}/sales_fact").collect()}
        assert [got[f"c {t}"] for t in times] == [0, 0, 1, 1, 3, 3, 3, 4, 5, 5, 5, None]
        assert [got[f"d {t}"] for t in times] == [0] * 11 + [None]
        assert {got[f"{c} {t}"] for c in ("e", None) for t in times} == {None} and len(got) == len(sales)
        dimension = spark.read.parquet(f"{tmp_path}/customer_dimension").collect()
        assert sorted((r.customer_id, r.version) for r in dimension) == [*(("c", n) for n in range(6)), ("d", 0)]
