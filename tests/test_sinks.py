"""Writers: messages and map documents survive a write and read back."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesflow.plans import table_queries as tq
from salesflow.plans import stream_queries as sq
from salesflow.streaming import sinks


def test_published_sales_round_trip_through_a_topic_folder(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "sales-topic")
    published = tq.sales_publish(spark, odd_dir)
    sinks.write_messages(published, folder, batch_id=0)
    sinks.write_messages(published, folder, batch_id=0)  # a retried batch replaces its files
    back = spark.read.parquet(folder).select("key", "value")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, published.collect()), key=repr)


def test_window_messages_round_trip(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "window-topic")
    sinks.write_messages(sq.window_total_messages(spark, odd_dir), folder)
    back = spark.read.parquet(folder).select(
        F.col("key").cast("bigint").alias("window_start"),
        F.get_json_object("value", "$.product_name").alias("product_name"),
        F.get_json_object("value", "$.quantity").cast("bigint").alias("quantity"),
    )
    want = sq.product_window_stream(spark, odd_dir)
    assert sorted(back.collect()) == sorted(want.collect())


def test_map_documents_written_as_json_lines(spark, odd_dir, tmp_path):
    import json
    import os

    folder = str(tmp_path / "geo-docs")
    docs = tq.geo_point_documents(spark, odd_dir)
    sinks.write_documents(docs, folder)
    lines = []
    for name in os.listdir(folder):
        if name.endswith(".json"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines += [json.loads(line) for line in fh if line.strip()]
    assert len(lines) == docs.count()
    for doc in lines:
        if "location" in doc:
            assert set(doc["location"]) == {"lat", "lon"}
            assert -90 <= doc["location"]["lat"] <= 90 and -180 <= doc["location"]["lon"] <= 180
