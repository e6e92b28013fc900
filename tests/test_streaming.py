"""Streaming jobs: stop and resume, replayed batches, stream equals batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salesflow.plans import stream_queries as sq
from salesflow.sources.tables import SALES_TOPIC, read_messages, stream_messages
from salesflow.streaming import pipeline, product_windows


def _chunks(spark, data_dir, n):
    """Split the topic into n chunks of consecutive offsets per partition."""
    msgs = read_messages(spark, data_dir, SALES_TOPIC)
    bounds = msgs.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    part = F.least(
        F.lit(n - 1),
        F.floor((F.col("offset") - F.col("lo")) * n / (F.col("hi") - F.col("lo") + 1)).cast("int"),
    )
    marked = msgs.join(bounds, "partition").withColumn("chunk", part)
    return [marked.where(F.col("chunk") == i).drop("lo", "hi", "chunk") for i in range(n)]


def test_product_window_resume_equals_stream(spark, data_dir):
    resumed = {(r[0], r[1]): r[2] for r in product_windows.resumed_product_windows(spark, data_dir).collect()}
    direct = {(r[0], r[1]): r[2] for r in sq.product_window_stream(spark, data_dir).collect()}
    assert resumed == direct


def test_processor_resumes_and_equals_the_batch_queries(spark, odd_dir, tmp_path):
    src, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    chunks = _chunks(spark, odd_dir, 3)
    for landed in ([0], [1, 2], [0]):
        # the last run only gets messages again that were processed before
        for i in landed:
            chunks[i].write.parquet(f"{src}/c{len(os.listdir(src)) if os.path.exists(src) else 0}")
        pipeline.run(stream_messages(spark, f"{src}/*/*.parquet"), root, ckpt)
    counts = {r["branch"]: tuple(r)[1:] for r in pipeline.branch_counts(spark, root).collect()}
    assert counts == {r["branch"]: tuple(r)[1:] for r in sq.sales_processor_fanout(spark, odd_dir).collect()}
    rejected = spark.read.parquet(f"{root}/rejects").drop("batch_id")
    assert sorted(map(repr, rejected.collect())) == sorted(map(repr, sq.rejected_records(spark, odd_dir).select(*rejected.columns).collect()))
    totals = {(r[0], r[1]): r[2] for r in product_windows.window_totals(spark, f"{root}/product").collect()}
    assert totals == {(r[0], r[1]): r[2] for r in sq.product_window_stream(spark, odd_dir).collect()}


def test_native_country_history_resumes(spark, odd_dir, tmp_path):
    from salesflow.streaming import native

    src, hist, ckpt = str(tmp_path / "in"), str(tmp_path / "hist"), str(tmp_path / "ckpt")
    chunks = _chunks(spark, odd_dir, 2)
    chunks[0].write.parquet(f"{src}/c0")
    q = native.start_country_history(stream_messages(spark, f"{src}/*/*.parquet"), hist, ckpt)
    q.awaitTermination()
    assert q.lastProgress["observedMetrics"]["counted"]["records"] > 0
    q.stop()
    chunks[1].write.parquet(f"{src}/c1")
    q = native.start_country_history(stream_messages(spark, f"{src}/*/*.parquet"), hist, ckpt)
    q.awaitTermination()
    q.stop()
    history = spark.read.parquet(hist)
    assert history.select("id").distinct().count() == history.count()
    latest = {r[0]: r[1] for r in history.groupBy("country").agg(F.max("customer_count")).collect()}
    # the state store counts landed rows as they come (copies included), so
    # compare with counts over the landed rows
    from salesflow.operators import branches
    from salesflow.operators.messages import with_parsed_value

    raw = with_parsed_value(read_messages(spark, odd_dir, SALES_TOPIC)).withColumn("country", branches.country_text())
    want = {r[0]: r[1] for r in raw.where(F.col("country").isNotNull()).groupBy("country").count().collect()}
    assert latest == want
    assert {r[0]: r[1] for r in sq.country_count_history_stream(spark, odd_dir).collect()} == want


def test_watermarked_windows_match_exact_rule_without_late_data(spark, tmp_path):
    from salesflow.streaming import native

    # made-up sale messages: one product, no late arrivals
    rows = [
        ("c1", '{"product_name":"p","quantity":2}', 0, 1, "2026-03-02 00:00:01"),
        ("c1", '{"product_name":"p","quantity":3}', 0, 2, "2026-03-02 00:00:30"),
        ("c1", '{"product_name":"p","quantity":4}', 0, 3, "2026-03-02 00:01:05"),
    ]
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset bigint, ts string").select(
        "key", "value", "partition", "offset", F.to_timestamp("ts").alias("timestamp")
    )
    src = str(tmp_path / "src")
    df.write.parquet(src)
    q = native.start_windows(stream_messages(spark, src), "native_windows_test", str(tmp_path / "ck"))
    q.awaitTermination()
    got = {(r[0], r[1]): r[2] for r in spark.table("native_windows_test").collect()}
    q.stop()
    assert got == {(1772409600000, "p"): 5, (1772409660000, "p"): 4}


def test_profile_upsert_stream_resumes(spark, odd_dir, tmp_path):
    from salesflow.plans import table_queries as tq
    from salesflow.sources.tables import PROFILE_TOPIC, read_table
    from salesflow.streaming import upserts

    msgs = read_messages(spark, odd_dir, PROFILE_TOPIC)
    bounds = msgs.groupBy("partition").agg(((F.min("offset") + F.max("offset")) / 2).alias("mid"))
    marked = msgs.join(bounds, "partition")
    src, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    marked.where("offset <= mid").drop("mid").write.parquet(f"{src}/a")
    q = upserts.start(stream_messages(spark, f"{src}/*/*.parquet"), upserts.CUSTOMER_PROFILE, root, ckpt)
    q.awaitTermination()
    q.stop()
    marked.where("offset > mid").drop("mid").write.parquet(f"{src}/b")
    q = upserts.start(stream_messages(spark, f"{src}/*/*.parquet"), upserts.CUSTOMER_PROFILE, root, ckpt)
    q.awaitTermination()
    q.stop()
    stored = read_table(spark, odd_dir, "profile_store")
    got = sorted(tuple(r) for r in upserts.current(spark, upserts.CUSTOMER_PROFILE, root, stored).collect())
    want = sorted(tuple(r) for r in tq.customer_profile_sink(spark, odd_dir).collect())
    assert got == want
    # replaying the second batch leaves the table unchanged
    upserts.process_batch(marked.where("offset > mid").drop("mid"), 1, upserts.CUSTOMER_PROFILE, root)
    again = sorted(tuple(r) for r in upserts.current(spark, upserts.CUSTOMER_PROFILE, root, stored).collect())
    assert again == want
    assert upserts.quarantine(spark, root).count() == tq.sink_quarantine(spark, odd_dir).where(
        "topic = 'profile_messages'"
    ).count()


def test_sales_raw_stream_equals_batch(spark, odd_dir, tmp_path):
    from salesflow.plans import table_queries as tq
    from salesflow.streaming import upserts

    root = str(tmp_path / "raw")
    for i, chunk in enumerate(_chunks(spark, odd_dir, 3)):
        upserts.process_batch(chunk, i, upserts.SALES_RAW, root)
    got = upserts.current(spark, upserts.SALES_RAW, root).select("order_id", *upserts.SALES_RAW.value_cols)
    want = tq.sales_raw_ingest(spark, odd_dir)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_native_distinct_customers_equals_batch(spark, odd_dir, tmp_path):
    from salesflow.streaming import native

    src = str(tmp_path / "in")
    for i, chunk in enumerate(_chunks(spark, odd_dir, 2)):
        chunk.write.parquet(f"{src}/c{i}")
    q = (
        native.distinct_customers(stream_messages(spark, f"{src}/*/*.parquet", max_files_per_trigger=1))
        .writeStream.outputMode("update").format("memory").queryName("native_distinct_test")
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    q.stop()
    got = {r[0]: r[1] for r in spark.table("native_distinct_test").groupBy("country").agg(F.max("customer_count")).collect()}
    want = {r[0]: r[1] for r in sq.distinct_customers_by_country(spark, odd_dir).collect()}
    assert got == want


def test_native_best_sellers_of_closed_windows(spark, tmp_path):
    from salesflow.streaming import native

    # made-up sales: two products tie in the first minute; a later sale closes it
    rows = [
        ("c1", '{"product_name":"b","quantity":2}', 0, 1, "2026-03-02 00:00:01"),
        ("c1", '{"product_name":"a","quantity":2}', 0, 2, "2026-03-02 00:00:30"),
        ("c1", '{"product_name":"c","quantity":1}', 0, 3, "2026-03-02 00:00:40"),
        ("c1", '{"product_name":"z","quantity":9}', 0, 4, "2026-03-02 00:05:00"),
    ]
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset bigint, ts string").select(
        "key", "value", "partition", "offset", F.to_timestamp("ts").alias("timestamp")
    )
    src = str(tmp_path / "src")
    df.write.parquet(src)
    q = (
        native.best_sellers(stream_messages(spark, src))
        .writeStream.outputMode("append").format("memory").queryName("native_best_test")
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    q.stop()
    got = [tuple(r) for r in spark.table("native_best_test").collect()]
    assert got == [(1772409600000, "a", 2, 1)]
