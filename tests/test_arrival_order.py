"""Messages that land out of offset order, redelivered ones, and idle partitions."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd

from salesflow.sources.tables import stream_messages
from salesflow.streaming import pipeline, product_windows

START = 1772409600000


def land(spark, folder, name, sales):
    """Sales made up for the test, one file of (partition, offset, seconds after START)."""
    value = lambda n: json.dumps({"product_name": f"p{n % 3}", "quantity": 1, "country": "Chile"})
    frame = spark.createDataFrame([(None, value(n), p, n, s) for p, n, s in sales], "key string, value string, partition int, offset long, s long")
    messages = frame.selectExpr("key", "value", "partition", "offset", f"timestamp_millis({START} + s * 1000) as timestamp")
    messages.coalesce(1).write.parquet(f"{folder}/{name}")


def test_files_out_of_offset_order_lose_nothing(spark, tmp_path):
    root, source = str(tmp_path / "root"), str(tmp_path / "source")
    for number, first in enumerate([20, 0, 30, 10, 20]):
        land(spark, source, f"part{number}", [(0, n, n) for n in range(first, first + 10)])
        pipeline.run(stream_messages(spark, f"{source}/*/*.parquet"), root, str(tmp_path / "checkpoint"))
    counts = {r.branch: tuple(r)[1:] for r in pipeline.branch_counts(spark, root).collect()}
    # all sales fall into one window, so none is late in whatever order they land
    assert set(counts.values()) == {(40, 40, 0, 0)} | {(40, 0, 40, 0)} and counts["product"] == counts["country"] == (40, 40, 0, 0)
    assert sum(r.quantity for r in product_windows.window_totals(spark, f"{root}/product").collect()) == 40
    published = spark.read.parquet(pipeline.topic_folder(root, pipeline.COUNTS)).collect()
    assert max(int(r.value) for r in published) == 40


def test_an_idle_partition_holds_nothing_back(spark, tmp_path):
    root, source = str(tmp_path / "root"), str(tmp_path / "source")
    land(spark, source, "first", [(1, 1, 0), *((0, n, n * 60) for n in range(1, 20))])
    land(spark, source, "second", [(0, n, n * 60) for n in range(20, 40)] + [(1, 2, 5), (0, 40, 0)])
    for _ in range(2):
        product_windows.start(stream_messages(spark, f"{source}/*/*.parquet", 1), root, str(tmp_path / "checkpoint")).awaitTermination()
    rows = product_windows.additions(spark, root).collect()
    # the idle partition's clock stands still, so its own late-coming sale counts
    assert [(r.partition, r.sales) for r in rows if r.late] == [(0, 1)]
    assert sum(r.sales for r in rows) == 42 and len(rows) == 42


def test_every_offset_is_taken_once():
    bits: dict[int, np.ndarray] = {0: np.zeros(product_windows.CHUNK, bool), 1: np.zeros(product_windows.CHUNK, bool)}
    far = product_windows.CHUNK + 3
    assert product_windows.unseen(np.array([3, 5, 3, far]), bits).tolist() == [True, True, False, True]
    assert product_windows.unseen(np.array([4, 5, far, far + 1]), bits).tolist() == [True, False, False, True]


def test_the_clock_moves_with_every_sale():
    times = [60_000, 119_999, 59_999, 120_000, 60_001]
    judged, clock = product_windows.judge(pd.DataFrame({"record_ms": times}), None, 60_000)
    assert judged["late"].tolist() == [False, False, True, False, True] and clock == 120_000
    assert product_windows.judge(pd.DataFrame({"record_ms": [1]}), clock, 60_000)[0]["late"].tolist() == [True]
