"""The command line runs a named query and writes its result."""

from __future__ import annotations

from salesflow.cli import main
from salesflow.plans import health_queries


def test_run_writes_the_query_result(spark, odd_dir, tmp_path):
    out = str(tmp_path / "hot")
    main(["run", "health_queries.hot_keys", "--data", odd_dir, "--out", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in health_queries.hot_keys(spark, odd_dir).collect())


def test_queries_lists_every_named_query(capsys):
    main(["queries"])
    listed = capsys.readouterr().out.splitlines()
    assert any(line.startswith("stream_queries.product_window_stream:") for line in listed)
    assert all(line.split(":", 1)[1].strip() for line in listed)
