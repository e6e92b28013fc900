"""From the sales topic to all stored tables: the processor and the table sinks in one run.

The sale messages are landed in two parts, and everything is stopped in
between, so that the second part is taken up from saved progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import tables
from salesflow.session import configure, new_run_folder
from salesflow.sources.tables import SALES_TOPIC, read_messages, stream_messages
from salesflow.streaming import pipeline, product_windows, upserts


def offset_halves(messages: DataFrame) -> list[DataFrame]:
    """The messages in the lower and in the upper half of their partition's offsets."""
    bounds = messages.groupBy("partition").agg(((F.min("offset") + F.max("offset")) / 2).alias("__middle"))
    # one row per topic partition: bounded by the topic's partition count
    placed = messages.join(F.broadcast(bounds), "partition")
    lower = F.col("offset") <= F.col("__middle")
    return [placed.where(half).select(*messages.columns) for half in (lower, ~lower)]


def in_two_runs(spark: SparkSession, data_dir: str, purpose: str, job: Callable[[str, str], None]) -> str:
    """Run ``job(landed files, folder of the run)`` after each half of the sale messages has landed."""
    configure(spark)
    run = new_run_folder(spark, purpose)
    for number, half in enumerate(offset_halves(read_messages(spark, data_dir, SALES_TOPIC))):
        half.write.parquet(f"{run}/sales/part{number}")
        job(f"{run}/sales/*/*.parquet", run)
    return run


def process_in_two_runs(spark: SparkSession, data_dir: str) -> str:
    """Publish the derived topics; returns the folder of the run."""
    process = lambda landed, run: pipeline.run(stream_messages(spark, landed), run, f"{run}/checkpoints")
    return in_two_runs(spark, data_dir, "derived-topics", process)


def rebuild_in_two_runs(spark: SparkSession, data_dir: str) -> str:
    """Publish the derived topics and fill all stored tables from them; returns the folder of the run."""

    def rebuild(landed: str, run: str) -> None:
        pipeline.run(stream_messages(spark, landed), run, f"{run}/checkpoints")

        def topic(name: str) -> DataFrame:
            derived = upserts.LIVE_TOPICS[name]
            return stream_messages(spark, landed if name == SALES_TOPIC else pipeline.topic_folder(run, derived))

        upserts.run_all(topic, f"{run}/tables", f"{run}/table-checkpoints")

    return in_two_runs(spark, data_dir, "tables-rebuild", rebuild)


def published_messages(spark: SparkSession, run: str) -> DataFrame:
    """topic, key and value of all profile and location messages, and of the last message on each
    country's count and each window's and product's total."""
    read = lambda topic: spark.read.parquet(pipeline.topic_folder(run, topic)).drop("batch_id").withColumn("topic", F.lit(topic))
    columns = ["topic", "key", "value"]
    found = read(pipeline.PROFILES).unionByName(read(pipeline.LOCATIONS)).select(*columns)
    order = F.struct("partition", "offset")
    counts = read(pipeline.COUNTS).groupBy("topic", "key").agg(F.max_by("value", order).alias("value"))
    name = F.get_json_object("value", "$.product_name").alias("name")
    totals = read(pipeline.WINDOWS).groupBy("topic", "key", name).agg(F.max_by("value", order).alias("value"))
    return found.unionByName(counts.select(*columns)).unionByName(totals.select(*columns))


def rebuild_report(spark: SparkSession, run: str) -> DataFrame:
    """Per stored table: sale messages that reached it, its keys, and the newest of those messages."""
    report = None
    for table in upserts.ALL_TABLES:
        folder = f"{run}/tables/{table.name}"
        rows = upserts.accepted_rows(spark, folder)
        if table is upserts.COUNT_HISTORY:
            largest = rows.groupBy("country").agg(F.max("customer_count").alias("n"), F.max("record_ts").alias("newest"))
            source = largest.agg(F.sum("n").alias("n"), F.max("newest").alias("newest"), F.count(F.lit(1)).alias("keys"))
        elif table is upserts.TOP_PRODUCT:
            kept = product_windows.additions(spark, f"{run}/product").where(~F.col("late"))
            source = kept.agg(F.sum("sales").alias("n"), F.timestamp_millis(F.max("newest_ms")).alias("newest"))
            source = source.withColumn("keys", rows.select(*table.key_cols).distinct().select(F.count(F.lit(1))).scalar())
        else:
            ids = rows.select(*tables.WRITE_ORDER).distinct()
            source = ids.agg(F.count(F.lit(1)).alias("n"), F.max("record_ts").alias("newest"))
            source = source.withColumn("keys", rows.select(*table.key_cols).distinct().select(F.count(F.lit(1))).scalar())
        row = source.select(
            F.lit(table.name).alias("table_name"), F.coalesce("n", F.lit(0)).cast("long").alias("source_messages"),
            F.col("keys").alias("stored_keys"), F.col("newest").alias("newest_message"),
        )
        report = row if report is None else report.unionByName(row)
    return report
