"""Branches as native Structured Streaming aggregations.

These use Spark's own state store, so a restart from the same checkpoint
location resumes the running counts and window totals.  The window stream
here applies Spark's watermark (global, advanced between micro-batches)
instead of the per-partition clock of ``product_windows``; the two agree
when each partition's late sales arrive in a later micro-batch than the sale
that closed their window, and differ otherwise.  Use ``product_windows`` when
the exact per-partition rule matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.functions.numeric import epoch_ms
from salesflow.operators import branches
from salesflow.operators.messages import with_parsed_value
from salesflow.operators.tables import count_history_append
from salesflow.streaming.sinks import write_table


def tap(df: DataFrame, label: str) -> DataFrame:
    """Count records flowing through without changing them; the counts show
    in the query's progress (``lastProgress["observedMetrics"][label]``)."""
    return df.observe(label, F.count(F.lit(1)).alias("records"))


def country_counts(messages: DataFrame) -> DataFrame:
    """Running counts per country text (use update output mode)."""
    parsed = with_parsed_value(messages).withColumn("country", branches.country_text())
    return parsed.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("customer_count")
    )


def watermarked_product_windows(messages: DataFrame, grace: str = "0 seconds") -> DataFrame:
    """Per-minute product totals with Spark's watermark on message time.

    The watermark is set after the validity filter, so invalid sales never
    advance it."""
    parsed = branches.with_product_sale(with_parsed_value(messages)).where("sale_valid")
    return (
        parsed.withWatermark("record_ts", grace)
        .groupBy(F.window("record_ts", "1 minute"), "product_name")
        .agg(F.sum("quantity").alias("quantity"))
        .select(epoch_ms(F.col("window.start")).alias("window_start"), "product_name", "quantity")
    )


def start_country_history(messages: DataFrame, history_folder: str, checkpoint: str) -> StreamingQuery:
    """Keep running country counts in the state store and append every
    changed count to the count history table, one folder per batch."""

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.col("country").alias("key"),
            F.col("customer_count").cast("string").alias("value"),
            F.lit(batch_id).cast("int").alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )
        write_table(count_history_append(rows), history_folder, batch_id)

    counts = tap(country_counts(messages), "counted")
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_windows(messages: DataFrame, sink_table: str, checkpoint: str, grace: str = "0 seconds") -> StreamingQuery:
    """Publish updated window totals to an in-memory table (update mode)."""
    return (
        watermarked_product_windows(messages, grace)
        .writeStream.outputMode("update")
        .format("memory")
        .queryName(sink_table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def distinct_customers(messages: DataFrame) -> DataFrame:
    """Running distinct payload customers per country text (update mode).

    Each (country, customer) pair is kept once in the deduplication state,
    which grows with the number of customers; messages without a customer id
    keep their country at 0."""
    parsed = with_parsed_value(messages).select(
        branches.country_text().alias("country"), branches.customer_id_text().alias("customer_id")
    )
    pairs = parsed.where(F.col("country").isNotNull()).dropDuplicates(["country", "customer_id"])
    return pairs.groupBy("country").agg(F.count("customer_id").alias("customer_count"))


def best_sellers(messages: DataFrame, grace: str = "0 seconds") -> DataFrame:
    """The best-selling product of each closed one-minute window (append mode).

    Two stateful aggregations are chained: window totals, then the smallest
    (bitwise-not quantity, name) per window, so ties go to the first name in
    code point order.  Append mode emits each window once the watermark has
    passed it, with its final winner."""
    parsed = branches.with_product_sale(with_parsed_value(messages)).where("sale_valid")
    totals = (
        parsed.withWatermark("record_ts", grace)
        .groupBy(F.window("record_ts", "1 minute").alias("w"), "product_name")
        .agg(F.sum("quantity").alias("quantity"))
    )
    best = totals.groupBy("w").agg(
        F.min(F.struct(F.bitwise_not(F.col("quantity")).alias("nq"), F.col("product_name").alias("n"))).alias("b")
    )
    return best.select(
        epoch_ms(F.col("w.start")).alias("window_start"),
        F.col("b.n").alias("product_name"),
        F.bitwise_not(F.col("b.nq")).alias("quantity"),
        F.lit(1).alias("rank"),
    )
