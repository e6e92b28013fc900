"""Windowed product totals, the stream clock and top-k reports.

Product sales are summed per exact name in one-minute tumbling windows of
message time.  A live stream drops a sale when its window had already closed:
per Kafka partition, in offset order, the stream time is the largest message
time among earlier valid sales, and a sale whose window end is at or before it
is late.  The clock is computed with a bucketed ordered scan, so one busy
partition never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.numeric import floor_to, wrapping_sum
from salesflow.operators import branches
from salesflow.operators.messages import distinct_messages, with_parsed_value
from salesflow.operators.ordered import DEFAULT_BUCKET_BITS, running_max_before

WINDOW_MS = 60_000
HOUR_MS = 3_600_000


def valid_sales(msgs: DataFrame, **extra: Column) -> DataFrame:
    """Valid product sales (not yet deduplicated): partition, offset,
    record_ms, record_ts, product_name, quantity and any ``extra`` columns
    (name = expression of the parsed value ``v``)."""
    parsed = branches.with_product_sale(with_parsed_value(msgs), **extra)
    return parsed.where("sale_valid").select(
        "partition", "offset", "record_ms", "record_ts", "product_name", "quantity", *extra
    )


def window_sums(sales: DataFrame, size_ms: int = WINDOW_MS, group: str = "product_name") -> DataFrame:
    """Sum quantity per window start and group, wrapping in 64 bits."""
    return (
        sales.withColumn("window_start", floor_to(F.col("record_ms"), size_ms))
        .groupBy("window_start", group)
        .agg(wrapping_sum(F.col("quantity")).alias("quantity"))
    )


def product_window_sum(msgs: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Totals per window and exact name over every valid distinct sale (no
    late rule)."""
    return window_sums(distinct_messages(valid_sales(msgs)), size_ms)


def with_stream_clock(
    sales: DataFrame,
    size_ms: int = WINDOW_MS,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    initial_clock: DataFrame | None = None,
    materialize_rows: bool = True,
) -> DataFrame:
    """Deduplicate valid sales and add ``stream_time`` (largest message time of
    earlier valid sales in the partition, in offset order), ``window_start``
    and ``late``.

    ``initial_clock`` (partition, stream_time) carries the clock of data
    processed before, for a resumed stream."""
    clocked = running_max_before(
        sales, ["partition"], "offset", "record_ms", "stream_time",
        bucket_bits=bucket_bits, initial=initial_clock, materialize_rows=materialize_rows,
    )
    window_start = floor_to(F.col("record_ms"), size_ms)
    return clocked.withColumn("window_start", window_start).withColumn(
        "late", F.coalesce(window_start + F.lit(size_ms) <= F.col("stream_time"), F.lit(False))
    )


def late_events(msgs: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Valid sales the windowed stream drops because their window had closed."""
    return with_stream_clock(valid_sales(msgs), size_ms).where("late").select(
        "partition", "offset", "window_start", "product_name", "quantity", "stream_time"
    )


def product_window_stream(msgs: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Totals per window and exact name of the sales the stream keeps."""
    kept = with_stream_clock(valid_sales(msgs), size_ms).where(~F.col("late"))
    return kept.groupBy("window_start", "product_name").agg(wrapping_sum(F.col("quantity")).alias("quantity"))


def top_k(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows per group under ``order``, numbered from 1.

    Ranking runs twice: first within (group, salt) where the salt is a hash of
    ``salt_col``, then over the at most ``k * salt_buckets`` survivors per
    group, so a group with very many rows is split across tasks.  Without
    groups it is a global top-k: each task keeps its own best k and only
    those are merged."""
    if not group_cols:
        best = df.orderBy(*order).limit(k)
        return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    if salt_col is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        w1 = Window.partitionBy(*group_cols, salt).orderBy(*order)
        df = df.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def top_product_per_window(totals: DataFrame) -> DataFrame:
    """The best seller of each window (largest quantity, ties to the smallest
    name in code point order), as one aggregate: ``bitwise_not`` turns the
    largest quantity into the smallest key without overflow."""
    best = totals.groupBy("window_start").agg(
        F.min(F.struct(F.bitwise_not(F.col("quantity")).alias("nq"), F.col("product_name").alias("n"))).alias("b")
    )
    return best.select(
        "window_start",
        F.col("b.n").alias("product_name"),
        F.bitwise_not(F.col("b.nq")).alias("quantity"),
        F.lit(1).alias("rank"),
    )


def late_sales_by_partition(msgs: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per topic partition: valid sales, those dropped as late, the units
    they carried, and how far behind the partition's clock the latest-arriving
    late sale was (stream time minus its message time, in ms)."""
    clocked = with_stream_clock(valid_sales(msgs), size_ms)
    late = F.col("late")
    behind = F.when(late, F.col("stream_time") - F.col("record_ms"))
    return clocked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("valid_sales"),
        F.count(F.when(late, 1)).alias("late_sales"),
        wrapping_sum(F.when(late, F.col("quantity")).otherwise(F.lit(0))).alias("late_units"),
        F.coalesce(F.max(behind), F.lit(0)).cast("bigint").alias("max_behind_ms"),
    )
