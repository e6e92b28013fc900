"""Stored tables filled from topics by streaming jobs.

Each micro-batch writes its usable rows (typed values plus their write order)
to ``rows/batch_id=N`` and its unusable messages to ``quarantine/batch_id=N``,
both with overwrite, so a retried batch replaces its own files.  The table is
the latest value per key and field over these rows, merged onto a stored table
when one is given.  Null fields leave the stored value alone, and replaying a
batch or landing a message twice changes nothing.

The Spark checkpoint keeps the source progress, so a stopped job resumes where
it ended.  To keep reads short, write the table out now and then and start anew
with it as the stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators import tables
from salesflow.operators.branches import message_uuid
from salesflow.schemas import PROFILE_VALUE_FIELDS
from salesflow.session import configure
from salesflow.sources.tables import COUNT_TOPIC, LOCATION_TOPIC, PROFILE_TOPIC, SALES_TOPIC, WINDOW_TOPIC
from salesflow.streaming.pipeline import COUNTS, LOCATIONS, PROFILES, WINDOWS, wait


@dataclass(frozen=True)
class KeyTable:
    """How one topic fills one key table."""

    name: str
    topic: str
    key_cols: list[str]
    value_cols: list[str]
    rows: Callable[[DataFrame], DataFrame]
    rejects: Callable[[DataFrame], DataFrame]
    # set when a key is first stored, and kept
    stored_once: tuple[str, ...] = ()


def _geo_rows(msgs: DataFrame) -> DataFrame:
    return tables.location_rows(msgs).withColumn("received_at", F.current_timestamp())


def _count_rows(msgs: DataFrame) -> DataFrame:
    """Every count message is a new row of the history, under an id of its own."""
    return tables.count_updates(msgs).select(
        *tables.WRITE_ORDER,
        message_uuid("count", "partition", "offset").alias("id"),
        F.col("key").alias("country"),
        "customer_count",
    )


def _window_rows(msgs: DataFrame) -> DataFrame:
    rows = tables.window_updates(msgs)
    return rows.where(
        F.col("window_start").isNotNull() & F.col("product_name").isNotNull() & F.col("quantity").isNotNull()
    ).drop("value")


SALES_RAW = KeyTable(
    "sales_raw", SALES_TOPIC, ["order_id"], tables.SALES_RAW_COLUMNS, tables.sales_raw_rows, tables.sales_raw_rejects
)
CUSTOMER_PROFILE = KeyTable(
    "customer_profile", PROFILE_TOPIC, ["customer_id"], PROFILE_VALUE_FIELDS, tables.profile_updates, tables.profile_rejects
)
GEO = KeyTable("geo", LOCATION_TOPIC, ["id"], ["latitude", "longitude"], _geo_rows, tables.geo_rejects, ("received_at",))
COUNT_HISTORY = KeyTable(
    "customer_counts_by_country", COUNT_TOPIC, ["id"], ["country", "customer_count"], _count_rows, tables.count_rejects
)
TOP_PRODUCT = KeyTable(
    "top_product_per_window",
    WINDOW_TOPIC,
    ["window_start", "product_name"],
    ["quantity"],
    _window_rows,
    tables.window_rejects,
)
# Names of the topics while they are live; landed ones are named as tables.
LIVE_TOPICS = {
    SALES_TOPIC: "sales-raw", PROFILE_TOPIC: PROFILES, LOCATION_TOPIC: LOCATIONS, COUNT_TOPIC: COUNTS, WINDOW_TOPIC: WINDOWS
}
ALL_TABLES = [SALES_RAW, CUSTOMER_PROFILE, GEO, COUNT_HISTORY, TOP_PRODUCT]


def process_batch(batch: DataFrame, batch_id: int, table: KeyTable, root: str) -> None:
    configure(batch.sparkSession)
    table.rows(batch).write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")
    table.rejects(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")


def accepted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every usable row so far, with its write order."""
    return spark.read.parquet(f"{root}/rows").drop("batch_id")


def start(messages: DataFrame, table: KeyTable, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start filling ``table`` from a streaming topic frame."""
    writer = messages.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, table, root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_all(topic: Callable[[str], DataFrame], root: str, checkpoint: str, available_now: bool = True) -> None:
    """Fill all five tables until their topics are drained or one fails.

    ``topic`` gives the streaming frame of a topic by name, landed or live.
    Each table has its own folder below ``root`` and ``checkpoint``; the same
    folders resume it.  A failure stops all five."""
    wait([start(topic(t.topic), t, f"{root}/{t.name}", f"{checkpoint}/{t.name}", available_now) for t in ALL_TABLES])


def current(spark: SparkSession, table: KeyTable, root: str, stored: DataFrame | None = None) -> DataFrame:
    """The table as of the last processed batch."""
    merged = tables.latest_per_key(accepted_rows(spark, root), table.key_cols, table.value_cols, table.stored_once)
    if stored is not None:
        merged = tables.merge_into(stored, merged, table.key_cols, table.value_cols)
    return merged


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")


def sink_totals(messages: DataFrame, table: KeyTable, root: str, stored: DataFrame | None = None) -> DataFrame:
    """One row on a table filled from ``messages``: distinct messages in, those
    without a value, accepted and rejected ones, and the table's rows."""
    spark = messages.sparkSession
    distinct_ids = lambda df: df.select("partition", "offset").distinct().select(F.count(F.lit(1))).scalar()
    ids = messages.select("partition", "offset", F.col("value").isNull().alias("empty")).distinct()
    read = ids.select(F.struct(F.count(F.lit(1)).alias("n"), F.count_if("empty").alias("empty"))).scalar()
    return spark.range(1).select(F.lit(table.name).alias("table_name"), read.alias("read")).select(
        "table_name",
        F.col("read.n").alias("messages_in"),
        F.col("read.empty").alias("null_values"),
        distinct_ids(spark.read.parquet(f"{root}/rows")).alias("accepted"),
        distinct_ids(quarantine(spark, root).where(F.col("value").isNotNull())).alias("rejected"),
        current(spark, table, root, stored).select(F.count(F.lit(1))).scalar().alias("table_rows"),
    )
