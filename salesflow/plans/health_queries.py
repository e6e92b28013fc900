"""Topic-health queries over the sales topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import diagnostics, payloads
from salesflow.session import configure
from salesflow.sources.tables import SALES_TOPIC, read_messages


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, data_dir, SALES_TOPIC)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages landed more than once at the same partition and offset."""
    return diagnostics.redelivered(_sales(spark, data_dir))


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: offset range landed and offsets missing inside it."""
    return diagnostics.offset_gaps(_sales(spark, data_dir))


def partition_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: messages timed earlier than an earlier offset, and the largest lag."""
    return diagnostics.lateness(_sales(spark, data_dir))


def clock_skew_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: message time minus the sale's own timestamp."""
    return diagnostics.clock_skew(_sales(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest message keys and their share of all messages."""
    return diagnostics.hot_keys(_sales(spark, data_dir))


def key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key differs from the customer id in the payload."""
    return diagnostics.key_mismatch(_sales(spark, data_dir))


def message_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per minute of message time, and those without a value."""
    return diagnostics.message_rate(_sales(spark, data_dir))


def payload_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that the sale payloads carry, and since when."""
    return payloads.payload_field_types(_sales(spark, data_dir))
