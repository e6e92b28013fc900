"""The country branch: per-country sale counts and what derives from them.

A message counts for the country text it carries (see
``branches.country_text``); counts are of sale events, not customers.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.numeric import floor_to
from salesflow.operators import branches
from salesflow.operators.messages import derive_once, distinct_messages, with_parsed_value
from salesflow.session import materialize

HOUR_MS = 3_600_000


def counted_messages(msgs: DataFrame, **extra: Column) -> DataFrame:
    """Distinct counted messages: partition, offset, record_ms, record_ts,
    country and any ``extra`` columns (name = expression of the parsed value
    ``v``), each evaluated once per message."""
    parsed = derive_once(with_parsed_value(msgs), {"country": branches.country_text(), **extra})
    return distinct_messages(
        parsed.where(F.col("country").isNotNull()).select(
            "partition", "offset", "record_ms", "record_ts", "country", *extra
        )
    )


def count_by_country(counted: DataFrame) -> DataFrame:
    """Number of counted messages per exact country text."""
    return counted.groupBy("country").agg(F.count(F.lit(1)).alias("customer_count"))


def hourly_changelog(counted: DataFrame, epoch_ms: int = HOUR_MS) -> DataFrame:
    """Running counts per country as a stream emitting once per epoch would:
    one row per epoch and country changed in it, holding the total so far.

    The per-epoch counts are aggregated first; the running total is a window
    over one country's epochs (one row per epoch), so its size is bounded by
    the time span, not by the number of messages."""
    per_epoch = counted.groupBy(floor_to(F.col("record_ms"), epoch_ms).alias("epoch_ms"), "country").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("country").orderBy("epoch_ms").rowsBetween(Window.unboundedPreceding, 0)
    return per_epoch.select(
        F.timestamp_millis("epoch_ms").alias("hour_start"),
        "country",
        F.sum("n").over(w).alias("customer_count"),
    )


def distinct_customers_by_country(counted: DataFrame) -> DataFrame:
    """Distinct payload customer ids per country text (0 when none).

    Needs ``customer_id`` (the JSON-string field) on the counted rows.
    Distinct counts are duplicate-proof, and Spark plans them as a two-level
    aggregate, so a hot country is pre-aggregated before the last shuffle."""
    return counted.groupBy("country").agg(F.countDistinct("customer_id").alias("customer_count"))


def normalized_text_udf():
    """Pandas UDF: NFKC form, outer Unicode white space stripped, Unicode
    lower case.  Built as a closure so Spark ships it to workers by value."""

    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).strip().lower())

    return F.pandas_udf(normalize, "string")


def country_text_variants(counted: DataFrame) -> DataFrame:
    """Country texts that differ only in case, spacing or Unicode form.

    Texts are counted first, so the Python normalisation runs once per
    distinct text, never per message."""
    per_text = count_by_country(counted).withColumnRenamed("customer_count", "messages")
    normalized = per_text.withColumn("normalized", normalized_text_udf()(F.col("country")))
    w = Window.partitionBy("normalized")
    return (
        normalized.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") >= 2)
        .select("normalized", F.col("country").alias("variant"), "messages")
    )


def sample_per_country(counted: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """A uniform random sample of ``min(k, n)`` counted messages per country.

    Each message gets a uniform key from a seeded hash of its id; the sample
    is the k smallest keys per country.  Spark applies the limit in every map
    task first, so at most k rows per country and task are shuffled."""
    place = F.row_number().over(
        Window.partitionBy("country").orderBy(F.xxhash64(F.lit(seed), "partition", "offset"), "partition", "offset")
    )
    return counted.withColumn("__r", place).where(F.col("__r") <= k).drop("__r")
