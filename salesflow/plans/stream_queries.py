"""Queries over the sales topic: decoding and the four branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.session import configure
from salesflow.sources.tables import SALES_TOPIC, read_messages
from salesflow.operators import messages, windows


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, data_dir, SALES_TOPIC)


def sales_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sale message as typed sale columns; bad messages keep
    their row with null fields."""
    return messages.decode_sales(_sales(spark, data_dir))


def product_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per exact product name per one-minute window, nothing dropped."""
    return windows.product_window_sum(_sales(spark, data_dir))


def late_event_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales the windowed stream drops as late."""
    return windows.late_events(_sales(spark, data_dir))


def product_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per exact product name per one-minute window after the late rule."""
    return windows.product_window_stream(_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling product per window of the kept totals."""
    return windows.top_product_per_window(windows.product_window_stream(_sales(spark, data_dir)))


def window_total_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final window totals encoded as window-topic messages."""
    return messages.window_total_messages(windows.product_window_stream(_sales(spark, data_dir)))


def customer_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per distinct sale message, null fields when invalid."""
    from salesflow.operators import branches

    parsed = messages.with_parsed_value(_sales(spark, data_dir))
    return messages.distinct_messages(branches.customer_profiles(parsed).drop("profile_valid"))


def location_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One location point per distinct sale message with a new id."""
    from salesflow.operators import branches

    parsed = messages.with_parsed_value(_sales(spark, data_dir))
    return messages.distinct_messages(branches.locations(parsed))


def country_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale events per exact country text."""
    from salesflow.operators import countries

    return countries.count_by_country(countries.counted_messages(_sales(spark, data_dir)))


def country_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly changelog of running per-country counts."""
    from salesflow.operators import countries

    return countries.hourly_changelog(countries.counted_messages(_sales(spark, data_dir)))


def distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payload customer ids per country text."""
    from salesflow.operators import branches, countries

    counted = countries.counted_messages(_sales(spark, data_dir), customer_id=branches.customer_id_text())
    return countries.distinct_customers_by_country(counted)


def country_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country texts equal up to case, spacing or Unicode form."""
    from salesflow.operators import countries

    return countries.country_text_variants(countries.counted_messages(_sales(spark, data_dir)))


def country_sample_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five random counted messages per country text."""
    from salesflow.operators import countries

    from salesflow.session import materialize

    msgs = _sales(spark, data_dir)
    sample = materialize(countries.sample_per_country(countries.counted_messages(msgs)))
    # raw values are fetched for the sampled ids only, without parsing again
    values = msgs.select("partition", "offset", "value")
    joined = values.join(sample, ["partition", "offset"])
    return joined.select("country", "partition", "offset", "value").distinct()


def sales_processor_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-branch record counts of the four branches over one read."""
    from salesflow.operators import fanout

    return fanout.branch_counts(_sales(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages each branch rejects, with the raw value and a reason."""
    from salesflow.operators import fanout

    return fanout.rejected_records(_sales(spark, data_dir))


def late_sales_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, valid sales dropped as late and how far behind they were."""
    return windows.late_sales_by_partition(_sales(spark, data_dir))


def product_window_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final window totals of the exact stream stopped half way and resumed from its saved state."""
    from salesflow.streaming import product_windows

    return product_windows.resumed_product_windows(spark, data_dir)


def country_count_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest count per country in a history that a stream over all landed sales appends to."""
    from pyspark.sql import functions as F

    from salesflow.session import new_run_folder
    from salesflow.sources.tables import stream_topic
    from salesflow.streaming import native

    configure(spark)
    run = new_run_folder(spark, "country-history")
    native.start_country_history(stream_topic(spark, data_dir, SALES_TOPIC), f"{run}/history", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/history").groupBy("country").agg(F.max("customer_count").alias("customer_count"))


def watermark_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product totals per minute under one global watermark beside those under the late rule per partition."""
    from salesflow.streaming import watermark

    return watermark.watermark_comparison(_sales(spark, data_dir))


def stream_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the profile, location and country streams take and pass on per hourly micro-batch."""
    from salesflow.streaming import watch

    return watch.stream_figures(_sales(spark, data_dir))
