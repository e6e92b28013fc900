"""Queries that fill or read the stored key tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import archive, messages, reports, tables, tiles, warehouse
from salesflow.schemas import PROFILE_VALUE_FIELDS
from salesflow.session import configure, materialize, new_run_folder
from salesflow.sources.tables import (
    COUNT_TOPIC,
    LOCATION_TOPIC,
    PROFILE_TOPIC,
    SALES_TOPIC,
    WINDOW_TOPIC,
    read_messages,
    read_table,
    stream_topic,
)
from salesflow.streaming.sinks import write_table

# Countries named by the stored-history lookup.
NAMED_COUNTRIES = ["Kenya", "Madagascar", "Cameroon", "United States of America"]


def _topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, data_dir, topic)


def sales_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sale records encoded as sales-topic messages."""
    configure(spark)
    return messages.encode_sales(read_table(spark, data_dir, "order_records"))


def sales_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales_raw table: one row per order id, latest values."""
    return tables.sales_raw_upsert(_topic(spark, data_dir, SALES_TOPIC))


def customer_profile_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles merged with the profile topic."""
    msgs = _topic(spark, data_dir, PROFILE_TOPIC)
    return tables.customer_profile_upsert(msgs, read_table(spark, data_dir, "profile_store"))


def profile_merge_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles after merging the profile topic in three batches, the first of them twice.

    Each batch is merged into the writes kept so far, the repeated one too.  The
    batches are dealt by a hash, so each holds messages older than some of the
    batch before; the result equals a single merge."""
    from pyspark.sql import functions as F

    msgs = _topic(spark, data_dir, PROFILE_TOPIC)
    batch = F.pmod(F.xxhash64("partition", "offset"), F.lit(3))
    kept = None
    for batch_id in (0, 1, 2, 0):
        rows = tables.profile_updates(msgs.where(batch == batch_id))
        writes = rows if kept is None else kept.unionByName(rows)
        kept = materialize(tables.deciding_writes(writes, ["customer_id"], PROFILE_VALUE_FIELDS))
    merged = tables.latest_per_key(kept, ["customer_id"], PROFILE_VALUE_FIELDS)
    return tables.merge_into(read_table(spark, data_dir, "profile_store"), merged, ["customer_id"], PROFILE_VALUE_FIELDS)


def sales_tables_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five stored tables rebuilt from the sales topic alone: messages that reached each, its keys, and the newest message."""
    from salesflow.streaming import rebuild

    return rebuild.rebuild_report(spark, rebuild.rebuild_in_two_runs(spark, data_dir))


def derived_topics_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages of the four topics derived from the sales topic, with final counts and totals."""
    from salesflow.streaming import rebuild

    return rebuild.published_messages(spark, rebuild.process_in_two_runs(spark, data_dir))


def table_sinks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five stored tables filled by their streaming jobs: what each took in, rejected and holds."""
    from salesflow.streaming import upserts

    configure(spark)
    root = new_run_folder(spark, "table-sinks")
    upserts.run_all(lambda topic: stream_topic(spark, data_dir, topic), f"{root}/tables", f"{root}/checkpoints")
    profiles = read_table(spark, data_dir, "profile_store")
    report = None
    for table in upserts.ALL_TABLES:
        stored = profiles if table is upserts.CUSTOMER_PROFILE else None
        row = upserts.sink_totals(_topic(spark, data_dir, table.topic), table, f"{root}/tables/{table.name}", stored)
        report = row if report is None else report.unionByName(row)
    return report


def geo_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo table: one row per point id."""
    return tables.geo_upsert(_topic(spark, data_dir, LOCATION_TOPIC))


def geo_point_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map documents with a point field."""
    return tables.geo_documents(_topic(spark, data_dir, LOCATION_TOPIC))


def country_count_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows appended from the count topic."""
    return tables.count_history_append(_topic(spark, data_dir, COUNT_TOPIC))


def country_changelog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest count per country from the count topic."""
    return tables.changelog_latest(_topic(spark, data_dir, COUNT_TOPIC))


def top_product_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals stored from the window topic, latest replacing."""
    return tables.top_product_upsert(_topic(spark, data_dir, WINDOW_TOPIC))


def country_counts_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored count history."""
    configure(spark)
    return read_table(spark, data_dir, "count_history").select("id", "country", "customer_count")


def country_counts_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history rows of the named countries."""
    return tables.counts_in(country_counts_scan(spark, data_dir), NAMED_COUNTRIES)


def current_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest recorded count per country."""
    return tables.current_counts(country_counts_scan(spark, data_dir))


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned profile history from the profile topic."""
    return reports.profile_history(_topic(spark, data_dir, PROFILE_TOPIC))


def profile_changes_vs_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-level differences between stored and merged profiles."""
    stored = read_table(spark, data_dir, "profile_store")
    return reports.profile_changes(stored, customer_profile_sink(spark, data_dir))


def customer_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked through shared (normalised) email addresses."""
    from pyspark.sql import functions as F

    from salesflow.functions import json_fields as jf
    from salesflow.operators import graph

    parsed = messages.with_parsed_value(_topic(spark, data_dir, PROFILE_TOPIC).where(F.col("value").isNotNull()))
    edges = parsed.select(
        jf.string_only("v", "customer_id").alias("node"),
        graph.normalize_email(jf.string_only("v", "email")).alias("link"),
    ).where(F.col("node").isNotNull() & F.col("link").isNotNull())
    comps = graph.connected_components(edges)
    return comps.select(F.col("node").alias("customer_id"), "component_id", "component_size")


def sink_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages each table sink cannot use, per topic, with the raw value and
    the reason: the quarantine a data team reviews before replaying."""
    from pyspark.sql import functions as F

    parts = [
        (SALES_TOPIC, tables.sales_raw_rejects),
        (PROFILE_TOPIC, tables.profile_rejects),
        (LOCATION_TOPIC, tables.geo_rejects),
        (COUNT_TOPIC, tables.count_rejects),
        (WINDOW_TOPIC, tables.window_rejects),
    ]
    out = None
    for topic, rejects in parts:
        df = rejects(_topic(spark, data_dir, topic)).select(
            F.lit(topic).alias("topic"), "partition", "offset", "value", "reason"
        )
        out = df if out is None else out.unionByName(df)
    return out


def country_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored current country counts beside counts recomputed from the sales topic."""
    from salesflow.operators import countries

    history = country_counts_scan(spark, data_dir)
    recomputed = countries.count_by_country(countries.counted_messages(_topic(spark, data_dir, SALES_TOPIC)))
    return tables.count_reconciliation(history, recomputed)


def geo_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location points per map tile at every zoom level, as written for the map."""
    folder = new_run_folder(configure(spark), "tile-counts")
    write_table(tiles.tile_counts(geo_point_documents(spark, data_dir)), folder)
    return spark.read.parquet(folder)


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of an archive of all landed topics, after archiving them twice."""
    folder = new_run_folder(configure(spark), "topic-archive")
    topics = {t: _topic(spark, data_dir, t) for t in (SALES_TOPIC, PROFILE_TOPIC, LOCATION_TOPIC, COUNT_TOPIC, WINDOW_TOPIC)}
    for _ in range(2):
        archive.archive_topics(topics, folder)
    return archive.manifest(archive.read_archive(spark, folder))


def sales_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact table: every order with the profile its customer had at the time."""
    folder = new_run_folder(configure(spark), "warehouse")
    stored = read_table(spark, data_dir, "profile_store")
    warehouse.load_warehouse(sales_raw_ingest(spark, data_dir), customer_profile_history(spark, data_dir), stored, folder)
    return spark.read.parquet(f"{folder}/sales_fact")
