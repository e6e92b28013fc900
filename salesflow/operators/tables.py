"""Primary-key tables filled from topics, and reads of the stored tables.

A write to a key table is an upsert: the last write per key wins field by
field, and a null field leaves the stored value alone.  Here that is one
aggregate per key: every column takes ``max_by`` of its non-null values in
write order (message timestamp, then partition, then offset).  Copies of a
message carry the same write order and values, so the merge needs no
deduplication, and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import json_fields as jf
from salesflow.operators import branches
from salesflow.operators.messages import decoded_sale_columns, derive_once, distinct_messages, with_parsed_value
from salesflow.schemas import PROFILE_VALUE_FIELDS, SALE_FIELDS

WRITE_ORDER = ["record_ts", "partition", "offset"]


def write_order() -> Column:
    return F.struct(*[F.col(c) for c in WRITE_ORDER])


def latest_per_key(
    rows: DataFrame, key_cols: list[str], value_cols: list[str], smallest_cols: Iterable[str] = ()
) -> DataFrame:
    """Per key, each value column's latest non-null value in write order, and
    the smallest value of each of ``smallest_cols``."""
    order = write_order()
    return rows.groupBy(*key_cols).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in value_cols],
        *[F.min(c).alias(c) for c in smallest_cols],
    )


def deciding_writes(
    rows: DataFrame, key_cols: list[str], value_cols: list[str], smallest_cols: Iterable[str] = ()
) -> DataFrame:
    """The writes that still decide a value, each with those values only.

    ``latest_per_key`` gives the same table for them as for all rows, also after
    more rows are added, whatever their write order."""
    order = write_order()
    write = lambda c: F.when(F.col(c).isNotNull(), F.struct(order.alias("order"), F.col(c).alias("value")))
    kept = rows.groupBy(*key_cols).agg(
        F.max(order).alias("__last"),
        *[F.max(write(c)).alias(c) for c in value_cols],
        *[F.min(c).alias(c) for c in smallest_cols],
    )
    orders = F.array_distinct(F.array_compact(F.array("__last", *[F.col(f"{c}.order") for c in value_cols])))
    return kept.withColumn("__order", F.explode(orders)).select(
        *[F.col(f"__order.{c}") for c in WRITE_ORDER],
        *key_cols,
        *[F.when(F.col(f"{c}.order") == F.col("__order"), F.col(f"{c}.value")).alias(c) for c in value_cols],
        *smallest_cols,
    )


def merge_into(stored: DataFrame, updates: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Stored rows overlaid with merged updates: an update's non-null field
    replaces the stored one; keys on either side are kept."""
    s = stored.select(*key_cols, *[F.col(c).alias(f"__s_{c}") for c in value_cols])
    u = updates.select(*key_cols, *[F.col(c).alias(f"__u_{c}") for c in value_cols])
    return s.join(u, key_cols, "full_outer").select(
        *key_cols, *[F.coalesce(F.col(f"__u_{c}"), F.col(f"__s_{c}")).alias(c) for c in value_cols]
    )


# --- field mapping -----------------------------------------------------------

def from_key() -> Column:
    """The message key."""
    return F.col("key")


def from_value() -> Column:
    """The whole message value."""
    return F.col("value")


def from_field(name: str) -> Column:
    """A field of the parsed value (as text of a scalar; containers null)."""
    return jf.scalar_text("v", name)


def generated_id(namespace: str) -> Column:
    """A new id per message, stable across retries."""
    return branches.message_uuid(namespace, "partition", "offset")


def map_fields(msgs: DataFrame, mapping: dict[str, Column], schema) -> DataFrame:
    """Fill a table's typed columns from messages, as a sink mapping does:
    each column takes a Column built from the key, the whole value, a value
    field or a generated id, cast leniently (a value that does not fit the
    column's type becomes null instead of failing the write)."""
    parsed = with_parsed_value(msgs)
    return parsed.select(
        *[mapping[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields if f.name in mapping]
    )


# --- sales_raw -------------------------------------------------------------

SALES_RAW_COLUMNS = sorted(n for n, _ in SALE_FIELDS if n != "order_id")


def sales_raw_rows(msgs: DataFrame) -> DataFrame:
    """Decoded sale columns with the write order; rows with a usable order id."""
    parsed = derive_once(with_parsed_value(msgs), {"__order_id": jf.string_only("v", "order_id")})
    decoded = parsed.where(F.col("__order_id").isNotNull()).select(
        *WRITE_ORDER, "__order_id", *decoded_sale_columns("v")
    )
    return decoded.drop("order_id").withColumnRenamed("__order_id", "order_id")


def sales_raw_upsert(msgs: DataFrame) -> DataFrame:
    """The sales_raw table: one row per order id, later messages updating
    earlier ones column by column."""
    return latest_per_key(sales_raw_rows(msgs).repartition("order_id"), ["order_id"], SALES_RAW_COLUMNS).select(
        "order_id", *SALES_RAW_COLUMNS
    )


def sales_raw_rejects(msgs: DataFrame) -> DataFrame:
    """Sale messages without a usable order id (to quarantine)."""
    parsed = derive_once(with_parsed_value(msgs), {"__order_id": jf.string_only("v", "order_id")})
    bad = parsed.where(F.col("__order_id").isNull())
    return distinct_messages(
        bad.select("partition", "offset", "value", F.lit("no usable order_id").alias("reason"))
    )


# --- customer_profile --------------------------------------------------------

def profile_updates(profile_msgs: DataFrame) -> DataFrame:
    """Usable profile messages: value an object whose customer_id is a string;
    each field as text of a string, number or boolean (else null)."""
    parsed = with_parsed_value(profile_msgs.where(F.col("value").isNotNull()))
    parsed = derive_once(parsed, {"customer_id": jf.string_only("v", "customer_id")})
    return parsed.where(F.col("customer_id").isNotNull()).select(
        *WRITE_ORDER, "customer_id", *[jf.scalar_text("v", c).alias(c) for c in PROFILE_VALUE_FIELDS]
    )


def profile_rejects(profile_msgs: DataFrame) -> DataFrame:
    """Profile messages with a value but no usable customer_id (to quarantine)."""
    parsed = with_parsed_value(profile_msgs.where(F.col("value").isNotNull()))
    bad = derive_once(parsed, {"__cid": jf.string_only("v", "customer_id")}).where(F.col("__cid").isNull())
    return distinct_messages(bad.select("partition", "offset", "value", F.lit("no usable customer_id").alias("reason")))


def customer_profile_upsert(profile_msgs: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored profiles merged with the profile topic; null values never
    delete a profile."""
    merged = latest_per_key(profile_updates(profile_msgs), ["customer_id"], PROFILE_VALUE_FIELDS)
    return merge_into(stored, merged, ["customer_id"], PROFILE_VALUE_FIELDS)


# --- geo ---------------------------------------------------------------------

def geo_upsert(location_msgs: DataFrame, received_at: Column | None = None) -> DataFrame:
    """The geo table: one row per point id with its latest usable coordinates
    and the time the row was written."""
    latest = latest_per_key(location_rows(location_msgs), ["id"], ["latitude", "longitude"])
    stamp = received_at if received_at is not None else F.current_timestamp()
    return latest.withColumn("received_at", stamp)


def location_rows(location_msgs: DataFrame) -> DataFrame:
    """Usable location messages: value an object whose id is a string, with
    the write order and the coordinates (numbers or numeric strings)."""
    parsed = with_parsed_value(location_msgs.where(F.col("value").isNotNull()))
    parsed = derive_once(parsed, {"id": jf.string_only("v", "id")})
    return parsed.where(F.col("id").isNotNull()).select(
        *WRITE_ORDER,
        "id",
        jf.number("v", "latitude").alias("latitude"),
        jf.number("v", "longitude").alias("longitude"),
    )


def geo_rejects(location_msgs: DataFrame) -> DataFrame:
    """Location messages with a value but no usable id (to quarantine)."""
    parsed = with_parsed_value(location_msgs.where(F.col("value").isNotNull()))
    bad = derive_once(parsed, {"__id": jf.string_only("v", "id")}).where(F.col("__id").isNull())
    return distinct_messages(bad.select("partition", "offset", "value", F.lit("no usable id").alias("reason")))


def geo_documents(location_msgs: DataFrame) -> DataFrame:
    """Map documents: one per distinct location message whose id is a string,
    with a point that is null when a coordinate is missing or out of range."""
    rows = location_rows(location_msgs).select("partition", "offset", "id", "latitude", "longitude")
    in_range = F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    point = F.when(
        F.coalesce(in_range, F.lit(False)),
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")),
    )
    return distinct_messages(rows).withColumn("location", point)


# --- country count history ----------------------------------------------------

# Oracle SQL (DuckDB, tables registered as views under their names) for the
# reads of the stored history.
COUNT_HISTORY_SCAN_SQL = "SELECT id, country, customer_count FROM count_history"
COUNT_HISTORY_IN_SQL = """
SELECT id, country, customer_count FROM count_history
WHERE country IN ('Kenya', 'Madagascar', 'Cameroon', 'United States of America')
"""
CURRENT_COUNTS_SQL = "SELECT country, max(customer_count) AS customer_count FROM count_history GROUP BY country"


def count_updates(count_msgs: DataFrame) -> DataFrame:
    """Usable count messages: value a decimal integer text in the bigint range."""
    return with_count(count_msgs).where(F.col("customer_count").isNotNull())


def with_count(count_msgs: DataFrame) -> DataFrame:
    """Count messages with the write order and the parsed count (null when unusable)."""
    rows = count_msgs.select("key", "value", "partition", "offset", F.col("timestamp").alias("record_ts"))
    return derive_once(rows, {"customer_count": jf.decimal_integer(F.col("value"))})


def count_history_append(count_msgs: DataFrame) -> DataFrame:
    """History rows for every usable distinct count message, each with a new
    id derived from the message identity (stable across retries)."""
    rows = distinct_messages(count_updates(count_msgs).select("key", "partition", "offset", "customer_count"))
    return rows.select(
        branches.message_uuid("count", "partition", "offset").alias("id"),
        F.col("key").alias("country"),
        "customer_count",
    )


def count_rejects(count_msgs: DataFrame) -> DataFrame:
    """Count messages whose value is not a bigint decimal text (to quarantine)."""
    bad = with_count(count_msgs).where(F.col("customer_count").isNull())
    return distinct_messages(bad.select("partition", "offset", "value", F.lit("count is not a bigint").alias("reason")))


def changelog_latest(count_msgs: DataFrame) -> DataFrame:
    """Latest usable count per key text, in write order."""
    rows = count_updates(count_msgs).withColumnRenamed("key", "country")
    return latest_per_key(rows, ["country"], ["customer_count"])


def counts_in(history: DataFrame, countries: list[str]) -> DataFrame:
    """History rows of the named countries (exact text); pushed to the scan."""
    return history.where(F.col("country").isin(countries))


def current_counts(history: DataFrame) -> DataFrame:
    """Largest recorded count per country text."""
    return history.groupBy("country").agg(F.max("customer_count").alias("customer_count"))


# --- top_product_per_window ---------------------------------------------------

def window_updates(window_msgs: DataFrame) -> DataFrame:
    """Usable window messages: key a decimal integer, value an object with a
    string product_name and a whole-number quantity."""
    parsed = with_parsed_value(window_msgs)
    rows = derive_once(
        parsed,
        {
            "window_start": jf.decimal_integer(F.col("key")),
            "product_name": jf.string_only("v", "product_name"),
            "quantity": jf.json_whole_number("v", "quantity", "bigint"),
        },
    )
    return rows.select(*WRITE_ORDER, "value", "window_start", "product_name", "quantity")


def top_product_upsert(window_msgs: DataFrame) -> DataFrame:
    """Per window and exact name, the total of the latest usable message;
    totals replace, never add."""
    rows = window_updates(window_msgs).where(
        F.col("window_start").isNotNull() & F.col("product_name").isNotNull() & F.col("quantity").isNotNull()
    )
    return latest_per_key(rows, ["window_start", "product_name"], ["quantity"])


def window_rejects(window_msgs: DataFrame) -> DataFrame:
    """Window messages without a usable window start, name or total (to quarantine)."""
    rows = window_updates(window_msgs)
    reason = (
        F.when(F.col("window_start").isNull(), F.lit("key is not a window start"))
        .when(F.col("product_name").isNull(), F.lit("no usable product_name"))
        .when(F.col("quantity").isNull(), F.lit("no usable quantity"))
    )
    return distinct_messages(
        rows.select("partition", "offset", "value", reason.alias("reason")).where(F.col("reason").isNotNull())
    )


def count_reconciliation(history: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored current counts beside counts recomputed from the sales topic.

    One row per country text found on either side; ``difference`` is
    recomputed minus stored (null where a side has no count)."""
    stored = current_counts(history).withColumnRenamed("customer_count", "stored_count")
    fresh = recomputed.withColumnRenamed("customer_count", "recomputed_count")
    return stored.join(fresh, "country", "full_outer").withColumn(
        "difference", F.col("recomputed_count") - F.col("stored_count")
    )
