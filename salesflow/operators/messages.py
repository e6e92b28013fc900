"""Message-level operators: distinct messages, decoding and encoding.

A message is identified by (partition, offset); a topic may land the same
message twice, and such copies are identical in every column.  Deduplication
is therefore done on narrow derived rows, after the parse and projection, so
the shuffle carries only the columns a query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import json_fields as jf
from salesflow.functions.numeric import epoch_ms
from salesflow.schemas import SALE_FIELDS

MESSAGE_ID = ["partition", "offset"]


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Every column of ``df`` must be a function of the message (copies are
    identical in every column), so a plain ``distinct`` is exact; it plans as
    a hash aggregate with map-side combining, where ``dropDuplicates`` on the
    id would need a sort aggregate to carry string columns."""
    return df.distinct()


def with_parsed_value(msgs: DataFrame) -> DataFrame:
    """Add ``v``, the value parsed once into a variant (null unless the value is
    a JSON object), ``is_object``, ``record_ts`` and ``record_ms``.

    The parse sits behind a one-element ``explode`` so the optimizer cannot
    copy it into pushed-down filters: each message is parsed exactly once no
    matter how many fields and predicates read it."""
    parsed = msgs.select("*", F.explode(F.array(jf.parse_json_value("value"))).alias("__v"))
    is_obj = jf.is_json_object("value", "__v")
    return parsed.select(
        *[c for c in msgs.columns],
        F.when(is_obj, F.col("__v")).alias("v"),
        is_obj.alias("is_object"),
        F.col("timestamp").alias("record_ts"),
        epoch_ms("timestamp").alias("record_ms"),
    )


def derive_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add derived columns that are evaluated exactly once per row.

    Filters on a plain derived column get the column's expression copied into
    them by the optimizer, so a field read from the variant would be read
    twice (in the filter and in the projection).  Computing the columns
    behind a one-element ``explode`` makes them attributes, which filters can
    only reference."""
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    out = df.select("*", F.explode(F.array(packed)).alias("__derived"))
    return out.select(*[c for c in df.columns if c not in columns], *[F.col(f"__derived.{n}").alias(n) for n in columns])


def decoded_sale_columns(v: Column | str = "v") -> list[Column]:
    """The fifteen sale fields under the decode rules: string columns take the
    text of a string, number or boolean; int/bigint columns a whole number;
    double columns a number."""
    cols = []
    for name, dtype in SALE_FIELDS:
        simple = dtype.simpleString()
        if simple == "string":
            c = jf.scalar_text(v, name)
        elif simple in ("int", "bigint"):
            c = jf.whole_number(v, name, simple)
        else:
            c = jf.number(v, name)
        cols.append(c.cast(dtype).alias(name))
    return cols


def decode_sales(msgs: DataFrame) -> DataFrame:
    """Every distinct sale message as typed sale columns.

    Bad messages keep their row with null sale columns and ``is_object``
    false; nothing fails.  Values are parsed where the scan put them and
    copies are removed from the decoded rows, so parsing never waits for a
    shuffle."""
    parsed = with_parsed_value(msgs)
    return distinct_messages(
        parsed.select(
            "partition",
            "offset",
            "key",
            "record_ts",
            F.coalesce(F.col("is_object"), F.lit(False)).alias("is_object"),
            *decoded_sale_columns("v"),
        )
    )


def encode_sales(records: DataFrame) -> DataFrame:
    """Typed sale records as messages: key is the customer id, value a JSON
    object of the fifteen fields with nulls written as JSON null."""
    fields = [F.col(name).cast(dtype).alias(name) for name, dtype in SALE_FIELDS]
    return records.select(
        F.col("customer_id").cast("string").alias("key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"),
    )


def window_total_messages(totals: DataFrame) -> DataFrame:
    """Window totals as messages keyed by the window start in epoch ms; the
    value is ``{"product_name": ..., "quantity": ...}`` with proper escaping,
    so any name survives the round trip.  Many messages share a key."""
    return totals.select(
        F.col("window_start").cast("string").alias("key"),
        F.to_json(F.struct(F.col("product_name"), F.col("quantity").cast("bigint").alias("quantity"))).alias("value"),
    )


def country_count_messages(counts: DataFrame) -> DataFrame:
    """Country counts as count-topic messages: key the country text, value
    the count as decimal text."""
    return counts.select(
        F.col("country").alias("key"), F.col("customer_count").cast("bigint").cast("string").alias("value")
    )
