"""The four branches derived from each sale message, each judging validity
on its own: one message can fail one branch and count in another.

All functions take a frame from ``messages.with_parsed_value`` (columns ``v``
and ``is_object``) and return Columns or frames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import json_fields as jf
from salesflow.schemas import PROFILE_FIELDS


# --- profile -------------------------------------------------------------

def profile_valid(v: Column | str = "v", is_object: Column | str = "is_object") -> Column:
    """All six profile fields present and not JSON null (empty strings pass)."""
    ok = F.coalesce(F.col(is_object) if isinstance(is_object, str) else is_object, F.lit(False))
    for name in PROFILE_FIELDS:
        ok = ok & jf.present(v, name)
    return ok


def profile_columns(v: Column | str = "v", valid: Column | str = "profile_valid") -> list[Column]:
    """Profile fields as text (containers as compact JSON); all null when the
    profile is invalid."""
    ok = F.col(valid) if isinstance(valid, str) else valid
    return [F.when(ok, jf.raw_text(v, name)).alias(name) for name in PROFILE_FIELDS]


def customer_profiles(parsed: DataFrame) -> DataFrame:
    """One profile row per message; invalid profiles keep the row with nulls."""
    with_valid = parsed.withColumn("profile_valid", profile_valid())
    return with_valid.select("partition", "offset", "key", *profile_columns(), "profile_valid")


def profile_message_value() -> Column:
    """The profile as published: JSON of the six fields, or null (tombstone)."""
    return F.when(
        F.col("profile_valid"), F.to_json(F.struct(*[F.col(n) for n in PROFILE_FIELDS]))
    )


# --- location ------------------------------------------------------------

def location_valid(v: Column | str = "v", is_object: Column | str = "is_object") -> Column:
    """Both coordinates present and not JSON null; no range check."""
    ok = F.coalesce(F.col(is_object) if isinstance(is_object, str) else is_object, F.lit(False))
    return ok & jf.present(v, "latitude") & jf.present(v, "longitude")


def message_uuid(namespace: str, *parts: Column | str) -> Column:
    """A UUID-shaped id derived from a namespace and the message identity.

    It is new for every message, yet a retried batch gets the same ids, so
    writes stay idempotent."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.md5(F.concat_ws(":", F.lit(namespace), *[c.cast("string") for c in cols]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def locations(parsed: DataFrame) -> DataFrame:
    """One location row per message: a new id and the coordinates for valid
    points, all nulls otherwise."""
    valid = location_valid()
    return parsed.select(
        "partition",
        "offset",
        "key",
        F.when(valid, message_uuid("location", "partition", "offset")).alias("id"),
        F.when(valid, jf.number("v", "latitude")).alias("latitude"),
        F.when(valid, jf.number("v", "longitude")).alias("longitude"),
        valid.alias("valid"),
    )


def location_message_value() -> Column:
    return F.when(F.col("valid"), F.to_json(F.struct("id", "latitude", "longitude")))


# --- country -------------------------------------------------------------

def country_text(v: Column | str = "v", is_object: Column | str = "is_object") -> Column:
    """The country as counted: a string unchanged, JSON null as the text
    ``null``, a number or boolean as its JSON text, a container as the empty
    string; null (not counted) when the value is not an object or has no
    country field."""
    ok = F.coalesce(F.col(is_object) if isinstance(is_object, str) else is_object, F.lit(False))
    f = jf.field(v, "country")
    return (
        F.when(~ok | f.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(f), F.lit("null"))
        .when(jf.is_container(v, "country"), F.lit(""))
        .otherwise(jf.raw_text(v, "country"))
    )


# --- product -------------------------------------------------------------

def product_name(v: Column | str = "v") -> Column:
    """Text of product_name (string, number or boolean); null otherwise."""
    return jf.scalar_text(v, "product_name")


def product_quantity(v: Column | str = "v") -> Column:
    """quantity read leniently: 0 when unusable."""
    return jf.lenient_long(v, "quantity")


def product_sale_valid(name: Column | str = "product_name", quantity: Column | str = "quantity") -> Column:
    """A named, non-blank product with a positive quantity."""
    n = F.col(name) if isinstance(name, str) else name
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.coalesce(n.isNotNull() & ~jf.is_blank(n) & (q > 0), F.lit(False))


def with_product_sale(parsed: DataFrame, **extra: Column) -> DataFrame:
    """Add product_name, quantity, sale_valid (per the product rule) and any
    ``extra`` columns of the parsed value, each evaluated once per message."""
    from salesflow.operators.messages import derive_once

    derived = derive_once(
        parsed,
        {
            "product_name": F.when(F.col("is_object"), product_name()),
            "quantity": F.when(F.col("is_object"), product_quantity()).otherwise(F.lit(0).cast("bigint")),
            **extra,
        },
    )
    return derived.withColumn("sale_valid", product_sale_valid())


def category_text(v: Column | str = "v") -> Column:
    """The category when it is a JSON string, else null."""
    return jf.string_only(v, "category")


def customer_id_text(v: Column | str = "v") -> Column:
    """The payload's customer_id when it is a JSON string, else null."""
    return jf.string_only(v, "customer_id")
