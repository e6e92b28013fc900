"""Schemas of the landed topics and of the stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A landed topic: Spark's Kafka source columns with key and value cast to text.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# The fifteen fields of a sale, in the producer's order, with their stored types.
SALE_FIELDS = [
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("timestamp", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("quantity", IntegerType()),
    ("price", DoubleType()),
    ("city", StringType()),
    ("country", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
]
SALE_SCHEMA = StructType([StructField(n, t) for n, t in SALE_FIELDS])

# The six profile fields a sale carries, in the order profiles are published.
PROFILE_FIELDS = ["customer_id", "first_name", "last_name", "email", "country", "city"]
# Profile columns that an upsert fills; customer_id is the key.
PROFILE_VALUE_FIELDS = ["city", "country", "email", "first_name", "last_name"]

SALES_RAW_SCHEMA = StructType(
    [StructField("order_id", StringType())]
    + [StructField(n, t) for n, t in sorted(SALE_FIELDS) if n != "order_id"]
)

CUSTOMER_PROFILE_SCHEMA = StructType(
    [StructField("customer_id", StringType())] + [StructField(n, StringType()) for n in PROFILE_VALUE_FIELDS]
)

COUNT_HISTORY_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("country", StringType()),
        StructField("customer_count", LongType()),
    ]
)

GEO_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("received_at", TimestampType()),
    ]
)

TOP_PRODUCT_SCHEMA = StructType(
    [
        StructField("window_start", LongType()),
        StructField("product_name", StringType()),
        StructField("quantity", LongType()),
    ]
)

# Primary keys of the stored tables.
PRIMARY_KEYS = {
    "sales_raw": ["order_id"],
    "customer_profile": ["customer_id"],
    "customer_counts_by_country": ["id"],
    "geo": ["id"],
    "top_product_per_window": ["window_start", "product_name"],
}

BRANCHES = ["profile", "location", "country", "product"]

__all__ = [
    "MESSAGE_SCHEMA",
    "SALE_FIELDS",
    "SALE_SCHEMA",
    "PROFILE_FIELDS",
    "PROFILE_VALUE_FIELDS",
    "SALES_RAW_SCHEMA",
    "CUSTOMER_PROFILE_SCHEMA",
    "COUNT_HISTORY_SCHEMA",
    "GEO_SCHEMA",
    "TOP_PRODUCT_SCHEMA",
    "PRIMARY_KEYS",
    "BRANCHES",
    "BooleanType",
]
