"""A sales fact table whose orders know the profile their customer had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.schemas import PROFILE_VALUE_FIELDS
from salesflow.session import materialize

HOUR_MS = 3_600_000
FIRST_MS = -(1 << 63)
FACT_COLUMNS = ["order_id", "customer_id", "product_id", "timestamp", "quantity", "price"]


def customer_dimension(history: DataFrame, stored: DataFrame) -> DataFrame:
    """Profile versions of every customer, the stored profile as version 0.

    Version 0 has no start and ends with version 1.  Of several stored rows of
    a customer the greatest is taken.  Both sides have a row per customer, so
    they are merged and never broadcast."""
    fields = F.struct(*PROFILE_VALUE_FIELDS)
    first = history.where("version = 1").select("customer_id", F.col("valid_from").alias("valid_to"))
    zero = stored.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max(fields).alias("profile"))
    zero = zero.hint("merge").join(first, "customer_id", "left").select(
        "customer_id", F.lit(0).alias("version"), "profile.*", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )
    return history.select(zero.columns).unionByName(zero)


def sales_facts(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """orders with the version, city and country of the profile valid at their time.

    Orders and versions of a customer meet hour by hour in one ordered pass, so
    no pairs arise and a busy customer is spread over tasks.  Each hour starts
    with the last version of the hours before it, found from one row per
    customer and hour in use."""
    orders = materialize(orders.select(FACT_COLUMNS))
    hour = F.floor(F.col("ms") / HOUR_MS)
    profile = F.struct(F.col("version").alias("profile_version"), F.col("city").alias("profile_city"), F.col("country").alias("profile_country"))
    # a version counts from the first whole millisecond that is not before its start
    start = F.coalesce(F.ceil(F.unix_micros("valid_from") / 1000), F.lit(FIRST_MS))
    versions = dimension.select("customer_id", start.alias("ms"), profile.alias("profile")).withColumn("hour", hour)
    versions = materialize(versions)
    placed = (F.col("customer_id").isNotNull()) & F.col("timestamp").isNotNull()
    dated = orders.where(placed).withColumn("ms", F.col("timestamp")).withColumn("hour", hour)

    by_hour = versions.groupBy("customer_id", "hour").agg(F.max("profile").alias("profile"))
    in_use = by_hour.unionByName(dated.select("customer_id", "hour").distinct(), allowMissingColumns=True)
    in_use = in_use.groupBy("customer_id", "hour").agg(F.max("profile").alias("profile"))
    before = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = in_use.select("customer_id", "hour", F.last("profile", ignorenulls=True).over(before).alias("profile"))
    carried = carried.where(F.col("profile").isNotNull()).withColumn("ms", F.lit(FIRST_MS))

    changes = versions.unionByName(carried).withColumn("is_order", F.lit(False))
    events = dated.withColumn("is_order", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id", "hour").orderBy("ms", "is_order", "profile.profile_version")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("profile", F.last("profile", ignorenulls=True).over(so_far)).where("is_order")
    undated = orders.where(~placed).withColumn("profile", F.lit(None).cast(known.schema["profile"].dataType))
    return known.select(*FACT_COLUMNS, "profile").unionByName(undated).select(*FACT_COLUMNS, "profile.*")


def load_warehouse(orders: DataFrame, history: DataFrame, stored: DataFrame, folder: str) -> None:
    """Write the tables sales_fact and customer_dimension below ``folder``, replacing those of an earlier load."""
    dimension = f"{folder}/customer_dimension"
    customer_dimension(history, stored).write.mode("overwrite").parquet(dimension)
    facts = sales_facts(orders, orders.sparkSession.read.parquet(dimension))
    facts.write.mode("overwrite").parquet(f"{folder}/sales_fact")
