"""What customers buy together and when they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import json_fields as jf
from salesflow.functions.numeric import floor_to, wrapping_sum
from salesflow.operators import branches
from salesflow.operators.messages import distinct_messages, with_parsed_value
from salesflow.operators.windows import top_k, valid_sales
from salesflow.session import materialize

# Products that one task pairs with all others of a customer.
SPLIT_PRODUCTS = 256
QUIET_MS = 30 * 60_000


def purchases(msgs: DataFrame) -> DataFrame:
    """Distinct customer_id and product_name of valid sales with a customer id."""
    sales = valid_sales(msgs, customer_id=branches.customer_id_text())
    return sales.where(F.col("customer_id").isNotNull()).select("customer_id", "product_name").distinct()


def common_customers(bought: DataFrame, split: int = SPLIT_PRODUCTS) -> DataFrame:
    """product, other and the number of customers who bought both.

    A customer's products are paired by a join on the customer.  One who
    bought very many has them dealt to several join keys of at most about
    ``split`` products each, so no task pairs up a whole large basket; every
    pair is counted before it is shuffled."""
    sizes = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / split).cast("int").alias("parts"))
    sized = materialize(bought.join(sizes, "customer_id"))
    left = sized.select("customer_id", "product", F.pmod(F.xxhash64("product"), "parts").alias("part"))
    parts = F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)
    right = sized.select("customer_id", F.col("product").alias("other"), F.explode(parts).alias("part"))
    pairs = left.join(right, ["customer_id", "part"]).where(F.col("product") != F.col("other"))
    return pairs.groupBy("product", "other").agg(F.count(F.lit(1)).alias("common_customers"))


def products_bought_together(msgs: DataFrame, k: int = 5, split: int = SPLIT_PRODUCTS) -> DataFrame:
    """For each product, the ``k`` others that most of its customers also bought.

    Ties go to the first name in code point order; share is the part of the
    product's customers who bought the other one too.  Pairs are counted on
    numbers given to the sorted names, which keep their order."""
    bought = materialize(purchases(msgs))
    products = materialize(
        bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("product_name").withColumn("product", F.monotonically_increasing_id())
    )
    coded = bought.join(products, "product_name").select("customer_id", "product")
    best = top_k(common_customers(coded, split), ["product"], [F.col("common_customers").desc(), F.col("other")], k)
    others = products.select(F.col("product").alias("other"), F.col("product_name").alias("other_product"))
    return best.join(products, "product").join(others, "other").select(
        "product_name", "rank", "other_product", "common_customers", "customers",
        (F.col("common_customers") / F.col("customers")).alias("share"),
    )


def customer_messages(msgs: DataFrame) -> DataFrame:
    """Distinct messages with a customer id: message id, record_ms, order_id and valid units."""
    parsed = branches.with_product_sale(
        with_parsed_value(msgs), customer_id=branches.customer_id_text(), order_id=jf.string_only("v", "order_id")
    )
    units = F.when(F.col("sale_valid"), F.col("quantity")).otherwise(F.lit(0).cast("bigint"))
    return distinct_messages(
        parsed.where(F.col("customer_id").isNotNull()).select(
            "partition", "offset", "customer_id", "record_ms", "order_id", units.alias("units")
        )
    )


def customer_visits(msgs: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    """Each customer's messages in visits separated by ``quiet_ms`` without one.

    Messages in one time slot of that length always share a visit, so they are
    summed per slot first, and visits are put together from slots.  The
    ordered scan then sees one row per customer and slot in use: its size
    depends on the time span, not on how much a customer buys."""
    slots = materialize(
        customer_messages(msgs)
        .groupBy("customer_id", floor_to(F.col("record_ms"), quiet_ms).alias("slot"), "order_id")
        .agg(F.min("record_ms").alias("first"), F.max("record_ms").alias("last"), F.count(F.lit(1)).alias("messages"),
             wrapping_sum(F.col("units")).alias("units"))
    )
    by_slot = slots.groupBy("customer_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    starts = by_slot.withColumn("before", F.lag("last").over(in_order)).withColumn(
        "start", F.when(F.col("before").isNull() | (F.col("first") - F.col("before") >= quiet_ms), F.col("first"))
    )
    visits = starts.select("customer_id", "slot", F.last("start", ignorenulls=True).over(in_order).alias("visit"))
    return (
        slots.join(visits, ["customer_id", "slot"])
        .groupBy("customer_id", "visit", "order_id")
        .agg(F.max("last").alias("last"), F.sum("messages").alias("messages"), wrapping_sum(F.col("units")).alias("units"))
        .groupBy("customer_id", "visit")
        .agg(F.max("last").alias("last"), F.sum("messages").alias("messages"), F.count("order_id").alias("orders"),
             wrapping_sum(F.col("units")).alias("units"))
        .select("customer_id", F.timestamp_millis("visit").alias("visit_start"), F.timestamp_millis("last").alias("visit_end"),
                "messages", "orders", "units")
    )
