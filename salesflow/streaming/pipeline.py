"""The sales processor: four streams derived from the sales topic.

Every stream is a query with a checkpoint of its own, and publishes messages to
a topic of its own in the form the table sinks read:

* ``customer-profile`` and ``location`` - one message per sale message, with a
  null value when the branch rejects it; one query parses each message once for
  both, and also writes rejects and per-branch record counts;
* ``customer-count-by-country`` - the new count of each country that changed;
* ``top-product-1min-window`` - the new total of each window and product that
  changed, late sales left out (``streaming.product_windows``).

Progress, counts, totals and the ids of messages already taken are kept in
Spark's checkpoints and state store.  Where a micro-batch is repeated, its
output folder is written anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.functions import json_fields as jf
from salesflow.functions.numeric import wrapping_sum
from salesflow.operators import branches, fanout
from salesflow.operators.messages import with_parsed_value
from salesflow.schemas import PROFILE_FIELDS
from salesflow.session import configure
from salesflow.streaming import product_windows
from salesflow.streaming.sinks import Publisher, to_folders

BRANCH_NAMES = ["profile", "location", "country", "product"]
PROFILES, LOCATIONS, COUNTS, WINDOWS = DERIVED_TOPICS = [
    "customer-profile", "location", "customer-count-by-country", "top-product-1min-window"
]


def topic_folder(root: str, topic: str) -> str:
    """Where the messages of a derived topic are landed."""
    return f"{root}/topics/{topic}"


def sent_fields(names: list[str], **extra: Column) -> Column:
    """A JSON object of fields with the values and types they have in the sale."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in extra.items()], *[jf.field("v", n).alias(n) for n in names]))


def judged_messages(messages: DataFrame) -> DataFrame:
    """Every message once, with its branch verdicts and the values of its profile and location."""
    parsed = branches.with_product_sale(with_parsed_value(messages))
    point_id = branches.message_uuid("location", "partition", "offset")
    derived = fanout.flags_from_parsed(
        parsed,
        with_value=True,
        key=F.col("key"),
        profile=F.when(branches.profile_valid(), sent_fields(PROFILE_FIELDS)),
        location=F.when(branches.location_valid(), sent_fields(["latitude", "longitude"], id=point_id)),
    )
    return derived.dropDuplicates(["partition", "offset"])


def _publish_branches(publish: Publisher, root: str) -> Callable[[DataFrame, int], None]:
    def batch(judged: DataFrame, batch_id: int) -> None:
        configure(judged.sparkSession)
        judged = judged.persist()
        try:
            for topic, value in ((PROFILES, "profile"), (LOCATIONS, "location")):
                publish(judged.select("key", F.col(value).alias("value"), "partition", "offset", F.col("record_ts").alias("timestamp")), topic, batch_id)
            fanout.rejects_from_flags(judged).write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
            counts = judged.agg(F.count(F.lit(1)).alias("messages_in"), *[F.count_if(f"{b}_ok").alias(b) for b in BRANCH_NAMES])
            counts.write.mode("overwrite").parquet(f"{root}/metrics/batch_id={batch_id}")
        finally:
            judged.unpersist()

    return batch


def country_counts(messages: DataFrame) -> DataFrame:
    """Running sale counts per country text and the newest message time among them (update mode)."""
    parsed = with_parsed_value(messages).select("partition", "offset", "record_ts", branches.country_text().alias("country"))
    counted = parsed.where(F.col("country").isNotNull()).dropDuplicates(["partition", "offset"])
    return counted.groupBy("country").agg(F.count(F.lit(1)).alias("customer_count"), F.max("record_ts").alias("newest"))


def window_totals(additions: DataFrame) -> DataFrame:
    """Running totals per window and product from what each micro-batch added (update mode)."""
    kept = additions.where(~F.col("late"))
    return kept.groupBy("window_start", "product_name").agg(
        wrapping_sum(F.col("quantity")).alias("quantity"), F.timestamp_millis(F.max("newest_ms")).alias("newest")
    )


def _publish_changes(publish: Publisher, topic: str, key: Column, value: Column) -> Callable[[DataFrame, int], None]:
    """Publish changed aggregates; later batches have higher partition numbers, so they win in write order."""

    def batch(changed: DataFrame, batch_id: int) -> None:
        configure(changed.sparkSession)
        ids = [F.lit(batch_id).cast("int").alias("partition"), F.monotonically_increasing_id().alias("offset")]
        publish(changed.select(key.alias("key"), value.alias("value"), *ids, F.col("newest").alias("timestamp")), topic, batch_id)

    return batch


def _start(frame: DataFrame, mode: str, batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def wait(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended; if one fails, or the wait is interrupted, all are stopped."""
    try:
        # waits a second for each in turn; a failed one raises its error here
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def run(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True, publish: Publisher | None = None) -> None:
    """Run all branches over a streaming frame of sale messages, until what is there is
    processed or, without ``available_now``, until one fails.

    The same ``root`` and ``checkpoint`` resume every branch where it stopped.
    Messages are landed in folders below ``root`` unless ``publish`` sends them
    elsewhere (``sinks.to_kafka``)."""
    spark = configure(messages.sparkSession)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", product_windows.STATE_STORE)
    publish = publish or to_folders(f"{root}/topics")
    product = f"{root}/product"
    path = spark._jvm.org.apache.hadoop.fs.Path(product)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    count = _publish_changes(publish, COUNTS, F.col("country"), F.col("customer_count").cast("string"))
    queries = [
        _start(judged_messages(messages), "append", _publish_branches(publish, root), f"{checkpoint}/branches", available_now),
        _start(country_counts(messages), "update", count, f"{checkpoint}/country", available_now),
        product_windows.start(messages, product, f"{checkpoint}/product", available_now),
    ]
    if available_now:
        wait(queries)
        queries = []
    added = spark.readStream.schema(product_windows.ADDITIONS).parquet(product)
    total = F.to_json(F.struct("product_name", "quantity"))
    changes = _publish_changes(publish, WINDOWS, F.col("window_start").cast("string"), total)
    queries.append(_start(window_totals(added), "update", changes, f"{checkpoint}/windows", available_now))
    wait(queries)


def branch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-branch totals over all processed batches: messages in, accepted,
    rejected by the branch's own rule and dropped late."""
    late = product_windows.additions(spark, f"{root}/product").where("late").select(F.coalesce(F.sum("sales"), F.lit(0))).scalar()
    sums = spark.read.parquet(f"{root}/metrics").agg(*[F.sum(c).alias(c) for c in ("messages_in", *BRANCH_NAMES)]).withColumn("late", late)
    return fanout.counts_by_branch(sums, "messages_in")
