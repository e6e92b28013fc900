"""Product totals under one global watermark, beside those under the late rule per partition.

Sales are landed in the order they arrived, one file for each hour, and a
stream takes one file per micro-batch.  Its watermark, the newest sale of all
earlier batches, is Spark's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.numeric import epoch_ms, floor_to, wrap_to_long, wrapping_sum
from salesflow.operators import branches
from salesflow.operators.messages import with_parsed_value
from salesflow.operators.ordered import running_max_before
from salesflow.operators.windows import HOUR_MS, product_window_stream
from salesflow.session import configure, new_run_folder

SALES = "record_ts timestamp, product_name string, quantity long"
# Otherwise late sales are told by the watermark of the batch before.
ONE_WATERMARK = ("spark.sql.streaming.statefulOperator.allowMultiple", "false")


def land_by_arrival_hour(msgs: DataFrame, folder: str) -> None:
    """Write the valid sales of each hour of arrival to a file, one hour after the other.

    A message arrives at the largest message time of its partition up to its offset."""
    parsed = branches.with_product_sale(with_parsed_value(msgs))
    rows = parsed.select("partition", "offset", "record_ms", "record_ts", "product_name", "quantity", "sale_valid")
    clocked = running_max_before(rows, ["partition"], "offset", "record_ms", "before")
    hour = floor_to(F.greatest("record_ms", "before"), HOUR_MS)
    by_hour = f"{folder}/by-hour"
    sales = clocked.where("sale_valid").select("record_ts", "product_name", "quantity", hour.alias("hour"))
    sales.repartition("hour").write.partitionBy("hour").parquet(by_hour)
    stored = msgs.sparkSession.read.schema(f"{SALES}, hour long").parquet(by_hour)
    # one row per hour of the time span
    for (start,) in sorted(stored.select("hour").distinct().collect()):
        stored.where(F.col("hour") == start).drop("hour").coalesce(1).write.parquet(f"{folder}/arrived/{start}")


def watermark_totals(msgs: DataFrame) -> DataFrame:
    """window_start, product_name and quantity of the sales that the watermark lets through."""
    spark = configure(msgs.sparkSession)
    run = new_run_folder(spark, "watermark-windows")
    land_by_arrival_hour(msgs, run)
    arrived = spark.readStream.schema(SALES).option("maxFilesPerTrigger", 1).parquet(f"{run}/arrived/*")
    totals = (
        arrived.withWatermark("record_ts", "0 seconds")
        .groupBy(F.window("record_ts", "1 minute"), "product_name")
        .agg(wrapping_sum(F.col("quantity")).alias("quantity"))
        .select(epoch_ms(F.col("window.start")).alias("window_start"), "product_name", "quantity")
    )
    write = lambda changed, batch_id: changed.write.mode("overwrite").parquet(f"{run}/totals/batch_id={batch_id}")
    setting, wanted = ONE_WATERMARK
    before = spark.conf.get(setting)
    spark.conf.set(setting, wanted)
    try:
        writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{run}/checkpoint")
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, before)
    query.awaitTermination()
    changes = spark.read.schema("window_start long, product_name string, quantity long, batch_id long").parquet(f"{run}/totals")
    return changes.groupBy("window_start", "product_name").agg(F.max_by("quantity", "batch_id").alias("quantity"))


def watermark_comparison(msgs: DataFrame) -> DataFrame:
    """Totals per window and product under both late rules, and their difference."""
    keys = ["window_start", "product_name"]
    by_watermark = watermark_totals(msgs).withColumnRenamed("quantity", "watermark_quantity")
    by_partition = product_window_stream(msgs).withColumnRenamed("quantity", "partition_quantity")
    both = by_watermark.join(by_partition, keys, "full_outer").fillna(0, ["watermark_quantity", "partition_quantity"])
    exact = F.col("watermark_quantity").cast("decimal(38,0)") - F.col("partition_quantity").cast("decimal(38,0)")
    return both.select(*keys, "watermark_quantity", "partition_quantity", wrap_to_long(exact).alias("difference"))
