"""An archive of landed topics by day, from which they can be replayed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVED = "key string, value string, partition int, offset bigint, timestamp timestamp, topic string, day date"
# Messages of one partition that a task writes: neighbours, so that they fall into few days.
RUN_OF_OFFSETS = 200_000

# The manifest as DuckDB SQL over the message tables, registered as views under their names.
TOPIC_ARCHIVE_SQL = """
WITH messages AS (
    SELECT 'sale_messages' AS topic, * FROM sale_messages
    UNION ALL BY NAME SELECT 'profile_messages' AS topic, * FROM profile_messages
    UNION ALL BY NAME SELECT 'location_messages' AS topic, * FROM location_messages
    UNION ALL BY NAME SELECT 'country_count_messages' AS topic, * FROM country_count_messages
    UNION ALL BY NAME SELECT 'window_messages' AS topic, * FROM window_messages
), once AS (
    SELECT topic, "partition", "offset", any_value("timestamp") AS ts, any_value("value") AS v
    FROM messages GROUP BY ALL
)
SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS date) AS day, "partition", count(*) AS messages,
    count(*) - count(v) AS null_values, min("offset") AS min_offset, max("offset") AS max_offset,
    CAST(coalesce(sum(strlen(v)), 0) AS bigint) AS value_bytes
FROM once GROUP BY ALL
"""


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All archived messages with their topic and UTC day."""
    return spark.read.schema(ARCHIVED).parquet(folder)


def archive_topics(topics: dict[str, DataFrame], folder: str) -> None:
    """Add the messages of each topic to the archive, those it already holds excepted.

    Rows equal in partition and offset are one message.  A run that was stopped
    or is repeated therefore adds only what is missing."""
    spark = next(iter(topics.values())).sparkSession
    id_columns = ["topic", "partition", "offset"]
    given = reduce(DataFrame.unionByName, [df.withColumn("topic", F.lit(name)) for name, df in topics.items()])
    # an empty write makes the folder, so that the first run can read it too
    empty = spark.createDataFrame([], ARCHIVED)
    empty.write.mode("append").partitionBy("topic", "day").parquet(folder)
    missing = given.join(read_archive(spark, folder).select(id_columns), id_columns, "left_anti")
    run = F.floor(F.col("offset") / RUN_OF_OFFSETS)
    once = missing.withColumn("run", run).repartition("topic", "partition", "run").dropDuplicates([*id_columns, "run"])
    dated = once.drop("run").withColumn("day", F.to_date("timestamp"))
    dated.write.mode("append").partitionBy("topic", "day").parquet(folder)


def manifest(archived: DataFrame) -> DataFrame:
    """Messages, null values, offsets and bytes per topic, day and partition, to check an archive by."""
    size = F.coalesce(F.octet_length("value").cast("bigint"), F.lit(0))
    return archived.groupBy("topic", "day", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum(size).alias("value_bytes"),
    )
