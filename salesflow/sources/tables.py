"""Read landed topics and stored tables.

Tables are Parquet datasets named ``<data_dir>/<name>.parquet``; topics can
also be read live from Kafka (``kafka_messages``) when the Kafka connector is
on the classpath.  Every reader returns the message schema, so the operators
never care where messages came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.schemas import MESSAGE_SCHEMA

SALES_TOPIC = "sale_messages"
PROFILE_TOPIC = "profile_messages"
LOCATION_TOPIC = "location_messages"
COUNT_TOPIC = "country_count_messages"
WINDOW_TOPIC = "window_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def as_messages(df: DataFrame) -> DataFrame:
    """Project any frame holding the message columns onto the message schema."""
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Message values are parsed right after the scan, and parsing is the
    costliest step, so a topic landed as a few large files would otherwise be
    parsed by a few tasks.  Large inputs already scan as many splits and are
    left alone (no extra shuffle)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """A landed topic as a batch DataFrame with the message schema."""
    return spread(as_messages(read_table(spark, data_dir, topic)))


def stream_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed message files as a streaming DataFrame."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return as_messages(reader.parquet(folder))


def stream_topic(spark: SparkSession, data_dir: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic as a streaming DataFrame."""
    reader = spark.readStream.schema(read_table(spark, data_dir, topic).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # a pattern, since a streaming source takes a single file only as a match of one
    return as_messages(reader.parquet(table_path(data_dir, topic)[:-1] + "[t]"))


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic with string keys and values, read from the earliest offset.

    Needs the spark-sql-kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return as_messages(reader.load())
