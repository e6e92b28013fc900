"""Writers for message topics, key tables and map documents.

Offline, a topic is a folder of Parquet files with the message columns; live,
it is a Kafka topic (needs the spark-sql-kafka connector).  Batch writes of a
micro-batch go to ``batch_id=N`` sub-folders with overwrite, so a retried
batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Publishes the messages of a micro-batch: (messages, topic, batch id).
Publisher = Callable[[DataFrame, str, int], None]


def to_folders(root: str) -> Publisher:
    """Land each topic's messages in a folder below ``root``, one part per batch."""
    return lambda messages, topic, batch_id: write_table(messages, f"{root}/{topic}", batch_id)


def to_kafka(bootstrap_servers: str) -> Publisher:
    """Send messages to live topics; a repeated batch sends its messages again."""
    return lambda messages, topic, batch_id: write_kafka(messages, bootstrap_servers, topic)


def write_messages(messages: DataFrame, folder: str, batch_id: int | None = None) -> None:
    """Write (key, value) messages to a topic folder."""
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    path = folder if batch_id is None else f"{folder}/batch_id={batch_id}"
    out.write.mode("overwrite" if batch_id is not None else "append").parquet(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) messages to a Kafka topic (batch write)."""
    (
        messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write map documents as JSON lines, the bulk format of search indexes;
    the point is written as ``{"lat": .., "lon": ..}`` or omitted."""
    documents.write.mode("overwrite").json(folder)


def write_table(rows: DataFrame, folder: str, batch_id: int | None = None) -> None:
    """Write key-table rows (an upsert result or history rows)."""
    path = folder if batch_id is None else f"{folder}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(path)
