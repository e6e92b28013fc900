"""Topic health: redelivery, offset gaps, lateness, clock skew and hot keys.

These read the message columns and as little of the value as they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions import json_fields as jf
from salesflow.functions.numeric import epoch_ms, floor_to
from salesflow.operators import branches
from salesflow.operators.messages import derive_once, distinct_messages, with_parsed_value
from salesflow.operators.ordered import running_max_before
from salesflow.operators.windows import top_k
from salesflow.session import materialize

MINUTE_MS = 60_000

# Oracle SQL (DuckDB, tables registered as views under their names) for the
# queries whose results plain SQL can state.
REDELIVERED_MESSAGES_SQL = """
SELECT "partition", "offset", count(*) AS copies
FROM sale_messages
GROUP BY "partition", "offset"
HAVING count(*) > 1
"""

PARTITION_OFFSET_GAPS_SQL = """
SELECT "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM sale_messages
GROUP BY "partition"
"""

MESSAGE_RATE_PER_MINUTE_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp", value IS NULL AS no_value FROM sale_messages)
SELECT time_bucket(INTERVAL 1 minute, "timestamp") AS minute_start,
       count(*) AS messages, count(*) FILTER (WHERE no_value) AS null_values
FROM m GROUP BY 1
"""

PARTITION_LATENESS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", epoch_ms("timestamp") AS t FROM sale_messages),
c AS (SELECT *, max(t) OVER (PARTITION BY "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m)
SELECT "partition", count(*) AS messages,
       count(*) FILTER (WHERE t < prior) AS late_messages,
       coalesce(max(prior - t) FILTER (WHERE t < prior), 0) AS max_lateness_ms
FROM c GROUP BY "partition"
"""

HOT_KEYS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", key FROM sale_messages),
total AS (SELECT count(*) AS n FROM m),
k AS (SELECT key, count(*) AS messages FROM m WHERE key IS NOT NULL GROUP BY key),
r AS (SELECT row_number() OVER (ORDER BY messages DESC, key) AS rank, key, messages FROM k)
SELECT CAST(rank AS INTEGER) AS rank, key, messages, messages / (SELECT n FROM total) AS share
FROM r WHERE rank <= 10
"""


def redelivered(msgs: DataFrame) -> DataFrame:
    """(partition, offset) pairs landed more than once, with their copies."""
    return (
        msgs.groupBy("partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def offset_gaps(msgs: DataFrame) -> DataFrame:
    """Per partition: landed offset range, distinct offsets and the number of
    offsets missing inside the range."""
    per = distinct_messages(msgs.select("partition", "offset")).groupBy("partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
    )
    return per.withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))


def lateness(msgs: DataFrame) -> DataFrame:
    """Per partition, messages whose time is earlier than a message at a lower
    offset, and the largest such lag in ms."""
    rows = msgs.select("partition", "offset", epoch_ms("timestamp").alias("t"))
    clocked = running_max_before(rows, ["partition"], "offset", "t", "prior")
    lag = F.when(F.col("t") < F.col("prior"), F.col("prior") - F.col("t"))
    return clocked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(lag).alias("late_messages"),
        F.coalesce(F.max(lag), F.lit(0).cast("bigint")).alias("max_lateness_ms"),
    )


def clock_skew(msgs: DataFrame) -> DataFrame:
    """Per partition: message time minus the payload's whole-number timestamp."""
    parsed = derive_once(with_parsed_value(msgs), {"payload_ms": jf.json_whole_number("v", "timestamp", "bigint")})
    rows = parsed.where(F.col("payload_ms").isNotNull()).select("partition", "offset", "record_ms", "payload_ms")
    skew = F.col("record_ms") - F.col("payload_ms")
    return distinct_messages(rows).groupBy("partition").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min(skew).alias("min_skew_ms"),
        F.max(skew).alias("max_skew_ms"),
        F.avg(skew.cast("double")).alias("avg_skew_ms"),
    )


def hot_keys(msgs: DataFrame, k: int = 10) -> DataFrame:
    """The k keys with most distinct messages and their share of all
    distinct messages (null keys in the divisor)."""
    distinct = distinct_messages(msgs.select("partition", "offset", "key"))
    # per-key counts (null key included) are written once and read twice
    counts = materialize(distinct.groupBy("key").agg(F.count(F.lit(1)).alias("messages")))
    total = counts.select(F.sum("messages")).scalar()
    per_key = counts.where(F.col("key").isNotNull())
    ranked = top_k(per_key, [], [F.col("messages").desc(), F.col("key")], k, salt_col="key")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "key", "messages", (F.col("messages") / total).alias("share")
    )


def key_mismatch(msgs: DataFrame) -> DataFrame:
    """Object-valued messages whose key differs from the payload customer_id."""
    parsed = derive_once(with_parsed_value(msgs).where(F.col("is_object")), {"customer_id": branches.customer_id_text()})
    rows = parsed.select("partition", "offset", "key", "customer_id")
    return distinct_messages(rows.where(~F.col("key").eqNullSafe(F.col("customer_id")) | F.col("key").isNull()))


def message_rate(msgs: DataFrame) -> DataFrame:
    """Distinct messages per minute of message time, and those without a value."""
    rows = distinct_messages(
        msgs.select("partition", "offset", "timestamp", F.col("value").isNull().alias("no_value"))
    )
    return rows.groupBy(F.date_trunc("minute", "timestamp").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("no_value"), 1)).alias("null_values"),
    )


def minute_of(ms_col: str = "record_ms") -> F.Column:
    return floor_to(F.col(ms_col), MINUTE_MS)
