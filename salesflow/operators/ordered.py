"""Ordered scans inside large keys without putting a key into one task.

Per-key running values in a total order (for example the largest message time
seen so far in a Kafka partition, in offset order) are normally a window over
the whole key.  A hot key would then be sorted by one task.  Here rows are cut
into buckets of the order column; each bucket is summarised, the summaries are
scanned per key (a small table: one row per bucket), and each bucket finishes
its own rows with the carried-in summary.  A window group therefore holds at
most one bucket, whatever the key's size, and a key's buckets spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import materialize

# Buckets of 2^20 consecutive offsets: at most about a million rows per task.
DEFAULT_BUCKET_BITS = 20


def bucket_of(order_col: str, bits: int) -> F.Column:
    """Bucket of an order value: its top bits (exact for any bigint)."""
    return F.shiftright(F.col(order_col).cast("bigint"), bits)


def running_max_before(
    df: DataFrame,
    key_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    initial: DataFrame | None = None,
    materialize_rows: bool = True,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the same key with
    a smaller ``order_col`` (null when there is none).

    Identical rows (copies of one message) are collapsed first; ``order_col``
    must then be unique within a key.  Rows are hash-partitioned once by
    (key, bucket); deduplication, the bucket summaries and the in-bucket
    scan all use that partitioning.

    The rows are read twice (bucket summaries, then the scan).  With
    ``materialize_rows`` they are written once as a reliable checkpoint under
    ``spark.checkpoint.dir`` so the upstream work (typically parsing) is not
    repeated and lineage is cut; pass ``materialize_rows=False`` when ``df`` is
    already persisted.  The optional ``initial`` frame (``key_cols`` +
    ``out_col``) seeds each key with a value carried from earlier data, as a
    resumed stream does.
    """
    b = "__bucket"
    keys = key_cols + [b]
    d = df.withColumn(b, bucket_of(order_col, bucket_bits)).repartition(*keys).distinct()
    if materialize_rows:
        d = materialize(d)
    bucket_max = d.groupBy(*keys).agg(F.max(value_col).alias("__bmax"))
    before = Window.partitionBy(*key_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_max.select(*keys, F.max("__bmax").over(before).alias("__carry"))
    if initial is not None:
        seed = initial.select(*key_cols, F.col(out_col).alias("__init"))
        carry = carry.join(seed, key_cols, "left").select(*keys, F.greatest("__carry", "__init").alias("__carry"))
    inner = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        d.join(carry, keys, "left")
        .withColumn(out_col, F.greatest(F.col("__carry"), F.max(value_col).over(inner)))
        .drop(b, "__carry")
    )
