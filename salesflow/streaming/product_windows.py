"""The windowed product stream with the exact late rule, as a streaming job.

Spark's watermark is global and moves between micro-batches.  The rule here has
a clock per topic partition that moves with every valid sale, in offset order:
a sale is late once the clock has passed the end of its window.  The clocks are
kept in Spark's state store by ``transformWithStateInPandas``, so the query's
checkpoint holds all that a stopped job resumes from.

State per topic partition is small: its clock, and a bit for each offset taken,
by which a redelivered message is known however late it comes.  A message that
lands after higher offsets is judged by the clock as it then stands.  No window
is kept open: each micro-batch hands on the units it adds to every window and
name (``windows`` folder, written once by Spark's file sink), and the table is
their sum.  An idle partition therefore holds nothing back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from salesflow.functions.numeric import wrapping_sum
from salesflow.operators.windows import WINDOW_MS, valid_sales
from salesflow.session import configure
from salesflow.sources.tables import stream_messages

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Offsets whose bits are stored together.
CHUNK = 1 << 15

ADDITIONS = "partition int, window_start long, product_name string, late boolean, quantity long, sales long, newest_ms long"


def unseen(offsets: np.ndarray, bits: dict[int, np.ndarray]) -> np.ndarray:
    """Which of these offsets have no bit yet, the first of equal ones; their bits are set.

    ``bits`` has an array of CHUNK booleans for each chunk the offsets fall into."""
    fresh = np.zeros(len(offsets), bool)
    fresh[np.unique(offsets, return_index=True)[1]] = True
    for chunk, taken in bits.items():
        here = np.flatnonzero(offsets // CHUNK == chunk)
        places = offsets[here] % CHUNK
        fresh[here] &= ~taken[places]
        taken[places] = True
    return fresh


def judge(sales: pd.DataFrame, clock: int | None, size_ms: int) -> tuple[pd.DataFrame, int | None]:
    """Sales in offset order with window_start and late, and the clock after them."""
    times = sales["record_ms"].to_numpy()
    before = np.maximum.accumulate(np.concatenate([[np.iinfo(np.int64).min if clock is None else clock], times]))
    start = times - times % size_ms
    return sales.assign(window_start=start, late=start + size_ms <= before[:-1]), int(before[-1]) if len(times) else clock


class PartitionClock(StatefulProcessor):
    """Adds up one topic partition's sales of a micro-batch by window, name and lateness."""

    def __init__(self, size_ms: int):
        self.size_ms = size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", "stream_time long")
        self.taken = handle.getMapState("taken", "chunk long", "bits binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        sales = pd.concat(list(rows)).sort_values("offset", kind="stable")
        offsets = sales["offset"].to_numpy()
        bits = {int(chunk): self._bits(int(chunk)) for chunk in np.unique(offsets // CHUNK)}
        fresh = sales[unseen(offsets, bits)]
        for chunk, taken in bits.items():
            self.taken.updateValue((chunk,), (np.packbits(taken).tobytes(),))
        known = self.clock.get() if self.clock.exists() else None
        judged, clock = judge(fresh, known[0] if known else None, self.size_ms)
        if clock is None or judged.empty:
            return
        self.clock.update((clock,))
        # Sums of 64-bit integers wrap, as those of the table do.
        added = judged.groupby(["window_start", "product_name", "late"], as_index=False).agg(
            quantity=("quantity", "sum"), sales=("quantity", "size"), newest_ms=("record_ms", "max")
        )
        added.insert(0, "partition", key[0])
        yield added[["partition", "window_start", "product_name", "late", "quantity", "sales", "newest_ms"]]

    def _bits(self, chunk: int) -> np.ndarray:
        if not self.taken.containsKey((chunk,)):
            return np.zeros(CHUNK, bool)
        return np.unpackbits(np.frombuffer(self.taken.getValue((chunk,))[0], np.uint8)).astype(bool)

    def close(self) -> None:
        pass


def window_additions(messages: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """What each micro-batch of sale messages adds to the windows (append mode)."""
    sales = valid_sales(messages).select("partition", "offset", "record_ms", "product_name", "quantity")
    return sales.groupBy("partition").transformWithStateInPandas(PartitionClock(size_ms), ADDITIONS, "Append", "None")


def start(
    messages: DataFrame, folder: str, checkpoint: str, available_now: bool = True, size_ms: int = WINDOW_MS
) -> StreamingQuery:
    """Start the job on a streaming message frame; the same folders resume it."""
    spark = configure(messages.sparkSession)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = window_additions(messages, size_ms).writeStream.format("parquet").option("path", folder)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def additions(spark: SparkSession, folder: str) -> DataFrame:
    """All that the stream has added so far, late sales marked."""
    return spark.read.schema(ADDITIONS).parquet(folder)


def window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The current table: one row per window start and name with its total."""
    kept = additions(spark, folder).where(~F.col("late"))
    return kept.groupBy("window_start", "product_name").agg(wrapping_sum(F.col("quantity")).alias("quantity"))


def resumed_product_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the lower half of each partition's offsets, stop
    it, add the rest and resume from the saved state; return the final
    totals.

    The two inputs are written by Spark into a fresh folder under the session's
    checkpoint root and streamed from there."""
    from salesflow.streaming.rebuild import in_two_runs

    def job(landed: str, run: str) -> None:
        start(stream_messages(spark, landed), f"{run}/windows", f"{run}/checkpoint").awaitTermination()

    return window_totals(spark, f"{in_two_runs(spark, data_dir, 'product-window-resume', job)}/windows")
