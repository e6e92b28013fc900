"""Approximate answers in bounded memory: distinct counts, quantiles and
heavy hitters.

Distinct counts use HyperLogLog sketches and quantiles KLL sketches, both
merged by Spark's partial aggregation.  Heavy hitters use weighted
Misra-Gries summaries: each task keeps at most ``capacity`` counters (an
under-estimate off by at most its weight / (capacity + 1)), the summaries are
added per name, and names are reported from the merged estimates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.numeric import floor_to
from salesflow.operators.windows import HOUR_MS
from salesflow.session import materialize

# HLL precision 14 (lg_k) gives about 0.8% standard error.
HLL_LG_K = 14
# KLL k parameter; rank error about 1.65 / k ** 0.96 ~ 0.3% at k = 800.
KLL_K = 800


def approx_distinct(df: DataFrame, group_cols: list, value_col: str, out_col: str) -> DataFrame:
    """HLL estimate of distinct non-null ``value_col`` per group (0 when none).

    The sketch ignores empty strings, so it is given a hash of each value."""
    hashed = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    est = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_LG_K)).cast("double")
    return df.groupBy(*group_cols).agg(F.coalesce(est, F.lit(0.0)).alias(out_col))


def approx_quantiles(df: DataFrame, group_col: str, value_col: str, quantiles: list[float]) -> DataFrame:
    """Exact row count and KLL quantiles of ``value_col`` per group."""
    sketch = F.kll_sketch_agg_double(F.col(value_col), KLL_K)
    agg = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("sales"), sketch.alias("__s"))
    cols = [
        F.kll_sketch_get_quantile_double("__s", F.lit(q)).alias(f"p{int(round(q * 100))}") for q in quantiles
    ]
    return agg.select(group_col, "sales", *cols)


def misra_gries_summarizer(item: str, weight: str, capacity: int):
    """A ``mapInPandas`` function producing one weighted Misra-Gries summary
    (at most ``capacity`` counters) per task.

    Built as a closure so Spark ships it to Python workers by value."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            total += float(pdf[weight].sum())
            grouped = pdf.groupby(item, sort=False, dropna=True)[weight].sum()
            for name, w in grouped.items():
                counters[name] = counters.get(name, 0.0) + float(w)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v - cut > 0}
        yield pd.DataFrame(
            {
                item: list(counters.keys()) + [None],
                "estimate": list(counters.values()) + [total],
                "is_total": [False] * len(counters) + [True],
            }
        )

    return summarize


def heavy_hitters(
    df: DataFrame, item: str, weight: str, threshold: float, error: float, capacity: int = 2000
) -> DataFrame:
    """Items whose total weight is at least ``threshold`` of all weight.

    Estimates are at most ``total / (capacity + 1)`` below the truth; items
    are reported when their estimate reaches ``threshold - error``, so every
    item at the threshold is reported and none below ``threshold - error``
    (nor within it, when the estimate error is below ``error``).  Returns
    item, estimate and the exact total weight ``N``."""
    schema = f"{item} string, estimate double, is_total boolean"
    weighted = df.select(F.col(item).cast("string").alias(item), F.col(weight).cast("double").alias(weight))
    # one pass: every task emits its summary plus its total weight (item null,
    # is_total true); the small result is written once and read twice
    summaries = materialize(weighted.mapInPandas(misra_gries_summarizer(item, weight, capacity), schema=schema))
    total = summaries.where("is_total").select(F.sum("estimate")).scalar()
    merged = summaries.where(~F.col("is_total")).groupBy(item).agg(F.sum("estimate").alias("estimate"))
    return merged.where(F.col("estimate") >= F.lit(threshold - error) * total).withColumn("N", total)


def hour_of(ms_col: str = "record_ms"):
    return F.timestamp_millis(floor_to(F.col(ms_col), HOUR_MS))
