"""Connected components of large graphs by contracting them to stars.

Each round moves every node's larger neighbours to its smallest one, first
looking at all neighbours and then at the smaller ones only, until each node is
linked to the smallest of its component and nothing else.  Long chains shrink
by half or more in a round, so few rounds are needed.  All joins are shuffled:
the labels of a large graph never pass through the driver, and the adaptive
skew join can split the links of a node that a large share of the graph is
linked to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.tables import stored


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where(F.col("high") != F.col("low")).distinct()


def contracted(links: DataFrame) -> DataFrame:
    """One round over links (high, low), high being the larger node."""
    ends = F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("to")), F.struct(F.col("low").alias("node"), F.col("low").alias("to")))
    smallest = links.select(F.inline(ends)).groupBy("node").agg(F.min("to").alias("least"))
    moved = _distinct_links(
        links.hint("merge").join(smallest.withColumnRenamed("node", "low"), "low").select("high", F.col("least").alias("low"))
    )
    roots = moved.groupBy("high").agg(F.min("low").alias("root"))
    pairs = F.array(F.struct("high", F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))
    return _distinct_links(moved.hint("merge").join(roots, "high").select(F.inline(pairs)))


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node but the roots.

    links needs columns a and b; repeated links and links of a node to itself
    change nothing."""
    found = stored(_distinct_links(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))), "links")
    before = None
    while True:
        # An exact sum: links that no round changes any more have the same one twice.
        state = found.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return found.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        found = stored(contracted(found), "links")
