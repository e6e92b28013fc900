"""Linking customer ids that share an email address.

Connected components of the bipartite customer-email graph by min-label
propagation: every customer starts with its own id as label, an email takes
the smallest label of its customers, a customer the smallest label of its
emails, then takes its label's own label (pointer jumping, so long chains
need about log(n) rounds instead of n), until nothing changes.  Each round is
a few aggregates and joins;
lineage is cut every round with a reliable checkpoint in the session's
checkpoint folder, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import checkpoint_root

# Unicode white space as Python's str.strip and Java's Character tables see
# it: Java \s, U+001C to U+001F, NEL and the Unicode separators.
UNICODE_SPACE_CLASS = r"[\s\x1C-\x1F\x85\p{Z}]"


def normalize_email(c) -> F.Column:
    """Email compared after trimming Unicode white space and lower-casing."""
    trimmed = F.regexp_replace(c, rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")
    return F.lower(trimmed)


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of a bipartite graph given as (node, link) edges.

    Returns node, component_id (smallest node id in code point order) and
    component_size (number of nodes).  Rounds repeat until a whole round
    lowers no label: then every two nodes sharing a link hold the same label,
    so each component carries its smallest id."""
    spark: SparkSession = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.select("node", "link").distinct().checkpoint(eager=True)
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    while True:
        link_label = edges.join(labels, "node").groupBy("link").agg(F.min("label").alias("link_label"))
        proposed = edges.join(link_label, "link").groupBy("node").agg(F.min("link_label").alias("proposed"))
        stepped = labels.join(proposed, "node", "left").select(
            "node", "label", F.least("label", "proposed").alias("stepped")
        )
        # pointer jumping: the label is itself a node; take that node's label
        hop = stepped.select(F.col("node").alias("stepped"), F.col("stepped").alias("hop"))
        updated = (
            stepped.join(hop, "stepped", "left")
            .select("node", "label", F.least("stepped", "hop").alias("new_label"))
            .checkpoint(eager=True)
        )
        changed = updated.where(F.col("new_label") < F.col("label")).limit(1).count()
        labels = updated.select("node", F.col("new_label").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component_id"), "component_size"
    )
