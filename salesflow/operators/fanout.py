"""The four branches from one read of the sales topic: per-branch record
counts and the records each branch rejects.

Every branch judges a message alone, so one message can be rejected by one
branch and accepted by another.  All four judgements come from a single
parse of each message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators import branches
from salesflow.operators.messages import distinct_messages, with_parsed_value
from salesflow.operators.windows import with_stream_clock
from salesflow.session import materialize


def branch_flags(msgs: DataFrame) -> DataFrame:
    """One row per distinct message with each branch's verdict and the
    product sale fields (no raw value, so deduplication shuffles narrow rows)."""
    return distinct_messages(flags_from_parsed(branches.with_product_sale(with_parsed_value(msgs))))


def flags_from_parsed(parsed: DataFrame, with_value: bool = False, **extra: Column) -> DataFrame:
    """Branch verdicts of already parsed messages (``with_product_sale``), and ``extra`` columns."""
    return parsed.select(
        "partition",
        "offset",
        "record_ms",
        "record_ts",
        *(["value"] if with_value else []),
        branches.profile_valid().alias("profile_ok"),
        branches.location_valid().alias("location_ok"),
        branches.country_text().isNotNull().alias("country_ok"),
        F.col("sale_valid").alias("product_ok"),
        "product_name",
        "quantity",
        *[c.alias(name) for name, c in extra.items()],
    )


def branch_counts(msgs: DataFrame) -> DataFrame:
    """Per branch: distinct messages in, accepted, rejected and (product only)
    dropped as late; accepted + rejected + late_dropped = messages_in."""
    # read twice below (clock and totals): written once so values are parsed once
    flags = materialize(branch_flags(msgs))
    clocked = with_stream_clock(flags.where("product_ok"), materialize_rows=False)
    late = clocked.where("late").select(F.count(F.lit(1))).scalar()
    totals = flags.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("profile_ok"), 1)).alias("profile"),
        F.count(F.when(F.col("location_ok"), 1)).alias("location"),
        F.count(F.when(F.col("country_ok"), 1)).alias("country"),
        F.count(F.when(F.col("product_ok"), 1)).alias("product"),
    ).withColumn("late", late)
    return counts_by_branch(totals, "n")


def counts_by_branch(totals: DataFrame, messages_in: str) -> DataFrame:
    """One row per branch from one row of totals: valid messages per branch, and late ones."""
    none = F.lit(0).cast("bigint")
    late = {"product": F.col("late").cast("bigint")}
    rows = F.array(
        *[
            F.struct(
                F.lit(b).alias("branch"),
                F.col(messages_in).alias("messages_in"),
                (F.col(b) - late.get(b, none)).alias("accepted"),
                (F.col(messages_in) - F.col(b)).alias("rejected"),
                late.get(b, none).alias("late_dropped"),
            )
            for b in ["profile", "location", "country", "product"]
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def rejects_from_flags(flags: DataFrame) -> DataFrame:
    """Rows of (branch, partition, offset, value, reason) for each branch
    that rejects a message."""
    reason = {
        "profile": F.lit("profile field missing, null or value not a JSON object"),
        "location": F.lit("coordinate missing, null or value not a JSON object"),
        "country": F.lit("no country field or value not a JSON object"),
        "product": F.when(F.col("product_name").isNull(), F.lit("no usable product_name"))
        .when(F.col("quantity") <= 0, F.lit("quantity not positive"))
        .otherwise(F.lit("blank product_name")),
    }
    entries = F.array(
        *[
            F.when(~F.col(f"{b}_ok"), F.struct(F.lit(b).alias("branch"), reason[b].alias("reason")))
            for b in ["profile", "location", "country", "product"]
        ]
    )
    return (
        flags.select("partition", "offset", "value", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .select(F.col("e.branch").alias("branch"), "partition", "offset", "value", F.col("e.reason").alias("reason"))
    )


def rejected_records(msgs: DataFrame) -> DataFrame:
    """Per branch, the distinct messages it rejects with their raw value.

    Rejections are found before deduplication, so only rejected messages
    (with their value) are shuffled."""
    parsed = branches.with_product_sale(with_parsed_value(msgs))
    return distinct_messages(rejects_from_flags(flags_from_parsed(parsed, with_value=True)))
