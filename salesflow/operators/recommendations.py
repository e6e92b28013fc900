"""Products a customer may want next, learnt from what all customers bought."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.customers import purchases
from salesflow.operators.windows import top_k
from salesflow.session import materialize

# Products scored against all customers at a time; their factors go to every task.
BLOCK_PRODUCTS = 50_000
# Customers whose scores a task holds at once.
SLICE_CUSTOMERS = 64
RESULT = "customer_id string, rank int, product_name string, score double"


def numbered(names: DataFrame, name: str, number: str) -> DataFrame:
    """The distinct values of ``name`` with numbers from 0 in their order.

    Sorted partitions are numbered on their own and then moved up by the sizes
    of those before them, so no task sees more than one partition."""
    row = F.monotonically_increasing_id()
    in_order = names.select(name).distinct().orderBy(name)
    rows = materialize(in_order.select(name, F.spark_partition_id().alias("part"), row.alias("row")))
    sizes = rows.groupBy("part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = sizes.select("part", (before - F.col("first")).alias("shift"))  # a row for each partition
    return rows.join(F.broadcast(starts), "part").select(name, (F.col("row") + F.col("shift")).cast("int").alias(number))


def best_new_products(customers: DataFrame, factors: pd.DataFrame, k: int) -> DataFrame:
    """customer, product and score of the ``k`` best of the given products that each has not bought.

    customers has customer, features and bought (product numbers); factors has
    id and features.  Ties go to the smaller product number."""
    factors = factors.sort_values("id")
    ids, matrix = factors["id"].to_numpy(), np.stack(factors["features"]).astype(np.float32).T
    shared = customers.sparkSession.sparkContext.broadcast((ids, matrix))

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, matrix = shared.value
        for frame in frames:
            for at in range(0, len(frame), SLICE_CUSTOMERS):
                part = frame.iloc[at : at + SLICE_CUSTOMERS]
                scores = np.stack(part["features"]).astype(np.float32) @ matrix
                found = []
                for customer, row, bought in zip(part["customer"], scores, part["bought"], strict=True):
                    row[np.isin(ids, bought)] = -np.inf
                    least = np.partition(row, -k)[-k] if k < len(row) else -np.inf
                    near = np.flatnonzero((row >= least) & (row > -np.inf))
                    best = near[np.argsort(-row[near], kind="stable")[:k]]
                    found.append(pd.DataFrame({"customer": customer, "product": ids[best], "score": row[best]}))
                yield pd.concat(found)

    return customers.mapInPandas(run, "customer int, product int, score double")


def recommend(
    bought: DataFrame, k: int = 5, rank: int = 8, weight: float = 1.0, steady: float = 0.5, block: int = BLOCK_PRODUCTS
) -> DataFrame:
    """The ``k`` products each customer is likeliest to buy among those not bought yet.

    bought has distinct customer_id and product_name.  Alternating least squares
    for implicit feedback gives every customer and product ``rank`` factors;
    their product is the score.  ``weight`` says how much more a purchase counts
    than its absence; a higher ``steady`` draws customers with few purchases
    towards what sells well.  All products are scored for all customers,
    ``block`` products at a time.  A customer who bought nearly everything gets
    fewer rows, and no purchases give no rows."""
    bought = materialize(bought)
    products = materialize(numbered(bought, "product_name", "product"))
    customers = materialize(numbered(bought, "customer_id", "customer"))
    total = products.count()
    if not total:
        return bought.sparkSession.createDataFrame([], RESULT)
    numbers = bought.join(products, "product_name").join(customers, "customer_id")
    coded = materialize(numbers.select("customer", "product", F.lit(1.0).alias("bought")))
    als = ALS(
        userCol="customer", itemCol="product", ratingCol="bought", implicitPrefs=True,
        rank=rank, alpha=weight, regParam=steady, seed=5,
    )
    model = als.fit(coded)
    baskets = coded.groupBy("customer").agg(F.collect_list("product").alias("bought"))
    known = materialize(model.userFactors.withColumnRenamed("id", "customer").join(baskets, "customer"))
    blocks = (model.itemFactors.where(F.col("id").between(at, at + block - 1)).toPandas() for at in range(0, total, block))
    found = reduce(DataFrame.unionByName, [best_new_products(known, factors, k) for factors in blocks])
    best = top_k(found, ["customer"], [F.col("score").desc(), F.col("product")], k)
    return best.join(products, "product").join(customers, "customer").select("customer_id", "rank", "product_name", "score")


def product_recommendations(msgs: DataFrame, k: int = 5) -> DataFrame:
    """Recommendations from the valid sales among messages."""
    return recommend(purchases(msgs), k)
