"""Exact nearest vectors by inner product with Fagin's threshold algorithm.

The vectors are read in blocks.  In a block every dimension has a list of the
vectors sorted by that component.  A query walks down all lists together and
scores each vector that it meets.  No vector still unseen can score more than
the query's product with the values reached in the lists, so the walk stops
once that bound is below the k-th best score.  Each block's best k per query
are merged by an aggregation that keeps k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.tables import stored

SCALE = 256
BLOCK_VECTORS = 8192
QUERIES_AT_ONCE = 20_000
FIRST_STEP = 16


def scaled(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and floor(scale * component) of usable vectors, repeated rows once.

    Vectors that are null or hold a null or non-finite component take no part."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select("vec_id", values.alias("v")).where(F.col("vec_id").isNotNull() & F.forall("v", finite))
    return usable.select(F.col("vec_id").cast("long"), F.transform("v", lambda x: F.floor(x * scale)).alias("v"))


class SortedLists:
    """A block of vectors with one list per dimension, largest component first."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[by_id], rows[by_id]
        self.order = np.argsort(-self.rows, axis=0, kind="stable")
        self.values = np.take_along_axis(self.rows, self.order, axis=0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors with another id, ties to the smaller id."""
        n = len(self.ids)
        up = np.flatnonzero(query > 0)
        down = np.flatnonzero(query < 0)
        seen = np.zeros(n, bool)
        found, scores = np.zeros(0, int), np.zeros(0, self.rows.dtype)
        depth, step = 0, FIRST_STEP
        while depth < n:
            stop = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self.order[depth:stop, up].ravel()] = True
            # a negative weight wants small components: its list is read from the end
            met[self.order[n - stop : n - depth, down].ravel()] = True
            if not len(up) and not len(down):
                met[depth:stop] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            new = new[self.ids[new] != query_id]
            found, scores = np.append(found, new), np.append(scores, self.rows[new] @ query)
            keep = np.lexsort((self.ids[found], -scores))[:k]
            found, scores = found[keep], scores[keep]
            bound = self.values[stop - 1, up] @ query[up] + self.values[n - stop, down] @ query[down]
            depth, step = stop, step * 4
            # an unseen vector may still tie with the last and have a smaller id
            if len(found) == k and scores[-1] > bound:
                break
        return self.ids[found], scores


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and components of up to BLOCK_VECTORS vectors of one dimension."""
    waiting: dict[int, list[tuple[int, list[int]]]] = {}
    full = lambda rows: (np.array([i for i, _ in rows]), _matrix([v for _, v in rows]))
    for batch in batches:
        for vec_id, v in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows = waiting.setdefault(len(v), [])
            rows.append((vec_id, v))
            if len(rows) == BLOCK_VECTORS:
                yield full(waiting.pop(len(v)))
    yield from map(full, waiting.values())


def _matrix(rows: list[list[int]]) -> np.ndarray:
    """Components as doubles, whose products are fast and exact while sums stay
    below 2^53, else as Python's unbounded integers."""
    largest = max((abs(x) for row in rows for x in row), default=0)
    exact = largest**2 * max(1, len(rows[0])) < 2**52
    return np.array(rows, float if exact else object).reshape(len(rows), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query vector.

    Both tables have vec_id (long) and v (array of long), as ``scaled`` makes
    them.  Returns query_id, rank (from 1), vec_id and score; a query with
    fewer candidates gets them all.  Only vectors of the query's dimension are
    candidates, never those with its own id.  Of repeated rows of one id the
    best score counts.  Queries are sent to the tasks in sets of
    ``QUERIES_AT_ONCE``, so memory does not depend on their number."""
    spark = vectors.sparkSession
    queries = stored(queries.dropDuplicates(["vec_id"]), "query-vectors")
    sets = -(-queries.count() // QUERIES_AT_ONCE)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, sets)))
    schema = "query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for number in range(sets):
        chosen = [(r.vec_id, r.v) for r in queries.where(part == number).collect()]
        sent = spark.sparkContext.broadcast(chosen)

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            by_size: dict[int, list[int]] = {}
            for at, (_, v) in enumerate(sent.value):
                by_size.setdefault(len(v), []).append(at)
            for ids, rows in _blocks(batches):
                lists = SortedLists(ids, rows)
                of_size = [sent.value[at] for at in by_size.get(rows.shape[1], [])]
                if not of_size:
                    continue
                weights = _matrix([v for _, v in of_size])
                if rows.dtype == object or weights.dtype == object:
                    lists, weights = SortedLists(ids, _integers(rows)), _integers(weights)
                for (query_id, _), query in zip(of_size, weights, strict=True):
                    best, scores = lists.best(query_id, query, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), query_id)), pa.array(best), pa.array([_long(s) for s in scores], pa.int64())],
                        names=["query_id", "vec_id", "score"],
                    )

        found = found.unionByName(vectors.select("vec_id", "v").mapInArrow(run, schema))
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = once.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _integers(rows: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape)


def _long(score: float) -> int:
    """A score as a 64-bit number; what is beyond its range becomes its limit."""
    return max(-(2**63), min(2**63 - 1, int(score)))
