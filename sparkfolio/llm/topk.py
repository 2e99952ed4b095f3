"""Exact nearest vectors by inner product, from sorted lists.

Every dimension of a block of vectors is a list sorted by value. A query reads
all its lists in step, each from the end that suits the sign of its component,
and looks nothing up elsewhere. A vector's lower bound takes the list's last
value for each component not read yet; its upper bound takes the value that the
list has been read down to. Every entry read replaces one such guess. Vectors
whose upper bound is under the k-th lower bound can't qualify; reading stops
once only few others are left, and their final scores are worked out.

Vectors stay where they are, and queries pass by them in blocks of bounded size.
A task carries each query's best scores from one block of vectors to the next,
so that most later vectors are ruled out early.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.session import materialize

QUERIES = 16_384  # queries that pass by the vectors at once
BLOCK = 2500  # vectors of a block; its lists fit a processor's cache
STEPS = 8  # tests on the way down the lists
FEW = 8  # reading stops once FEW * k vectors are left

PAIRS = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def usable(vector: Column) -> Column:
    """True if the vector is there and has finite components only."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(fine, F.lit(False))


class SortedLists:
    """A block of vectors as sorted lists: one per dimension from its low end
    on, then one per dimension from its high end on."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x = ids, x
        rising = np.argsort(x.T, axis=1, kind="stable")
        self.rows = np.concatenate([rising, rising[:, ::-1]])  # the vector of each entry
        self.values = np.take_along_axis(np.concatenate([x.T, x.T]), self.rows, axis=1)
        self.places = np.empty(self.rows.shape, "int32")  # where each vector stands in each list
        np.put_along_axis(self.places, self.rows, np.arange(len(x), dtype="int32")[None], axis=1)

    def best(self, q_id: int, q: np.ndarray, k: int, bar: float = -np.inf) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the vectors that may be among the ``k`` best for
        ``q``, without those named ``q_id`` and those scoring under ``bar``,
        and the number of list entries read."""
        n, used = len(self.x), np.flatnonzero(q)
        lists = used + np.where(q[used] > 0, len(q), 0)
        q = q[used]
        last = q * self.values[lists, -1]
        lower = np.full(n, last.sum())
        lower[self.ids == q_id] = -np.inf
        left, depth = np.flatnonzero(lower > -np.inf), 0
        while depth < n and len(used) and len(left) > FEW * k:
            to = min(n, depth + max(1, -(-n // STEPS)))
            gains = q[:, None] * self.values[lists, depth:to] - last[:, None]
            lower += np.bincount(self.rows[lists, depth:to].ravel(), gains.ravel(), n)
            depth, guess = to, gains[:, -1]  # what an unread component may add
            bar = max(bar, np.partition(lower, n - min(k, n))[n - min(k, n)])
            if (guess + last).sum() < bar:  # else even a vector that no list has shown yet may qualify
                left = left[lower[left] + guess.sum() >= bar]
                left = left[lower[left] + (guess @ (self.places[lists] >= depth))[left] >= bar]
        return self.ids[left], self.x[np.ix_(left, used)] @ q, depth * len(used)


def best_of_task(batches: Iterator[pd.DataFrame], queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best of the task's vectors for each query. ``queries`` has ids
    and vectors by vector length."""
    nothing = (np.empty(0, "int64"), np.empty(0))
    found = {size: [nothing] * len(ids) for size, (ids, _) in queries.items()}
    for batch in batches:
        for (size, _), rows in batch.groupby(["size", np.arange(len(batch)) // BLOCK]):
            if size not in queries:
                continue
            lists = SortedLists(rows["id"].to_numpy(), np.stack(rows["x"].to_numpy()).astype("float64"))  # whole numbers, exact below 2**53
            for i, (q_id, q) in enumerate(zip(*queries[size])):
                ids, scores = found[size][i]
                more_ids, more, _ = lists.best(q_id, q, k, scores[-1] if len(scores) == k else -np.inf)
                ids, scores = np.concatenate([ids, more_ids]), np.concatenate([scores, more])
                order = np.lexsort((ids, -scores))[:k]
                found[size][i] = ids[order], scores[order]
    for size, (q_ids, _) in queries.items():
        ids, scores = (np.concatenate(part) for part in zip(*found[size]))
        yield pd.DataFrame({"query_id": np.repeat(q_ids, [len(i) for i, _ in found[size]]), "vec_id": ids, "score": scores.astype("int64")})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` best vectors by the inner product of components
    rounded down to 1/``scale``: query_id, rank (from 1), vec_id, score.

    Both tables have ``key`` and ``vector``. Ties go to the smaller id. A
    query never finds rows with its own id. Rows without an id, a vector,
    or with a null or non-finite component take no part, and only vectors of
    equal length meet. Fewer than ``k`` candidates give fewer rows. A repeated
    vector is found as often as it is there; of several queries with one id,
    one takes part.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return (df.filter(F.col(key).isNotNull() & usable(F.col(vector)))
                .select(F.col(key).cast("long").alias("id"), whole_components(F.col(vector), scale).alias("x"))
                .withColumn("size", F.size("x")).filter("size > 0"))

    x = prepared(vectors)
    q = prepared(queries).groupBy("id").agg(F.min(F.struct("size", "x")).alias("row")).select("id", "row.*")
    blocks = max(1, -(-queries.count() * 5 // (4 * QUERIES)))  # hashing fills some blocks more than others
    q = materialize(q.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), "queries")

    def pass_by(block: int) -> DataFrame:
        local = q.filter(F.col("block") == block).toPandas()  # about QUERIES rows
        by_size = {n: (rows["id"].to_numpy(), np.stack(rows["x"].to_numpy()).astype("float64")) for n, rows in local.groupby("size")}
        shared = x.sparkSession.sparkContext.broadcast(by_size)
        found = materialize(x.mapInPandas(lambda batches: best_of_task(batches, shared.value, k), PAIRS), "nearest")
        shared.unpersist()
        return found

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, map(pass_by, range(blocks))).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
