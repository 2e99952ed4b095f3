"""Mix the sources of a corpus to target weights by balanced sampling.

Every document of a source is wanted the same number of times: whole times
for certain, plus a fraction that becomes a probability. The cube method
settles the fractions. It moves the probabilities of a few documents at a
time along directions that change neither the number of words nor the number
of documents expected, until one of them is 0 or 1. Blocks of documents are
settled side by side; the few that each leaves open meet in the next turn,
until one block per source leaves one document, which is rounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code-point order, repeating
MOST_COPIES = 3  # times that a document can be taken
BLOCK = 4096  # documents settled together
ROWS = "source string, doc_id long, size long, copy long, p double"


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    All words are shared out by weight. No source gets more than ``most``
    times its own; what it can't take goes to the others by weight. The
    sources that reach their limit are those with the least limit per
    weight, so running sums in that order give every target at once.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    order = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    shared = (sources.withColumn("weight", weight).withColumn("limit_per_weight", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                          / F.sum("weight").over(after)))
    # The first source under its limit sets the level for all that follow.
    level = F.min(F.when(F.col("level") <= F.col("limit_per_weight"), F.struct("limit_per_weight", "level"))).over(every)["level"]
    return shared.withColumn("level", level).select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target"))


def settle(p: np.ndarray, sizes: np.ndarray, last: bool, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping the sums of ``p`` and of
    ``p * sizes``. Two stay open at most. With ``last``, only the number of
    words is kept for those two, and the one that stays is rounded."""
    p = p.copy()
    open_ones: list[int] = []
    waiting = iter(np.flatnonzero((p > 0) & (p < 1)).tolist())
    draws = iter(rng.random(len(p) + 3).tolist())
    while True:
        while len(open_ones) < 3 and (i := next(waiting, None)) is not None:
            open_ones.append(i)
        if len(open_ones) == 3:
            a, b, c = (float(sizes[i]) for i in open_ones)
            move = [b - c, c - a, a - b] if not a == b == c else [1.0, -1.0, 0.0]
        elif last and len(open_ones) == 2:
            a, b = (float(sizes[i]) for i in open_ones)
            move = [b, -a] if a or b else [1.0, 0.0]
        else:
            break
        at = [float(p[i]) for i in open_ones]
        up = min(((1 - x) / m if m > 0 else -x / m) for x, m in zip(at, move) if m)
        down = min((x / m if m > 0 else (x - 1) / m) for x, m in zip(at, move) if m)
        step = up if next(draws) * (up + down) < down else -down
        for i, x, m in zip(open_ones, at, move):
            x += step * m
            p[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        open_ones = [i for i in open_ones if 0 < p[i] < 1]
    if last and open_ones:
        p[open_ones] = np.round(p[open_ones])
    return p


def balanced_copies(wanted: DataFrame, seed: int = 17) -> DataFrame:
    """Settle ``wanted`` (source, doc_id, size, copy, p): p becomes 0 or 1."""
    rows, settled = materialize(wanted, "wanted"), None
    while True:
        count = F.count("*").over(Window.partitionBy("source"))
        most = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        last = most <= BLOCK
        blocks = rows.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).withColumnRenamed("source", "of")
        # One row per source, so the planner may broadcast it by its size.
        placed = rows.join(blocks, F.col("source").eqNullSafe(F.col("of"))).withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "copy", F.lit(seed)), F.col("blocks"))).drop("of", "blocks")

        def turn(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(["size", "doc_id", "copy"], kind="stable")
            rng = np.random.default_rng([seed, len(block), int(block["size"].sum())])
            order = rng.permutation(len(block))
            block = block.iloc[order]
            return block.assign(p=settle(block["p"].to_numpy(), block["size"].to_numpy(), last, rng)).drop(columns="block")

        done = materialize(placed.groupBy("source", "block").applyInPandas(turn, ROWS), "settled")
        closed = done.filter("p = 0 or p = 1")
        settled = closed if settled is None else settled.union(closed)
        if last:
            return settled
        rows = done.filter("p > 0 and p < 1")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, key: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size,
    target, copies, taken.

    size is the number of words (null text: 0), target the words wanted from
    the document's source, taken the words that the mix takes from the
    document (copies times size). Every source comes near its target;
    nothing is taken more than three times. A null source is a source of its
    own, and the last in order. Runs over the same rows agree. Documents
    need distinct keys: repeated ones are sampled apart but counted together.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = materialize(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"), size.alias("size")), "sized")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights).withColumnRenamed("source", "of")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    wanted = (sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("whole", F.floor(rate)).withColumn("p", rate - F.floor(rate)))
    twin = F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size"))
    wanted = materialize(wanted.withColumn("copy", twin.cast("long")), "rates")
    drawn = balanced_copies(wanted.select("source", "doc_id", "size", "copy", "p")).select("doc_id", "copy", F.col("p").cast("long").alias("extra"))
    return (wanted.join(drawn, (wanted["doc_id"].eqNullSafe(drawn["doc_id"])) & (wanted["copy"] == drawn["copy"]))
            .select(wanted["doc_id"], "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))
