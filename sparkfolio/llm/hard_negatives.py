"""Hard negatives: rows of another label that score just under a positive.

Vectors stay where they are, and anchors pass by them in blocks of bounded
size. Every task keeps only what can still matter: an anchor's best rows of
its own label, and then, for each positive, the first rows of other labels in
the positive's window of scores. What tasks kept is shuffled by anchor and
sorted by descending score and id, a secondary sort. One iterator reads it in
that order: a positive opens its window, rows of other labels go to all open
windows, and a window closes once it is full or the scores fall below it. It
never holds more of an anchor than its open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.llm.topk import usable, whole_components
from sparkfolio.session import materialize

ANCHORS = 16_384  # anchors that pass by the vectors at once
SCORES = 1 << 21  # scores that a task computes at once

FOUND = "anchor_id long, id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Best:
    """The first ``k`` rows of each window by descending score, then id."""

    def __init__(self, windows: int, k: int):
        self.k, self.bar, self.bar_id = k, np.full(windows, -np.inf), np.full(windows, np.iinfo("int64").max)
        self.window, self.score, self.id = np.empty(0, "int64"), np.empty(0), np.empty(0, "int64")

    def add(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Offer a matrix of scores, one line per window of ``windows``;
        ``fits`` tells which of them the window takes."""
        bar, bar_id = self.bar[windows][:, None], self.bar_id[windows][:, None]
        row, column = np.nonzero(fits & ((scores > bar) | ((scores == bar) & (ids < bar_id))))
        window = np.concatenate([self.window, windows[row]])
        score, ids = np.concatenate([self.score, scores[row, column]]), np.concatenate([self.id, ids[column]])
        order = np.lexsort((ids, -score, window))
        window, score, ids = window[order], score[order], ids[order]
        new = np.ones(len(window), bool)  # a repeated row counts once
        new[1:] = (window[1:] != window[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        window, score, ids = window[new], score[new], ids[new]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        kept, last = place < self.k, place == self.k - 1
        self.bar[window[last]], self.bar_id[window[last]] = score[last], ids[last]
        self.window, self.score, self.id = window[kept], score[kept], ids[kept]


def best_beside(vectors: DataFrame, anchors: DataFrame, k: int, windows: int, fits: Callable) -> DataFrame:
    """Per task, the first ``k`` rows in each of the anchors' windows:
    anchor_id, id, score. The result is written.

    ``fits(anchors, scores, labels)`` gets anchors, their scores with some
    vectors and these vectors' labels. For each window that an anchor may
    have, it yields a matrix of the scores that lie in it.
    """
    local = anchors.toPandas()  # about ANCHORS rows
    by_size = {n: (rows, np.stack(rows["x"].to_numpy()).astype("float64")) for n, rows in local.groupby("size")}
    shared = vectors.sparkSession.sparkContext.broadcast((len(local), by_size))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, by_size = shared.value
        best, anchor_ids = Best(n * windows, k), np.zeros(n, "int64")
        for batch in batches:
            for size, rows in batch.groupby("size"):
                if size not in by_size:
                    continue
                own, a = by_size[size]
                anchor_ids[own.index] = own["id"]
                step = max(1, SCORES // len(own))
                for i in range(0, len(rows), step):
                    part = rows.iloc[i : i + step]
                    ids, scores = part["id"].to_numpy(), a @ np.stack(part["x"].to_numpy()).astype("float64").T
                    other = own["id"].to_numpy()[:, None] != ids
                    for w, fit in enumerate(fits(own, scores, part["label"].to_numpy())):
                        best.add(own.index.to_numpy() * windows + w, scores, ids, other & fit)
        yield pd.DataFrame({"anchor_id": anchor_ids[best.window // windows], "id": best.id, "score": best.score.astype("int64")}).drop_duplicates()

    found = materialize(vectors.mapInPandas(find, FOUND), "found")
    shared.unpersist()
    return found


def emit_negatives(pairs: Iterator[pd.DataFrame], negatives: int, share: int) -> Iterator[pd.DataFrame]:
    """Negatives of each positive, from rows sorted by anchor, descending
    score, positives first, and id."""
    anchor, last, windows = None, None, []
    for batch in pairs:
        out = []
        for a, score, negative, i in zip(*(batch[c].tolist() for c in ("anchor_id", "score", "negative", "id"))):
            if a != anchor:
                anchor, last, windows = a, None, []
            if not negative:
                windows.append([i, score, 0])
            elif (score, i) != last:  # several tasks may have kept a repeated row
                last = (score, i)
                windows = [w for w in windows if w[2] < negatives and share * w[1] <= 100 * score]
                for w in windows:
                    w[2] += 1
                    out.append((a, w[0], w[2], i, w[1], score))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in MINED.split(", ")])


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: int = 80,
                        scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The first ``negatives`` rows of another label for each of an anchor's
    first ``positives`` rows of its own: anchor_id, positive_id, rank (from
    1), negative_id, positive_score, negative_score.

    Scores are inner products of components rounded down to 1/``scale``;
    higher ones come first, ties by smaller id. A negative's score lies
    between ``share`` percent of its positive's score and that score; a
    positive below zero has no such window. Both tables have ``key``,
    ``vector`` and ``label``. Rows with a null in one of them, or with a null
    or non-finite component, take no part, and only vectors of equal length
    meet. An anchor never meets rows with its own id; a repeated row counts
    once. Of several anchors with one id, one takes part.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return (df.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & usable(F.col(vector)))
                .select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), whole_components(F.col(vector), scale).alias("x"))
                .withColumn("size", F.size("x")).filter("size > 0"))

    x = prepared(vectors)
    a = prepared(anchors).groupBy("id").agg(F.min(F.struct("size", "label", "x")).alias("row")).select("id", "row.*")
    blocks = max(1, -(-anchors.count() * 5 // (4 * ANCHORS)))  # hashing fills some blocks more than others
    a = materialize(a.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), "anchors")
    each = lambda find: reduce(DataFrame.union, [find(a.filter(F.col("block") == i).drop("block")) for i in range(blocks)])

    def of_same_label(own: pd.DataFrame, scores: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
        yield own["label"].to_numpy()[:, None] == labels

    def under_positives(own: pd.DataFrame, scores: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
        different = own["label"].to_numpy()[:, None] != labels
        for i in range(positives):
            top = np.array([t[i] if i < len(t) else np.nan for t in own["tops"]])[:, None]
            yield different & (scores <= top) & (100 * scores >= share * top)

    same = each(lambda block: best_beside(x, block, positives, 1, of_same_label)).distinct()
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    first = materialize(same.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives).drop("place"), "positives")
    tops = first.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("tops"))  # ``positives`` at most
    others = each(lambda block: best_beside(x, block.join(tops, "id"), negatives, positives, under_positives))

    pairs = first.withColumn("negative", F.lit(False)).union(others.withColumn("negative", F.lit(True)))
    # The DataFrame form of repartitionAndSortWithinPartitions.
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return ordered.mapInPandas(lambda rows: emit_negatives(rows, negatives, share), MINED)
