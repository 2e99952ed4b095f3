"""Toxicity scores from a linear classifier over character n-grams.

A text is described by which hashed n-grams of its lower-cased characters it
holds; n-grams run over word borders, so a blank marks a word's start or end.
Each n-gram is scaled by its naive Bayes log-count ratio: how much likelier it
is in a toxic labelled text than in another. Logistic regression weighs the
scaled n-grams. Only those whose counts are furthest from chance are used;
in a long text, thousands of others would hide a few insults.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import materialize

SIZES = range(3, 7)  # characters of an n-gram
BUCKETS = 1 << 20  # of hashed n-grams
SLICES = 64  # parts in which bucket counts are added up
FEATURES = 2048  # n-grams that the classifier weighs, at most
LABELLED = 20_000  # labelled texts that the classifier is trained on, at most
TASKS = 16  # that count the n-grams of the labelled texts
PENALTY = 1e-4
PIECE = 1 << 18  # characters hashed at once
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, from the golden ratio


def present(text: str, wanted: np.ndarray) -> np.ndarray:
    """Sorted distinct buckets of the text's n-grams for which ``wanted`` is true."""
    found, padded = [], f" {text.lower()} "
    for start in range(0, len(padded), PIECE):
        piece = padded[start : start + PIECE + SIZES[-1] - 1]  # an n-gram begins in one piece only
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype("uint64")
        chars[chars < 32] = 32
        hashed = chars
        for size in range(2, SIZES[-1] + 1):
            hashed = hashed[:-1] * MULTIPLIER + chars[size - 1 :]
            if size in SIZES:
                buckets = ((hashed ^ (hashed >> np.uint64(29))) * MULTIPLIER) >> np.uint64(44)
                found.append(buckets[wanted[buckets]])
    return np.unique(np.concatenate(found)).astype("int64")


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, most: int) -> DataFrame:
    """``text`` and ``toxic`` (true or false) of at most ``most`` labelled
    documents: those whose keys have the least hashes, so reruns agree."""
    known = labels.filter(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(F.col(key).alias("labelled"))
    known = known.agg((F.max("toxic") == 1).alias("is_toxic")).orderBy(F.xxhash64("labelled"), "labelled").limit(most)
    found = docs.select(F.col(key).alias("labelled"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(known), "labelled")
    # A repeated key counts once, so that the bound holds whatever the table repeats.
    found = found.groupBy("labelled").agg(F.min(F.struct("text", "is_toxic")).alias("row"))
    return materialize(found.select("row.text", F.col("row.is_toxic").alias("toxic")), "labelled-texts")


def bucket_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic and other texts each bucket occurs: bucket, toxic, other."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, every = np.zeros((2, BUCKETS), dtype="<u4"), np.ones(BUCKETS, bool)
        for rows in batches:
            for t, toxic in zip(rows["text"], rows["toxic"]):
                totals[int(not toxic), present(t, every)] += 1
        toxic, other = (np.split(t, SLICES) for t in totals)
        yield pd.DataFrame({"slice": range(SLICES), "toxic": [t.tobytes() for t in toxic], "other": [t.tobytes() for t in other]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        toxic, other = (sum(np.frombuffer(b, dtype="<u4").astype("int64") for b in rows[c]) for c in ("toxic", "other"))
        met = np.flatnonzero(toxic + other)
        return pd.DataFrame({"bucket": met + int(rows["slice"].iloc[0]) * (BUCKETS // SLICES), "toxic": toxic[met], "other": other[met]})

    counted = texts.repartition(TASKS).mapInPandas(count, "slice int, toxic binary, other binary")
    return counted.groupBy("slice").applyInPandas(add, "bucket long, toxic long, other long")


def telling_ngrams(texts: DataFrame, toxic: int, other: int, most: int) -> dict[int, float]:
    """Log-count ratio of the ``most`` buckets whose share of toxic texts is
    the most standard errors away from that of all texts."""
    share = toxic / (toxic + other)
    n = F.col("toxic") + F.col("other")
    errors = F.abs(F.col("toxic") - n * share) / F.sqrt(n * (share * (1 - share)) + 0.25)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    best = bucket_counts(texts).select("bucket", ratio.alias("ratio"), errors.alias("errors")).orderBy(F.desc("errors"), "bucket").limit(most)
    return {r.bucket: r.ratio for r in best.collect()}


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   most_labelled: int = LABELLED, features: int = FEATURES) -> tuple[dict[int, float], float]:
    """Weight of each bucket that a text may hold, and the intercept.

    ``labels`` has ``key`` and toxic (0 or 1). At most ``most_labelled`` of
    its rows are used. If only one class is labelled, or none, no n-gram has
    a weight and the intercept tells the share of toxic texts.
    """
    texts = labelled_texts(docs, labels, key, text, most_labelled)
    count = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, other = count.get(True, 0), count.get(False, 0)
    if not toxic or not other:
        return {}, float(np.log((toxic + 1) / (other + 1)) if toxic else -np.log(other + 2))
    ratios = telling_ngrams(texts, toxic, other, features)
    buckets = np.array(sorted(ratios))
    scale = np.array([ratios[b] for b in buckets])
    wanted = np.zeros(BUCKETS, bool)
    wanted[buckets] = True

    @F.udf(VectorUDT())
    def scaled(t):
        at = np.searchsorted(buckets, present(t, wanted))
        return Vectors.sparse(len(buckets), at, scale[at])

    rows = texts.select(scaled("text").alias("features"), F.col("toxic").cast("double").alias("label"))
    model = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=200).fit(rows)
    return dict(zip(buckets.tolist(), (model.coefficients.toArray() * scale).tolist())), float(model.intercept)


def toxicity(text: Column, weights: dict[int, float], intercept: float) -> Column:
    """Probability (0 to 1) that a text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        by_bucket = np.zeros(BUCKETS)
        by_bucket[list(weights)] = list(weights.values())
        wanted = by_bucket != 0
        for texts in batches:
            total = np.array([by_bucket[present(t, wanted)].sum() if t else 0.0 for t in texts], dtype="float64")
            yield pd.Series(1 / (1 + np.exp(-np.clip(total + intercept, -500, 500))))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   most_labelled: int = LABELLED) -> DataFrame:
    """All rows of ``docs`` with ``score`` (0 to 1; higher means toxic is
    likelier) and ``predicted`` (1 from 0.5 on, else 0) added.

    Nothing but the text goes into a score: equal texts score alike. Null and
    empty texts get the score of a text without telling n-grams. Columns of
    ``docs`` named score or predicted are replaced.
    """
    weights, intercept = train_toxicity(docs, labels, key, text, most_labelled)
    return docs.withColumn("score", toxicity(F.col(text), weights, intercept)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
