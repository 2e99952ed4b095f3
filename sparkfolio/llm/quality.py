"""Quality selection by importance resampling.

Two bag-of-n-gram models over hashed words, word beginnings and runs of one
word say how likely a text is among good documents and among all documents.
The log of their ratio is the text's importance weight. N-grams whose counts
may differ by chance are left out of it: in a long text, their noise would
hide the few words that make it toxic. A rare word that marks toxic texts shows
best among labelled documents, where its absence from the good ones is telling;
in the whole corpus it may merely not have been labelled.

Adding Gumbel noise to the log weights and taking the k highest draws k
documents without replacement, in proportion to their weights. k is the
number of documents whose noisy weight reaches a cut that nearly all labelled
good documents reach, so the draw needs no sort: it is what lies above the cut.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import materialize

WORDS = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 18  # of hashed words, and as many of hashed word beginnings
BEGINNING = 5  # characters
RUN = 5  # equal words in a row that count as one n-gram of their own, whatever the word
DOUBT = 3.0  # standard errors by which an n-gram's count must differ from chance; chosen on held-out labels
LEAST_WEIGHT = 0.7  # about log 2: the models must differ by a factor of two
LABELLED = 20_000  # labelled documents that the target model and the cut are fitted on, at most
GOOD_KEPT = 0.998  # share of labelled good documents above the cut
REMEMBERED_WORDS = 400_000
SEED = 11


class WordBuckets(dict):
    """Bucket of each word and, times BUCKETS, of its beginning (0 for a short
    word), remembered by the task that met it. Bucket 0 is left for runs."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        hashed = lambda w: zlib.crc32(w.encode("utf-8", "replace")) % (BUCKETS - 1) + 1
        self[word] = both = hashed(word) + BUCKETS * (hashed(word[:BEGINNING]) if len(word) > BEGINNING else 0)
        return both


def ngram_buckets(text: str, buckets: WordBuckets) -> np.ndarray:
    """Buckets of a text's words, of their beginnings and of runs."""
    both = np.fromiter(map(buckets.__getitem__, WORDS.findall(text.lower())), dtype="int64")
    words, beginnings = both % BUCKETS, both // BUCKETS
    if (last := len(words) - RUN + 1) > 0:
        again = np.logical_and.reduce([words[RUN - 1 :] == words[i : last + i] for i in range(RUN - 1)])
        words[RUN - 1 :][again] = 0
    return np.concatenate([words, beginnings[beginnings > 0] + BUCKETS])


def labelled_ids(labels: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` labelled keys with their class: good documents have
    quality 1 and aren't toxic. The least hashes are taken, so that reruns
    agree. The result is small enough to broadcast."""
    good = (F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return (labels.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("labelled")).agg(F.min(good).alias("good"))
            .orderBy(F.xxhash64("labelled"), "labelled").limit(most))


def ngram_weights(docs: DataFrame, picked: DataFrame, key: str, text: str) -> dict[int, float]:
    """Log ratio of a bucket's probability among good and all documents.

    Only buckets whose ratio can't be chance are given; elsewhere the models
    count as equal. The count among good documents is held against all
    documents and against the labelled ones; either can show a difference.
    The error of a count follows from its squares by document, so a word that
    one document repeats proves little.
    """
    marked = docs.select(key, text).join(F.broadcast(picked), F.col(key) == F.col("labelled"), "left")
    sums = ["raw", "squares", "known", "known_squares", "target"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, totals = WordBuckets(), np.zeros((len(sums), 2 * BUCKETS))
        for rows in batches:
            for t, known, good in zip(rows["text"], rows["known"], rows["good"]):
                if t:
                    found, n = np.unique(ngram_buckets(t, buckets), return_counts=True)
                    squares = n.astype("float64") ** 2
                    totals[0, found] += n
                    totals[1, found] += squares
                    if known:
                        totals[2, found] += n
                        totals[3, found] += squares
                    if good:
                        totals[4, found] += n
        met = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bucket": met} | {c: t[met] for c, t in zip(sums, totals)})

    counts = materialize(
        marked.select(F.col(text).alias("text"), F.col("good").isNotNull().alias("known"), F.coalesce("good", F.lit(False)).alias("good"))
        .mapInPandas(count, ", ".join(["bucket int", *(f"{c} double" for c in sums)]))
        .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in sums)), "ngrams")
    raw, known, target = counts.agg(F.sum("raw"), F.sum("known"), F.sum("target")).first()
    if not target:
        return {}  # no good example: all texts weigh the same

    def differs(count: str, squares: str, share: float) -> Column:
        error = F.sqrt(F.col(squares) * (share * (1 - share)) + 1)
        return F.abs(F.col("target") - F.col(count) * share) >= DOUBT * error

    weight = F.log((F.col("target") + 1) / (F.col("raw") * (target / raw) + 1))  # one more of each, so that none has probability 0
    sure = differs("raw", "squares", target / raw) | differs("known", "known_squares", target / known)
    return dict(counts.filter(sure & (F.abs(weight) >= LEAST_WEIGHT)).select("bucket", weight).collect())  # one row per bucket at most


def log_weight(text: Column, weights: dict[int, float]) -> Column:
    """Importance weight of a text, as a logarithm; 0 for null and empty."""

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets, by_bucket = WordBuckets(), np.zeros(2 * BUCKETS)
        by_bucket[list(weights)] = list(weights.values())
        for texts in batches:
            yield pd.Series([float(by_bucket[ngram_buckets(t, buckets)].sum()) if t else 0.0 for t in texts], dtype="float64")

    return weigh(text)


def gumbel(seed: int, *row: Column) -> Column:
    """Gumbel noise that depends on the row's columns and the seed only."""
    u = (F.shiftrightunsigned(F.xxhash64(*row, F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(u))


def select_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   most_labelled: int = LABELLED, good_kept: float = GOOD_KEPT) -> DataFrame:
    """The documents drawn as resembling the good ones, with ``log_weight``
    and ``noisy_weight`` added.

    ``labels`` has ``key``, quality and toxic (0 or 1). Up to
    ``most_labelled`` of its rows that name a document are used; n-gram
    counts of the raw model cover all documents. Null and empty texts have
    log weight 0 and are drawn like others. Without labelled good documents
    everything is kept. Reruns draw the same rows. Only rows equal in key and
    text share their noise, so texts without a key are drawn one by one.
    """
    picked = materialize(labelled_ids(labels, key, most_labelled), "labelled")
    weights = ngram_weights(docs, picked, key, text)
    weighed = lambda df: df.withColumn("log_weight", log_weight(F.col(text), weights)).withColumn(
        "noisy_weight", F.col("log_weight") + gumbel(SEED, F.col(key), F.col(text)))
    good = docs.select(key, text).join(F.broadcast(picked.filter("good")), F.col(key) == F.col("labelled"))
    cut = weighed(good).agg(F.percentile("noisy_weight", F.lit(1 - good_kept))).first()[0]
    return weighed(docs).filter(F.col("noisy_weight") >= F.lit(float("-inf") if cut is None else cut))
