"""Spelling variants: rare words one edit away from a much more frequent one.

A word is seen as a vector of letter counts. One inserted, deleted or replaced
letter moves it by an L1 distance of at most two, so near words are found by
range searches in k-d trees, one tree per word length, which skip every box
that is too far away. Letter order then decides.

Coordinates are kept as bits: two thresholds for the count of each of 32
groups of letters. An edit moves each count by one at most, so it flips one
bit per letter that it adds or takes, and differing bits never exceed the L1
distance.

A small sample of the words gives a coarse tree whose boxes hold about equally
many words. Each word is stored in its box and asks in all boxes in reach;
tasks stream the questions past a box, in which a finer tree leads to few
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
SAMPLE = 1 << 17  # words that the coarse trees are built from, at most
BOX = 1 << 16  # words that a box of a coarse tree holds, about
LEAF = 128  # words that a box of a fine tree holds, at most, unless their counts agree
CHARACTERS = 1 << 24  # that are compared at once
BITS = np.uint64(1) << np.arange(64, dtype="uint64")


def word_counts(docs: DataFrame, text: str, shortest: int, least: int) -> DataFrame:
    """``word`` and its occurrences ``n``, over all texts. Words are runs of
    letters in which only A to Z are lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("run")).filter(F.length("run") >= shortest)
    upper, plain = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", F.octet_length("run") == F.length("run")
    word = F.when(plain, F.lower("run")).otherwise(F.translate("run", upper, upper.lower()))
    return runs.groupBy(word.alias("word")).agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def letters(words: pd.Series, length: int) -> np.ndarray:
    """Code points of equally long words, one word per line."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(-1, length)


def letter_counts(chars: np.ndarray) -> np.ndarray:
    places = np.arange(len(chars))[:, None] * 32 + chars % 32
    return np.bincount(places.ravel(), minlength=32 * len(chars)).reshape(-1, 32)


def counts_as_bits(chars: np.ndarray, length: int) -> np.ndarray:
    """Letter counts of words, as bits fit to compare with words of ``length``."""
    counts, usual = letter_counts(chars), length // 32 + 1
    reached = np.concatenate([counts >= usual, counts > usual], axis=1)
    return np.packbits(reached, axis=1, bitorder="little").view("<u8").ravel()


def halves_as_bits(chars: np.ndarray) -> np.ndarray:
    """Letter counts of both halves of words, as bits. Between equally long
    words, these tell more, and a replaced letter moves them no further."""
    half = chars.shape[1] // 2
    reached = [letter_counts(part) > part.shape[1] // 32 for part in (chars[:, :half], chars[:, half:])]
    return np.packbits(np.concatenate(reached, axis=1), axis=1, bitorder="little").view("<u8").ravel()


def split_boxes(points: np.ndarray, at: np.ndarray, most: float, leaves: list) -> tuple | int:
    """A k-d tree: (bit, tree without it, tree with it), or a leaf's number.
    ``leaves`` receives the members of each leaf."""
    if len(at) > most:
        shares = np.array([np.count_nonzero(points[at] & bit) for bit in BITS]) / len(at)
        best = int(np.argmin(np.abs(shares - 0.5)))
        if 0 < shares[best] < 1:
            has = (points[at] & BITS[best]) > 0
            return BITS[best], split_boxes(points, at[~has], most, leaves), split_boxes(points, at[has], most, leaves)
    leaves.append(at)
    return len(leaves) - 1


def leaves_in_reach(tree: tuple | int, points: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf that is at most ``distance`` away from some of the points,
    with the places of these points."""
    todo = [(tree, np.arange(len(points)), np.full(len(points), distance))]
    while todo:
        node, at, spare = todo.pop()
        if not isinstance(node, tuple):
            yield node, at
            continue
        has = (points[at] & node[0]) > 0
        for child, crossed in ((node[1], has), (node[2], ~has)):
            left = spare - crossed
            if (fits := left >= 0).any():
                todo.append((child, at[fits], left[fits]))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.count_nonzero(a != b, axis=1) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each line of ``b`` is that of ``a`` with one more letter."""
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= a.shape[1]


class Box:
    """Words of one length, to be asked for words near others."""

    def __init__(self, rows: pd.DataFrame, length: int):
        self.words, self.n, self.length = rows["word"].to_numpy(), rows["n"].to_numpy(), length
        self.chars = letters(rows["word"], length)
        self.trees = {}

    def tree(self, halves: bool) -> tuple[np.ndarray, tuple | int, list]:
        """The words as points, a k-d tree over them, and its leaves."""
        if halves not in self.trees:
            points, leaves = halves_as_bits(self.chars) if halves else counts_as_bits(self.chars, self.length), []
            self.trees[halves] = points, split_boxes(points, np.arange(len(points)), LEAF, leaves), leaves
        return self.trees[halves]

    def near(self, rows: pd.DataFrame, length: int) -> pd.DataFrame:
        """Links from the given words, all of ``length``, to near ones here."""
        chars, same = letters(rows["word"], length), length == self.length
        asking = halves_as_bits(chars) if same else counts_as_bits(chars, self.length)
        verify, distance = (one_replaced, 2) if same else (one_inserted, 1)
        points, tree, leaves = self.tree(same)
        asked, found = [], []
        for leaf, at in leaves_in_reach(tree, asking, distance):
            here = leaves[leaf]
            for part in np.array_split(here, -(-len(here) // LEAF)):
                i, j = np.nonzero(np.bitwise_count(asking[at][:, None] ^ points[part]) <= distance)
                i, j = at[i], part[j]
                step = max(1, CHARACTERS // self.length)
                for k in range(0, len(i), step):
                    a, b = i[k : k + step], j[k : k + step]
                    right = verify(chars[a], self.chars[b])
                    asked.append(a[right])
                    found.append(b[right])
        a, b = (np.concatenate(x) if x else np.empty(0, "int64") for x in (asked, found))
        words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        links = pd.DataFrame({"word": words[a], "near": self.words[b], "near_n": self.n[b]})
        if same:
            return links  # the other word asks, too
        return pd.concat([links, pd.DataFrame({"word": self.words[b], "near": words[a], "near_n": n[a]})])


def near_words(words: DataFrame) -> DataFrame:
    """Every word with every word that one inserted, deleted or replaced
    letter turns it into: word, near, near_n. ``words`` has distinct ``word``
    and ``n``."""
    total = words.count()
    sample = words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE)

    def as_points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["word"].str.len()):
                yield pd.DataFrame({"length": length, "point": counts_as_bits(letters(rows["word"], length), length).view("int64")})

    points = sample.mapInPandas(as_points, "length int, point long").toPandas()
    trees, most = {}, BOX * len(points) / max(total, 1)  # members of a box in the sample
    for length, rows in points.groupby("length"):
        leaves = []
        tree = split_boxes(rows["point"].to_numpy().view("uint64"), np.arange(len(rows)), most, leaves)
        trees[length] = tree, [max(1, round(len(at) / most)) for at in leaves]  # words with equal counts share several boxes

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["word"].str.len()):
                chars = letters(rows["word"], length)
                share = pd.util.hash_array(rows["word"].to_numpy(), categorize=False)
                for other, distance in ((length, 0), (length, 2), (length + 1, 1)):
                    tree, parts = trees.get(other, (0, [1]))
                    for leaf, at in leaves_in_reach(tree, counts_as_bits(chars, other), distance):
                        for part in range(parts[leaf]):
                            chosen = at if distance else at[share[at] % parts[leaf] == part]
                            yield rows.iloc[chosen].assign(length=other, box=leaf, part=part, asks=distance > 0)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, stored, box = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(["length", "box", "part"]):  # in the order in which they are sorted
                if key != now:
                    now, stored, box = key, [], None
                if not (own := rows[~rows["asks"]]).empty:
                    stored.append(own)
                asking = rows[rows["asks"]]
                if stored and not asking.empty:
                    box = box or Box(pd.concat(stored), key[0])
                    for length, same in asking.groupby(asking["word"].str.len()):
                        yield box.near(same, length)

    boxes = ["length", "box", "part"]
    dealt = words.mapInPandas(deal, "word string, n long, length int, box int, part int, asks boolean")
    return dealt.repartition(*boxes).sortWithinPartitions(*boxes, "asks").mapInPandas(find, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one: word, root. Each
    turn doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("following"))
        moved = materialize(roots.join(following, "root", "left").select("word", F.coalesce("following", "root").alias("root"), "following"), "roots")
        roots = moved.drop("following")
        if moved.filter("following is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Words of all texts with the spelling they probably stand for: word,
    form, root, n, n_near, form_n.

    Words have at least ``shortest`` letters and ``least`` occurrences ``n``.
    ``n_near`` counts the words one edit away. ``form`` is the most frequent
    of these (of equals, the first in code-point order) if it occurs at least
    ``times`` times as often, else null; ``root`` is where following forms
    ends. ``times`` is above 1, so that it does end. Null and empty texts
    have no words.
    """
    words = materialize(word_counts(docs, text, shortest, least), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    takes = -F.col("best.n") >= times * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(takes, F.col("best.word")).alias("form"), F.when(takes, -F.col("best.n")).alias("form_n")), "forms")
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
