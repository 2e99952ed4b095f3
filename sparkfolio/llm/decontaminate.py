"""Benchmark passages in documents, by shared q-grams on close diagonals.

A passage of m characters that is copied with at most e edits still shares
m + 1 - q * (e + 1) of its q-grams with the copy, and they lie on at most
e + 1 adjacent diagonals (position in the text less position in the passage).
Shared q-grams are counted in overlapping bands of diagonals. Regions that
reach the number are verified by an alignment that stays inside the band.

Lines of dashes and runs of blanks repeat one q-gram, which would pair every
place of the text with every place of the passage. Q-grams that a passage
repeats aren't counted, and its number is lowered by them. A passage that has
little else is looked for wherever the text shares one of its q-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
EDIT_RATE = 0.05  # edits allowed per character of a passage
BLOCK_CHARS = 4_000_000  # characters of benchmark passages that tasks hold at once
PIECE = 1 << 20  # characters of text hashed at once
FILTER_BITS = 22
REMEMBERED = 2000  # alignments
REPEATS = 4  # places of a passage that a q-gram may have to be counted
FOUND = "start long, end long, edits int"


def letters(text: str) -> np.ndarray:
    """Code points in lower case, with all white space as blanks. Their
    number is that of the text."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower()[0] for c in text)
    codes = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), dtype="<u4").copy()
    codes[((codes >= 9) & (codes <= 13)) | (codes == 0xA0)] = 32
    return codes


def qgrams(codes: np.ndarray) -> np.ndarray:
    """Hash of the Q = 8 + 4 characters from each position on."""
    if len(codes) < Q:
        return np.zeros(0, dtype="uint64")
    h = codes.astype("uint64") + np.uint64(1)
    one, two, four = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
    h = h[:-1] * one + h[1:]
    h4 = h[:-2] * two + h[2:]
    h8 = h4[:-4] * four + h4[4:]
    h = h8[:-4] * one + h4[8:]
    return h ^ (h >> np.uint64(31))


def edits_allowed(length: int, rate: float) -> int:
    """The edit budget, no larger than what Q-grams can still prove."""
    return max(0, min(int(rate * length), length // Q - 1))


class Passages:
    """Q-grams of a block of benchmark passages, ready for look-ups."""

    def __init__(self, ids: list, texts: list[str], rate: float):
        kept = [(i, letters(t)) for i, t in zip(ids, texts) if t and len(t) >= Q]
        self.ids, self.codes = [i for i, _ in kept], [c for _, c in kept]
        self.edits = np.array([edits_allowed(len(c), rate) for c in self.codes], dtype="int64")
        self.least = np.array([len(c) + 1 for c in self.codes], dtype="int64") - Q * (self.edits + 1)
        self.dull: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []  # passage, q-grams, first and last place of each
        grams, places = [], []
        self.seen, self.known = np.zeros(1 << FILTER_BITS, dtype=bool), {}
        for i, codes in enumerate(self.codes):
            gram, at = qgrams(codes), np.arange(len(codes) - Q + 1)
            distinct, first, which, times = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
            counted = times[which] <= REPEATS
            if self.least[i] > np.count_nonzero(~counted):
                self.least[i] -= np.count_nonzero(~counted)
                gram, at = gram[counted], at[counted]
            else:
                last = len(gram) - 1 - np.unique(gram[::-1], return_index=True)[1]
                self.dull.append((i, distinct, first, last))
                self.seen[gram >> np.uint64(64 - FILTER_BITS)] = True
                gram, at = gram[:0], at[:0]
            grams.append(gram)
            places.append(at)
        gram = np.concatenate([*grams, np.zeros(0, dtype="uint64")])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        at = np.concatenate([*places, np.zeros(0, dtype="int64")])
        order = np.argsort(gram, kind="stable")
        self.gram, self.item, self.at = gram[order], item[order], at[order]
        self.seen[self.gram >> np.uint64(64 - FILTER_BITS)] = True

    def bands(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passage and number of each band of diagonals that may hold a copy,
        in order for each passage. Bands are two widths (edits + 1) long, so
        that each diagonal is in two."""
        items, diagonals = [np.zeros(0, dtype="int64")], [np.zeros(0, dtype="int64")]
        marks = {i: np.zeros((len(codes) + len(self.codes[i])) // int(self.edits[i] + 1) + 4, dtype="int64") for i, *_ in self.dull}
        for start in range(0, len(codes), PIECE):
            h = qgrams(codes[start : start + PIECE + Q - 1])
            where = np.flatnonzero(self.seen[h >> np.uint64(64 - FILTER_BITS)])
            if not len(where):
                continue
            low, high = np.searchsorted(self.gram, h[where], "left"), np.searchsorted(self.gram, h[where], "right")
            times = high - low
            which = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            items.append(self.item[which])
            diagonals.append(np.repeat(where + start, times) - self.at[which])
            for i, gram, first, last in self.dull:
                at = np.minimum(np.searchsorted(gram, h[where]), len(gram) - 1)
                hit = gram[at] == h[where]
                place, at, width = where[hit] + start + len(self.codes[i]), at[hit], int(self.edits[i] + 1)
                np.add.at(marks[i], (place - last[at]) // width, 1)  # bands from here
                np.add.at(marks[i], (place - first[at]) // width + 2, -1)  # to before here
        items, diagonals = np.concatenate(items), np.concatenate(diagonals)
        band = diagonals // (self.edits[items] + 1)
        keys = np.concatenate([np.stack([items, band]), np.stack([items, band - 1])], axis=1)
        regions, counts = np.unique(keys, axis=1, return_counts=True)
        yield from regions[:, counts >= self.least[regions[0]]].T.tolist()
        for i, mark in marks.items():
            offset = len(self.codes[i]) // int(self.edits[i] + 1) + 1
            yield from ((i, b - offset) for b in np.flatnonzero(np.cumsum(mark) > 0).tolist())

    def aligned(self, i: int, codes: np.ndarray, first: int, edits: int) -> tuple[int, int, int] | None:
        """Alignment of a passage in a band. Dull texts look alike from many
        bands, so what a stretch of text gave is remembered."""
        low, high = first - edits, first + len(self.codes[i]) + 3 * edits + 4  # all that an alignment reads
        if low < 0 or high > len(codes):
            return align(self.codes[i], codes, first, edits)
        key = i, codes[low:high].tobytes()
        if key not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            hit = align(self.codes[i], codes, first, edits)
            self.known[key] = hit and (hit[0] - first, hit[1] - first, hit[2])
        hit = self.known[key]
        return hit and (hit[0] + first, hit[1] + first, hit[2])

    def matches(self, codes: np.ndarray) -> list[tuple]:
        """(passage id, start, end, edits) of each copy within its budget."""
        found: list[tuple] = []
        exact, until = -1, 0  # last passage found without edits, and where it ends
        for i, b in self.bands(codes):
            edits = int(self.edits[i])
            first = b * (edits + 1)
            if i == exact and first + 3 * (edits + 1) < until:
                continue  # what begins inside an exact copy is left out below
            hit = self.aligned(i, codes, first, edits)
            if hit and not (i == exact and hit[0] < until):
                found.append((i, *hit))
                if not hit[2]:
                    exact, until = i, hit[1]
        found.sort(key=lambda x: (x[0], x[1], x[3]))
        kept: list[tuple] = []
        for hit in found:  # neighbouring bands see the same copy
            if kept and kept[-1][0] == hit[0] and hit[1] < kept[-1][2]:
                if hit[3] < kept[-1][3]:
                    kept[-1] = hit
            else:
                kept.append(hit)
        return [(self.ids[i], s, e, n) for i, s, e, n in kept]


def align(passage: np.ndarray, codes: np.ndarray, first: int, edits: int) -> tuple[int, int, int] | None:
    """Best (start, end, edits) of the passage in the text, on diagonals from
    ``first`` on over two widths and ``edits`` more to either side."""
    m = len(passage)
    for start in range(max(0, first), min(first + 2 * (edits + 1), len(codes) - m + 1)):
        if codes[start] == passage[0] and np.array_equal(codes[start : start + m], passage):
            return start, start + m, 0
    if not edits:
        return None
    low, width = first - edits, 4 * edits + 2
    text = np.full(m + width + 1, 0xFFFFFFFF, dtype="int64")  # beyond the text nothing matches
    a, b = max(0, low), min(len(codes), low + len(text))
    if a >= b:
        return None
    text[a - low : b - low] = codes[a:b]
    far, steps = m + width, np.arange(width)
    cost, origin = np.zeros(width, dtype="int64"), low + steps  # cell j of row i: text up to low + i + j
    for i in range(m):
        change, skip = cost + (text[i : i + width] != passage[i]), np.append(cost[1:] + 1, far)
        origin = np.where(change <= skip, origin, np.append(origin[1:], 0))
        cost = np.minimum(change, skip)
        # Extra characters of the text: the cheapest cell to the left, plus one each.
        best = np.minimum.accumulate((cost - steps) * width + steps)
        source = best % width
        cost, origin = cost[source] + steps - source, origin[source]
    end = int(np.argmin(cost))
    start, stop = max(0, int(origin[end])), min(len(codes), low + m + end)
    return (start, stop, int(cost[end])) if cost[end] <= edits and start < stop else None


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE, key: str = "doc_id",
                      text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Copies of whole benchmark passages in documents: doc_id, item_id,
    start, end (code points, end exclusive), edits.

    Case and kind of white space don't count. A copy may differ by ``rate``
    edits per character, as far as q-grams can prove it: passages under 24
    characters have to match as they are. Passages under 12 characters are left out, since
    any text may hold them; null and empty texts match nothing. The
    benchmark is held in blocks of bounded size, each of which meets all
    documents. Equal passages with different ids are all reported.
    """
    items = benchmark.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text")).filter(F.length("text") >= Q)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    context = docs.sparkSession.sparkContext
    id_type = dict(items.dtypes)["item_id"]
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, item_id {id_type}, {FOUND}"

    def one(block: int) -> DataFrame:
        held = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()  # bounded by BLOCK_CHARS
        shared = context.broadcast(([r[0] for r in held], [r[1] for r in held]))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            passages = Passages(*shared.value, rate)
            for batch in batches:
                out = [(d, *m) for d, t in zip(batch["doc_id"], batch["text"]) if t for m in passages.matches(letters(t))]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "start", "end", "edits"])

        return rows.mapInPandas(find, schema)

    return reduce(DataFrame.union, map(one, range(blocks)))
