"""Remove long byte strings that occur more than once, by suffix sorting.

Every window of ``least`` bytes is assigned to an anchor: the 32 bytes in it
with the smallest hash. Equal windows have equal anchors, so only anchors that
occur twice are looked into. The windows of an anchor form a *segment*, and
segments meet by anchor. There, the suffixes that start in them are sorted in
two stages: those smaller than their successor directly, the others by
scanning the buckets of first bytes in order, which places each before a
suffix that is already sorted. Windows repeat if their common prefix with a
neighbour in that order is as long as a window.

A passage that stands in ever new surroundings gives its anchors a distinct
segment per document. The windows of such crowded anchors meet one by one, each
by its own digest, so that no task has to hold them all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import md5
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import materialize

LEAST = 200  # bytes of a repeated string
GRAM = 32  # bytes of an anchor
SLICE = 1 << 20  # bytes of text examined at once
SORTED = 1 << 18  # windows sorted at once
CROWDED = 4096  # occurrences from which an anchor's windows meet one by one; sorted together, each may take 20 KB
BROADCAST = 4_000_000  # repeated anchors that are sent to all tasks (8 bytes each); more are joined

FREQUENT = 1000  # a text that fills more than one in FREQUENT rows is dealt out
DEALS = 256  # parts that its copies are dealt to

SEGMENT = "anchor long, segment binary, windows int, last int, copies int, digest binary, start long, end long"
SPAN = "digest binary, start long, end long"


def text_slices(digests: list, texts: list, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Texts joined into pieces of about SLICE bytes: (bytes, window starts
    allowed, [(first position, digest, offset in the text)]).

    Bytes are raised by one, and a 0 ends each text; UTF-8 leaves room for
    that. Long texts are cut with an overlap that holds any run of suffixes
    each greater than its successor.
    """
    overlap = 256 * least
    parts, allowed, places, size = [], [], [], 0
    for digest, text in zip(digests, texts):
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype="uint8") + np.uint8(1)
        for at in range(0, max(1, len(data) - least + 1), SLICE):
            if len(data) < least:
                break
            piece = data[at : at + SLICE + overlap]
            fine = np.zeros(len(piece) + 1, dtype=bool)
            fine[: min(SLICE, len(data) - least + 1 - at)] = True
            parts += [piece, np.zeros(1, dtype="uint8")]
            allowed.append(fine)
            places.append((size, digest, at))
            size += len(piece) + 1
            if size >= SLICE:
                yield np.concatenate(parts), np.concatenate(allowed), places
                parts, allowed, places, size = [], [], [], 0
    if parts:
        yield np.concatenate(parts), np.concatenate(allowed), places


def anchors(data: np.ndarray, allowed: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last window of each run of windows that share
    an anchor."""
    n, reach = len(data), least - GRAM + 1
    h = np.ndarray(n - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h = h[:-8] * np.uint64(0xC2B2AE3D27D4EB4F) + h[8:]
    h = (h[:-16] ^ (h[:-16] >> np.uint64(29))) * np.uint64(0x165667B19E3779F9) + h[16:]
    h ^= h >> np.uint64(31)
    # The smallest hash of each window, the leftmost of equal ones: minima to both ends of fixed blocks meet.
    ranked = (h >> np.uint64(24) << np.uint64(24)) | np.arange(len(h), dtype="uint64")
    padded = np.full(-(-len(h) // reach) * reach, np.iinfo("uint64").max, dtype="uint64")
    padded[: len(h)] = ranked
    blocks = padded.reshape(-1, reach)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - least + 1
    owner = (np.minimum(backward[:windows], forward[reach - 1 : reach - 1 + windows]) & np.uint64((1 << 24) - 1)).astype("int64")
    starts = np.flatnonzero(allowed[:windows])
    new = np.flatnonzero((np.diff(owner[starts], prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    return h[owner[starts[new]]].view("int64"), starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts


def sorted_directly(data: np.ndarray, least: int) -> np.ndarray:
    """True where a suffix is smaller than its successor, or can't be told
    from it within ``least`` bytes, and at the ends of texts."""
    n = len(data)
    change = np.append(data[1:] != data[:-1], True)
    at = np.where(change, np.arange(n), n)
    next_change = np.minimum.accumulate(at[::-1])[::-1]
    rises = np.append(data[1:] > data[:-1], True)[np.minimum(next_change, n - 1)]
    return rises | (next_change - np.arange(n) >= least - 1) | (data == 0)


def suffix_order(data: np.ndarray, wanted: np.ndarray, least: int) -> np.ndarray:
    """Positions marked in ``wanted`` in the order of their suffixes, exact
    to ``least`` bytes. Marked runs must end with a directly sorted one."""
    direct = sorted_directly(data, least)
    raw = data.tobytes()
    first = sorted(np.flatnonzero(direct & wanted).tolist(), key=lambda i: raw[i : i + least])
    first = np.array(first, dtype="int64")
    induced = ~direct & wanted
    letters = data[first]
    edges = np.searchsorted(letters, np.arange(257))
    placed: dict[int, list[np.ndarray]] = defaultdict(list)
    order = []
    for c in range(256):
        bucket = placed.pop(c, [])
        level = np.concatenate(bucket) if bucket else first[:0]
        while len(level):  # equal first bytes: predecessors in the same bucket follow
            level = level[level > 0] - 1
            level = level[induced[level] & (data[level] == c)]
            bucket.append(level)
        bucket.append(first[edges[c] : edges[c + 1]])
        whole = np.concatenate(bucket)
        order.append(whole)
        before = whole[whole > 0] - 1
        before = before[induced[before] & (data[before] > c)]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts):
            if len(part):
                placed[int(data[part[0]])].append(part)
    return np.concatenate(order)


def repeated_windows(segments: list[tuple[bytes, int, int]], least: int) -> list[np.ndarray]:
    """For each distinct segment (bytes, windows, last position to sort),
    which of its windows occur in another place as well."""
    data = np.frombuffer(b"\0".join(s for s, _, _ in segments) + b"\0", dtype="uint8")
    begins = np.cumsum([0, *(len(s) + 1 for s, _, _ in segments)])
    wanted, own, found = (np.zeros(len(data), dtype=bool) for _ in range(3))
    for begin, (_, windows, last) in zip(begins.tolist(), segments):
        wanted[begin : begin + last + 1] = True
        own[begin : begin + windows] = True
    order = suffix_order(data, wanted, least)
    order = order[own[order]]
    raw = data.tobytes()
    keys = [raw[i : i + least] for i in order.tolist()]
    same = np.fromiter(map(eq, keys, keys[1:]), dtype=bool, count=max(0, len(keys) - 1))
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return [found[b : b + w] for b, (_, w, _) in zip(begins.tolist(), segments)]


def runs(mask: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last index of each run of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype("int8")))
    return zip(edges[::2].tolist(), (edges[1::2] - 1).tolist())


def frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def anchor_counts(texts: DataFrame, least: int) -> DataFrame:
    """Anchors that occur more than once, and how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(data, allowed, least)[0] for data, allowed, _ in text_slices(batch["digest"], batch["text"], least)]
            anchor, n = np.unique(np.concatenate([*found, np.zeros(0, dtype="int64")]), return_counts=True)
            yield pd.DataFrame({"anchor": anchor, "n": n.astype("int32")})

    return texts.mapInPandas(count, "anchor long, n int").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")


def lone_windows(segments: list[tuple[bytes, int, list]], least: int) -> list[tuple]:
    """Rows for the windows of segments (bytes, windows, places), each a
    segment of its own that its digest stands for. Windows met twice are
    settled: their spans are given, and one copy goes on."""
    named = [([md5(text[i : i + least]).digest() for i in range(windows)], where) for text, windows, where in segments]
    met: Counter = Counter()
    for names, where in named:
        for name in names:
            met[name] += len(where)
    key = lambda name: int.from_bytes(name[:8], "big", signed=True)
    out = [(key(name), name, 1, 0, 2, None, None, None) for name, n in met.items() if n > 1]
    for names, where in named:
        several = np.array([met[name] > 1 for name in names])
        out += [(key(d), None, 0, 0, 0, d, s + a, s + b + least) for a, b in runs(several) for d, s in set(where)]
        out += [(key(names[i]), names[i], 1, 0, 1, where[0][0], where[0][1] + i, None) for i in np.flatnonzero(~several).tolist()]
    return out


def cut_segments(texts: DataFrame, repeated: np.ndarray | None, crowded: np.ndarray, least: int) -> DataFrame:
    """Segments of repeated anchors: all of ``repeated``, or those in column
    ``anchors`` of each text.

    Segments that a batch has twice are settled there: their spans are
    given, and one copy of the segment goes on for the others to find.
    Segments of ``crowded`` anchors go on as single windows.
    """
    split = texts.sparkSession.sparkContext.broadcast(frozenset(crowded.tolist()))
    shared = None if repeated is None else texts.sparkSession.sparkContext.broadcast(repeated)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = shared.value if shared else np.unique(np.concatenate([*batch["anchors"], np.zeros(0, dtype="int64")]))
            met: dict[tuple, list] = {}
            for data, allowed, places in text_slices(batch["digest"], batch["text"], least):
                anchor, first, last = anchors(data, allowed, least)
                at = np.minimum(np.searchsorted(known, anchor), max(0, len(known) - 1))
                hit = np.flatnonzero(known[at] == anchor) if len(known) else at[:0]
                if not len(hit):
                    continue
                direct = np.flatnonzero(sorted_directly(data, least))
                anchor, first, last = anchor[hit], first[hit], last[hit]
                stop = direct[np.searchsorted(direct, last)]
                raw, begins = data.tobytes(), np.array([p for p, _, _ in places])
                place = np.searchsorted(begins, first, "right") - 1
                for a, f, l, s, p in zip(anchor.tolist(), first.tolist(), last.tolist(), stop.tolist(), place.tolist()):
                    begin, digest, offset = places[p]
                    text = raw[f : s + least]
                    if (end := text.find(b"\0")) >= 0:
                        text = text[:end]
                    met.setdefault((a, text, l - f + 1, s - f), []).append((digest, offset + f - begin))
            out, lone, size = [], [], 0
            for (a, text, windows, last), where in met.items():
                if a in split.value:
                    lone.append((text, windows, where))
                    size += windows
                    if size >= SORTED:
                        yield frame(lone_windows(lone, least), SEGMENT)
                        lone, size = [], 0
                elif len(where) == 1:
                    out.append((a, text, windows, last, 1, where[0][0], where[0][1], None))
                else:
                    out.append((a, text, windows, last, 2, None, None, None))
                    out += [(int.from_bytes(d[:8], "big", signed=True), None, 0, 0, 0, d, s, s + windows - 1 + least) for d, s in set(where)]
            yield frame(out + lone_windows(lone, least), SEGMENT)

    return texts.mapInPandas(cut, SEGMENT)


def repeated_spans(segments: DataFrame, least: int) -> DataFrame:
    """Spans of all repeated windows: digest, start, end."""

    def solve(groups: list[dict[tuple, list]]) -> list[tuple]:
        several = [g for g in groups if len(g) > 1]
        marks = iter(repeated_windows([k for g in several for k in g], least) if several else [])
        out = []
        for group in groups:
            for (_, windows, _), (copies, where) in group.items():
                mark = next(marks) if len(group) > 1 else np.zeros(windows, dtype=bool)
                if copies > 1:
                    mark = np.ones(windows, dtype=bool)
                out += [(d, s + a, s + b + least) for a, b in runs(mark) for d, s in where]
        return out

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, group, current, size = [], {}, None, 0
        for batch in batches:
            final = batch["segment"].isna()
            out = list(zip(*(batch.loc[final, c] for c in ("digest", "start", "end"))))
            rows = batch[~final]
            for a, text, windows, last, copies, digest, start in zip(*(rows[c].tolist() for c in SEGMENT_COLUMNS)):
                if a != current:
                    if group:
                        groups.append(group)
                        size += sum(w for _, w, _ in group)
                    group, current = {}, a
                    if size >= SORTED:
                        out += solve(groups)
                        groups, size = [], 0
                entry = group.setdefault((text, windows, last), [0, []])
                entry[0] += copies
                if digest is not None:
                    entry[1].append((digest, int(start)))
            yield frame(out, SPAN)
        yield frame(solve([*groups, group] if group else groups), SPAN)

    return segments.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(find, SPAN)


SEGMENT_COLUMNS = ["anchor", "segment", "windows", "last", "copies", "digest", "start"]


def without_spans(text: Column, spans: Column) -> Column:
    """Bytes of a text that no span covers, and the merged spans."""

    @F.pandas_udf("removed array<struct<start:long,end:long>>, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lists in batches:
            out = []
            for t, found in zip(texts, lists):
                data, merged = (t or "").encode("utf-8", "replace"), []
                for s in sorted((x["start"], x["end"]) for x in (found if found is not None else [])):
                    if merged and s[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s[1])
                    else:
                        merged.append(list(s))
                edges = [0, *(e for s in merged for e in s), len(data)]
                out.append(([{"start": a, "end": b} for a, b in merged], b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            yield pd.DataFrame(out, columns=["removed", "kept"])

    return cut(text, spans)


def with_spans(rows: DataFrame, spans: DataFrame, least: int) -> DataFrame:
    """``rows`` with the spans of their text, which are listed by its digest.

    The copies of a frequent text would all meet in one task, as would null
    and empty texts. Texts too short to have spans are dealt out as they
    come, and so are copies of frequent ones, whose spans go to every part.
    """
    long = F.octet_length("text") >= least
    frequent = materialize(rows.filter(long).groupBy("digest").count().filter(F.col("count") * FREQUENT > rows.count())
                           .select("digest", F.lit(True).alias("frequent")), "frequent")  # FREQUENT rows at most
    deal = F.when(~long | F.col("frequent"), F.monotonically_increasing_id() % DEALS).otherwise(0).cast("int")
    every = F.when(F.col("frequent"), F.sequence(F.lit(0), F.lit(DEALS - 1))).otherwise(F.array(F.lit(0)))
    dealt = lambda df, part: df.join(F.broadcast(frequent), "digest", "left").withColumn("deal", part).drop("frequent")
    listed = spans.groupBy("digest").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return dealt(rows, deal).join(dealt(listed, F.explode(every)), ["digest", "deal"], "left")


def remove_repeats(docs: DataFrame, least: int = LEAST, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes that lie in a string of ``least``
    bytes which also starts anywhere else, in any document: ``key``, n_bytes,
    n_removed, removed (spans in bytes, merged), kept (binary).

    Strings are compared on the input as UTF-8, may overlap and never cross
    documents. All copies go, the first one included. Null and empty texts
    keep nothing and lose nothing. ``kept`` may cut a character in two.
    """
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    texts = rows.filter(F.octet_length("text") >= least).select("digest", "text")
    repeated = materialize(anchor_counts(texts, least), "anchors")
    crowded = repeated.filter(F.col("n") >= CROWDED).select("anchor").toArrow()["anchor"].to_numpy()  # few: each stands for CROWDED places
    if repeated.count() <= BROADCAST:
        known = np.sort(repeated.select("anchor").toArrow()["anchor"].to_numpy())
        segments = cut_segments(texts, known, crowded, least)
    else:
        segments = cut_segments(with_anchors(texts, repeated.select("anchor"), least), None, crowded, least)
    spans = materialize(repeated_spans(segments, least), "spans")
    return (with_spans(rows, spans, least).withColumn("cut", without_spans(F.col("text"), F.col("spans")))
            .select(key, F.octet_length("text").cast("long").alias("n_bytes"),
                    (F.octet_length("text") - F.octet_length("cut.kept")).cast("long").alias("n_removed"), "cut.removed", "cut.kept"))


def with_anchors(texts: DataFrame, repeated: DataFrame, least: int) -> DataFrame:
    """Texts that have repeated anchors, with the list of these."""

    def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for digest, text in zip(batch["digest"], batch["text"]):
                found = [anchors(d, a, least)[0] for d, a, _ in text_slices([digest], [text], least)]
                yield pd.DataFrame({"anchor": np.unique(np.concatenate(found))}).assign(digest=digest)

    pairs = texts.mapInPandas(list_anchors, "anchor long, digest binary").join(repeated, "anchor")
    return texts.join(pairs.groupBy("digest").agg(F.collect_set("anchor").alias("anchors")), "digest")
