"""Near duplicates by 64-bit text fingerprints and pivot distance tables.

Fingerprints that differ in few bits agree in whole bands of bits, so only
those that share a band meet. There, a table holds each fingerprint's
distance to fixed reference fingerprints, the pivots. By the triangle
inequality, two fingerprints within ``bits`` of each other differ by at most
that much in every column; pairs that differ by more are discarded and the
rest are verified bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.llm.components import connected_components
from sparkfolio.session import materialize

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 12, dtype="uint64")
BUCKET = 16_384  # fingerprints that one bucket compares at once; larger buckets are met part by part
PIECE = 1 << 18  # shingles whose bits are counted at once


def set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits, lowest first."""
    total = np.zeros(64, dtype="int64")
    for i in range(0, len(hashes), PIECE):
        bits = np.unpackbits(hashes[i : i + PIECE].astype("<u8").view("uint8").reshape(-1, 8), axis=1, bitorder="little")
        for j in range(0, len(bits), 255):  # sums of 255 bits fit a byte
            total += np.add.reduce(bits[j : j + 255], axis=0, dtype="uint8")
    return total


def text_fingerprint(text: str, shingle: int) -> int:
    """Bits set in over half of the XXH64 hashes (seed 42) of the text's
    word shingles; a text without words gives 0."""
    words = WORDS.findall(text.lower() if text.isascii() else text.translate(LOWER))
    if not words:
        return 0
    words = [w.encode("utf-8", "replace") for w in words]
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), dtype="uint64")
    bits = np.packbits(set_bits(hashes) * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add ``out``, the fingerprint of column ``text`` as a signed long.
    Null and empty texts have fingerprint 0."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([text_fingerprint(t, shingle) if t else 0 for t in texts], dtype="uint64").view("int64"))

    return docs.withColumn(out, simhash(F.col(text)))


def band_masks(n: int, bits: int) -> list[int]:
    """Bit masks such that fingerprints at most ``bits`` apart agree under
    one of them. With more fingerprints, masks are wider and more in number,
    which keeps buckets small; the links found are the same."""
    spare = 1 if n < 1 << 24 else 2 if n < 1 << 31 else 3
    edges = [round(i * 64 / (bits + spare)) for i in range(bits + spare + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, spare)]


def links_in_buckets(bucket: np.ndarray, fp: np.ndarray, node: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of the same bucket: one
    fewer than the members of each connected group, not all its pairs."""
    table = np.bitwise_count(fp[:, None] ^ PIVOTS).astype("int16")
    order = np.lexsort((fp, table[:, 0], bucket))
    bucket, fp, node, table = bucket[order], fp[order], node[order], table[order]
    group, live, step = np.arange(len(fp)), np.arange(len(fp)), 0
    found: list[tuple[int, int]] = []
    while len(live):
        step += 1
        live = live[live + step < len(fp)]
        # Sorted by the first pivot: once too far apart there, all later ones are, too.
        live = live[(bucket[live] == bucket[live + step]) & (table[live + step, 0] - table[live, 0] <= bits)]
        near = live[np.abs(table[live, 1:] - table[live + step, 1:]).max(axis=1, initial=0) <= bits]
        near = near[np.bitwise_count(fp[near] ^ fp[near + step]) <= bits]
        near = near[group[near] != group[near + step]]
        for i in near.tolist():
            a, b = group[i], group[i + step]
            if a != b:
                found.append((i, i + step))
                members = group == max(a, b) if len(fp) < 4096 else None
                if members is None:
                    lo, hi = np.searchsorted(bucket, bucket[i], "left"), np.searchsorted(bucket, bucket[i], "right")
                    part = group[lo:hi]
                    part[part == max(a, b)] = min(a, b)
                else:
                    group[members] = min(a, b)
    pairs = np.array(found, dtype="int64").reshape(-1, 2)
    return node[pairs[:, 0]], node[pairs[:, 1]]


def near_links(nodes: DataFrame, bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every two rows of ``nodes`` (distinct
    ``fingerprint``, ``node``) whose fingerprints are at most ``bits`` apart."""
    masks = band_masks(nodes.count(), bits)
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    banded = nodes.select("fingerprint", "node", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(signed(m))) for m in masks]))).select(
        "fingerprint", "node", F.xxhash64("pos", "col").alias("bucket"))
    # A bucket over the limit is cut into parts, and each pair of parts is a bucket of its own.
    sizes = banded.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET).cast("int").alias("parts")).filter("parts > 1")
    large = banded.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    large = large.withColumn("other", other).select(
        "fingerprint", "node", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"))
    small = banded.join(sizes, "bucket", "left_anti").select("fingerprint", "node", "bucket")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows])
            whole = rows["bucket"] != rows["bucket"].iloc[-1]  # the last bucket may go on in the next batch
            rest = rows[~whole]
            yield links(rows[whole])
        if rest is not None:
            yield links(rest)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = links_in_buckets(rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy().view("uint64"), rows["node"].to_numpy(), bits)
        return pd.DataFrame({"a": a, "b": b})

    met = small.union(large).repartition("bucket").sortWithinPartitions("bucket")
    return met.mapInPandas(find, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of each document: ``key``, fingerprint (signed
    long), component_id.

    Documents are linked if their fingerprints differ in at most ``bits``
    bits. component_id is the smallest ``key`` that can be reached over
    links, the document itself included. Equal texts always share a group;
    null and empty texts have fingerprint 0 and are linked like others. Rows
    with a null ``key`` are kept, with the group of their fingerprint.
    """
    prints = materialize(fingerprints(docs.select(key, text), shingle, text).select(key, "fingerprint"), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(key).cast("long").alias("node")), "nodes")
    groups = connected_components(near_links(nodes.filter("node is not null"), bits))
    groups = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")
