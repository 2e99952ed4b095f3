"""Token sequences in training order, as fixed-stride binary shards.

Documents are encoded and joined end to end, and each input partition is cut
into sequences of equal length. A keyed permutation of the sequence numbers
gives each its place in the training order: a Feistel network over the next
even power of two, applied again while it leads outside the range. Equal
ranges of places are shards. All records of a shard have the same length in
bytes, so a reader can start at any slot and go on in order.

Numbers are reserved by the bytes of a partition, which bound its tokens.
That leaves gaps between places but needs no second encoding to count tokens;
slots are the places that are taken, counted in order.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.session import materialize, scratch_path

# Split pattern that belongs to the vocabulary's rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 2048  # tokens of a sequence
SHARD = 4096  # sequences of a shard
KEY = 20_11
BYTES_PER_TOKEN = 3  # about; sets the number of shards only


class TextEncoder:
    """Token ids of texts as little-endian bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1  # follows each document
        self.kind = "<u2" if self.end < 1 << 16 else "<u4"
        self.mark = np.array([self.end], dtype=self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text and the end mark; nothing for an empty text."""
        if not text:
            return b""
        return np.array(self.encoding.encode_ordinary(text), dtype=self.kind).tobytes() + self.mark


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def place_of(sequence: np.ndarray, n: int, key: int = KEY) -> np.ndarray:
    """Places of the given sequence numbers in a permutation of 0 .. n - 1."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    x = np.asarray(sequence, dtype="uint64").copy()
    moving = np.arange(len(x))
    while len(moving):
        left, right = x[moving] >> half, x[moving] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        x[moving] = left << half | right
        moving = moving[x[moving] >= n]
    return x.astype("int64")


def write_shards(folder: str, length: int, mark: bytes, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Append sequences, sorted by shard and place, to one file per shard.
    Files get their name when they are complete, so a repeated task leaves
    the same files."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name, draft, file, row = None, "", None, 0

    def close() -> None:
        if file:
            file.close()
            store.move(draft, f"{root}/{name}")

    for batch in batches:
        index = []
        for shard, sequence, tokens, doc_ids in zip(batch["shard"], batch["sequence"], batch["tokens"], batch["doc_ids"]):
            if (wanted := f"shard-{shard:08d}.bin") != name:
                close()
                name, draft, row = wanted, f"{root}/.{wanted}-{uuid.uuid4().hex}", 0
                file = store.open_output_stream(draft)
            n = len(tokens) // len(mark)
            file.write(tokens + mark * (length - n))
            index.append((shard, row, sequence, name, row * length * len(mark), n, doc_ids))
            row += 1
        yield pd.DataFrame(index, columns=["part", "row", "sequence", "shard", "offset", "n_tokens", "doc_ids"])
    close()


def read_slots(folder: str, first: int, count: int, length: int = LENGTH, kind: str = "<u2") -> Iterator[np.ndarray]:
    """Sequences of ``count`` slots from ``first`` on, read in order."""
    store, root = fs.FileSystem.from_uri(folder)
    stride = length * np.dtype(kind).itemsize
    for info in sorted(store.get_file_info(fs.FileSelector(root)), key=lambda f: f.base_name):
        if not info.base_name.startswith("shard-"):
            continue
        held = info.size // stride
        if first < held and count > 0:
            with store.open_input_file(info.path) as file:
                file.seek(first * stride)
                for _ in range(min(count, held - first)):
                    yield np.frombuffer(file.read(stride), dtype=kind)
            count -= min(count, held - first)
        first = max(0, first - held)


def write_training_order(docs: DataFrame, rank_file: str, folder: str | None = None, length: int = LENGTH,
                         shard: int = SHARD, seed: int = KEY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the shards and return one row per sequence: slot (from 0),
    sequence, shard (file name), offset (bytes), n_tokens, doc_ids.

    ``docs`` must be a stored table, whose partitions stay the same between
    readings; the job stops if they don't fit their reserved numbers. Each
    document's tokens are followed by the id after the vocabulary's last,
    which also fills up the last sequence of a partition. A shard has about
    ``shard`` sequences. Null and empty texts add nothing; no text at all
    gives no shard. The default folder is a new one in the shared folder.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "training-order")
    ranks = read_ranks(rank_file)
    shared, mark = spark.sparkContext.broadcast(ranks), TextEncoder(ranks).mark  # a vocabulary file of fixed size
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).filter(F.length(text) > 0)
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.octet_length("text") + 1).alias("size"))
    parts, most, total = sizes.agg(F.max("part") + 1, F.max("size"), F.sum("size")).first()
    reserved = -(-(most or 0) // length)  # sequences of a partition, at most
    places = (parts or 0) * reserved
    shards = max(1, -(-(total or 0) // (BYTES_PER_TOKEN * length * shard)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = TextEncoder(shared.value), TaskContext.get().partitionId()
        stride, done, held = length * len(mark), 0, b""
        ids: list[int | None] = []  # documents with tokens in ``held``
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                held += encoder.encode(text)
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                full = len(held) // stride
                for i in range(full):
                    out.append((held[i * stride : (i + 1) * stride], ids))
                    ids = ids[-1:]
                held = held[full * stride :]
                ids = ids if held else []
            yield numbered(out, part, done)
            done += len(out)
        if held:
            yield numbered([(held, ids)], part, done)

    def numbered(out: list[tuple], part: int, done: int) -> pd.DataFrame:
        if out and (done + len(out) > reserved or part >= parts):
            raise RuntimeError("the documents changed between two readings; write them as a table first")
        sequence = part * reserved + done + np.arange(len(out))
        made = pd.DataFrame(out, columns=["tokens", "doc_ids"]).assign(sequence=sequence, place=place_of(sequence, places, seed))
        return made.assign(shard=made["place"] * shards // max(1, places))

    # Each partition gets a range of whole shards. Their number is known, so no sample of the rows is needed.
    ranges = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (rows.mapInPandas(cut, "tokens binary, doc_ids array<long>, sequence long, place long, shard long")
               .repartitionById(ranges, F.floor(F.col("shard") * ranges / shards).cast("int")).sortWithinPartitions("shard", "place"))
    index = materialize(ordered.mapInPandas(
        lambda batches: write_shards(folder, length, mark, batches),
        "part long, row long, sequence long, shard string, offset long, n_tokens int, doc_ids array<long>"), "sequences")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = index.groupBy("part").agg(F.count("*").alias("held")).select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first"))
    return index.join(firsts, "part").select((F.col("first") + F.col("row")).alias("slot"), "sequence", "shard", "offset", "n_tokens", "doc_ids")
