"""Global order without a single-partition sort.

``seeded_hash`` is a portable 32-bit order key (the first 8 hex digits of an
MD5), reproducible in any SQL engine. ``global_rank`` gives every row its
1-based position in a total order by splitting rows into buckets (a prefix of
the hash, or approximate quantile ranges of a value), counting each bucket,
and adding the broadcast cumulative count to a ``row_number`` computed inside
each bucket. No window ever runs without a partition key, and the only data
that reaches the driver is one count per bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(key: Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<key>:<seed>') as a non-negative bigint."""
    text = F.concat(key.cast("string"), F.lit(f":{seed}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_bucket(h: Column, bits: int) -> Column:
    """Top ``bits`` bits of a 32-bit hash: equal-probability buckets."""
    return F.shiftright(h, 32 - bits).cast("int")


def value_bucket(df: DataFrame, value: str, out: str, buckets: int, rel_err: float = 0.001) -> DataFrame:
    """Add ``out``: the approximate-quantile range bucket of column ``value``."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(value, probs, rel_err) if buckets > 1 else []
    if not cuts:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=value, outputCol=out, handleInvalid="keep")
    return bucketizer.transform(df).withColumn(out, F.col(out).cast("int"))


def global_rank(df: DataFrame, bucket: str, order: list[str], out: str = "rank") -> DataFrame:
    """1-based rank of each row in the order (bucket, *order).

    Buckets must be monotone in the order (a hash prefix of the leading
    order column, or a value range). Rows in a bucket are ranked by a
    partitioned window; bucket offsets come from a small broadcast table.
    """
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(bucket, "_offset")
    w = Window.partitionBy(bucket).orderBy(*[F.col(c) for c in order])
    # The offsets table has one row per bucket (bounded by the bucket count).
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .join(F.broadcast(offsets), bucket)
        .withColumn(out, (F.col("_rn") + F.col("_offset")).cast("bigint"))
        .drop("_rn", "_offset")
    )


def keys_at_positions(df: DataFrame, bucket: str, order: list[str], positions: list[int]) -> dict[int, tuple]:
    """Order-key tuples of the rows at the given 1-based positions.

    Only the buckets that hold a requested position are ranked; the driver
    receives one count per bucket and one row per position.
    """
    counts = sorted(tuple(r) for r in df.groupBy(bucket).count().collect())
    wanted: dict[int, tuple[int, int]] = {}
    cum = 0
    for b, n in counts:
        for p in positions:
            if cum < p <= cum + n:
                wanted[p] = (b, p - cum)
        cum += n
    if not wanted:
        return {}
    pairs = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(r).alias("r")) for b, r in wanted.values()])
    w = Window.partitionBy(bucket).orderBy(*[F.col(c) for c in order])
    hits = (
        df.filter(F.col(bucket).isin(sorted({b for b, _ in wanted.values()})))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.array_contains(pairs, F.struct(F.col(bucket).alias("b"), F.col("_rn").alias("r"))))
        .select(bucket, "_rn", *order)
        .collect()
    )
    by_pos = {(r[0], r[1]): tuple(r[2:]) for r in hits}
    return {p: by_pos[br] for p, br in wanted.items()}


def le_key(cols: list[str], key: tuple) -> Column:
    """Row's order tuple (cols) <= key, lexicographically; None key is -inf."""
    if key is None:
        return F.lit(False)
    cond = None
    for i in range(len(cols) - 1, -1, -1):
        c, v = F.col(cols[i]), F.lit(key[i])
        cond = (c <= v) if cond is None else ((c < v) | ((c == v) & cond))
    return cond
