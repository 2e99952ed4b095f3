"""Feature preparation: vocabularies, label codes, dummies, seeded splits,
standard scaling and polynomial expansion in long form.

Vocabularies are fitted once (a distinct-levels aggregate, tiny result) and
applied as ``CASE`` projections, so encoding never shuffles rows. The split
finds the two cut keys of the seeded hash order and then labels every row
by comparison: no global sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.functions.ordering import hash_bucket, keys_at_positions, le_key, seeded_hash
from sparkfolio.operators.regression import poly_terms, term_name


def level_vocabulary(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, level, code): levels present, coded 0.. in code-point order."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
                                for c in cols]))
    levels = df.select(pairs.alias("p")).select("p.*").filter(F.col("level").isNotNull()).distinct()
    # One row per (column, level): a handful of rows per column.
    w = Window.partitionBy("column").orderBy("level")
    return levels.withColumn("code", (F.dense_rank().over(w) - 1).cast("int"))


def one_hot_vocabulary(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, level, dummy, dropped): the first level in code-point order
    is dropped; every other level gets a column named <column>_<level>."""
    v = level_vocabulary(df, cols)
    return v.select("column", "level", F.concat_ws("_", "column", "level").alias("dummy"),
                    (F.col("code") == 0).alias("dropped"))


def label_code(c: Column, levels: list[str]) -> Column:
    """Code of the level in ``levels`` (sorted); null for unknown levels."""
    expr = None
    for i, lv in enumerate(sorted(levels)):
        expr = F.when(c == F.lit(lv), F.lit(i)) if expr is None else expr.when(c == F.lit(lv), F.lit(i))
    return expr.cast("int")


def dummy(c: Column, level: str, levels: list[str]) -> Column:
    """1 when c equals level, 0 for another known level, null otherwise."""
    known = c.isin(*levels)
    return F.when(known, (c == F.lit(level)).cast("int"))


def dummy_columns(col: str, levels: list[str]) -> list[tuple[str, Column]]:
    lv = sorted(levels)
    return [(f"{col}_{x}", dummy(F.col(col), x, lv)) for x in lv[1:]]


# --- seeded three-way split ----------------------------------------------

def split_order(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Add ``_h`` (seeded hash of the key) and its bucket ``_hb``."""
    return df.withColumn("_h", seeded_hash(F.col(key), seed)).withColumn("_hb", hash_bucket(F.col("_h"), 12))


def split_sizes(n: int, held_frac: float = 0.3) -> tuple[int, int, int]:
    held = math.ceil(held_frac * n)
    valid = math.ceil(held / 2)
    return n - held, held - valid, valid


def three_way_split(df: DataFrame, key: str, seed: int = 42, held_frac: float = 0.3) -> DataFrame:
    """Label rows 'train', 'test', 'valid' by position in (hash, key) order:
    the first n - held train, the next held - valid test, the last valid."""
    d = split_order(df, key, seed)
    n = d.count()
    n_train, n_test, _ = split_sizes(n, held_frac)
    positions = [p for p in (n_train, n_train + n_test) if p > 0]
    cuts = keys_at_positions(d, "_hb", ["_h", key], positions)
    c1, c2 = cuts.get(n_train), cuts.get(n_train + n_test)
    split = (F.when(le_key(["_h", key], c1), F.lit("train"))
             .when(le_key(["_h", key], c2), F.lit("test")).otherwise(F.lit("valid")))
    return d.withColumn("split", split)


def contiguous_folds(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Fold 0..k-1 of each row in (hash, key) order; the first n mod k folds
    hold one extra row. ``df`` must carry ``_h`` and ``_hb``."""
    n = df.count()
    base, extra = divmod(n, k)
    ends, acc = [], 0
    for f in range(k - 1):
        acc += base + (1 if f < extra else 0)
        ends.append(acc)
    cuts = keys_at_positions(df, "_hb", ["_h", key], [e for e in ends if e > 0])
    fold = F.lit(k - 1)
    for f in range(k - 2, -1, -1):
        c = cuts.get(ends[f])
        if c is not None:
            fold = F.when(le_key(["_h", key], c), F.lit(f)).otherwise(fold)
    return df.withColumn("fold", fold.cast("int"))


# --- scaling -------------------------------------------------------------

def fit_scaler(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, mean, std): population std, 0 replaced by 1."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("mean"),
                     F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("std"))
            for i, c in enumerate(cols)]
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in scaler.items()})


def scaler_dict(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["column"]: (r["mean"], r["std"]) for r in scaler.collect()}


# --- polynomial expansion ------------------------------------------------

def polynomial_long(df: DataFrame, key: str, features: list[str], degree: int = 2) -> DataFrame:
    """(key, term, value) for every monomial of degree 1..degree.

    Rows meet a small table of terms, which names the factors of each.
    """
    places = [f"_f{i}" for i in range(degree)]
    rows = [(term_name(features, idx), *idx, *[None] * (degree - len(idx))) for idx in poly_terms(len(features), degree)]
    terms = df.sparkSession.createDataFrame(rows, ", ".join(["term string", *(f"{p} int" for p in places)]))
    value = F.get("_x", F.col(places[0]))
    for p in places[1:]:
        value = value * F.when(F.col(p).isNull(), 1.0).otherwise(F.get("_x", F.col(p)))
    x = F.array(*[F.col(c).cast("double") for c in features]).alias("_x")
    return df.select(key, x).crossJoin(F.broadcast(terms)).select(key, "term", value.alias("value"))
