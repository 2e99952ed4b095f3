"""Profiling: table info, summary statistics, histograms, densities,
category frequencies and correlations.

Each operator scans its input once with a single aggregate over all the
columns it profiles (partial aggregation runs map-side), then reshapes the
one-row result into a long table. Only per-column statistics, never rows,
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfolio.operators.regression import summed_arrays


def _stack(row_cols: list[Column]) -> Column:
    """Explode an array of structs into rows (an unpivot of one agg row)."""
    return F.explode(F.array(*row_cols))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-null, nulls, null share, distinct values, plus
    row and duplicate-row counts repeated on every output row."""
    cols = df.columns
    # Rows equal in every column (null equals null) group together; every
    # statistic is then taken over the distinct rows weighted by their count.
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    aggs = [
        F.coalesce(F.sum("_c"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ]
    for i, c in enumerate(cols):
        aggs.append(F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("_c"))), F.lit(0)).alias(f"_nn{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_nd{i}"))
    stats = grouped.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            F.col(f"_nd{i}").alias("distinct_values"),
        )
        for i, c in enumerate(cols)
    ]
    out = stats.select(F.col("_rows").alias("rows"), "duplicate_rows", _stack(rows).alias("s"))
    null_pct = F.when(
        F.col("rows") > 0, F.round(F.col("s.nulls") * F.lit(100.0) / F.col("rows"), 2)
    ).cast("double")
    return out.select(
        F.col("s.column").alias("column"),
        F.col("s.data_type").alias("data_type"),
        F.col("s.non_null").cast("bigint").alias("non_null"),
        F.col("s.nulls").cast("bigint").alias("nulls"),
        null_pct.alias("null_pct"),
        F.col("s.distinct_values").cast("bigint").alias("distinct_values"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("duplicate_rows"),
    )


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles, max."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("std"), F.col(f"lo{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"),
            F.col(f"q{i}")[2].alias("q75"), F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(_stack(rows).alias("s")).select(
        F.col("s.column").alias("column"), F.col("s.count").cast("bigint").alias("count"),
        *[F.col(f"s.{k}").cast("double").alias(k) for k in ["mean", "std", "min", "q25", "q50", "q75", "max"]],
    )


def long_values(df: DataFrame, cols: list[str], value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` to (column, value) rows, nulls dropped."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols
    ]))
    return df.select(pairs.alias("p")).select("p.column", "p.value").filter(F.col("value").isNotNull())


def equal_width_histogram(long: DataFrame, bins: int | None = None, max_small: int = 15,
                          default_bins: int = 20) -> DataFrame:
    """Equal-width bins per ``column`` over (column, value) rows.

    With ``bins`` None, k = distinct count when under ``max_small``, else
    ``default_bins``. The maximum falls in bin k; a constant column has one
    bin of zero width. Empty bins are included.
    """
    stats = long.groupBy("column").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"),
        *([F.count_distinct("value").alias("nd")] if bins is None else []),
    )
    if bins is None:
        k = F.when(F.col("nd") < max_small, F.col("nd")).otherwise(F.lit(default_bins))
    else:
        k = F.lit(bins)
    stats = stats.withColumn("k", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(k).cast("int"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("k"))
    # One stats row per profiled column: a small broadcast side.
    binned = long.join(F.broadcast(stats), "column").withColumn(
        "bin",
        F.when(F.col("w") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1, F.col("k"))
        ),
    )
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = stats.select(
        "column", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin")
    )
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).cast("double").alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).cast("double").alias("bin_hi"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def histogram(df: DataFrame, cols: list[str]) -> DataFrame:
    return equal_width_histogram(long_values(df, cols))


def kde(df: DataFrame, cols: list[str], grid_points: int = 200) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth on an even grid per column.

    Values are first reduced to (value, count) pairs; each pair then adds
    its weighted kernel to every grid point, and the sums are grouped by
    (column, idx). The grid is generated per row, so no join is needed.
    """
    long = long_values(df, cols)
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("g0", F.col("lo") - 3 * F.col("h")).withColumn(
        "step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(grid_points - 1)
    )
    vc = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    idx = F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("idx")
    pts = vc.join(F.broadcast(stats), "column").select("column", "value", "c", "n", "h", "g0", "step", idx)
    x = F.col("g0") + F.col("idx") * F.col("step")
    z = (x - F.col("value")) / F.col("h")
    contrib = F.col("c") * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))
    return pts.groupBy("column", "idx").agg(
        F.first(x).alias("x"),
        (F.sum(contrib) / (F.first("n") * F.first("h"))).alias("density"),
    ).select("column", F.col("idx").cast("int"), F.col("x").cast("double"), F.col("density").cast("double"))


def category_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per stored level (null is a level) of each string column."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cols
    ]))
    return (
        df.select(pairs.alias("p")).select("p.column", "p.level")
        .groupBy("column", "level").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def pairwise_correlations(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Pearson r of every two columns on the rows where both have a value;
    NaN with fewer than two such rows or a column that is constant there.

    NaN values count as missing. One Gram matrix of the values, their squares
    and the masks of present values, with nulls as zeros, holds every pair's
    count, sums and products. Each column's minimum is taken off first: large
    offsets then cost no digits, and whole numbers stay exact.
    """
    k, double = len(cols), [F.col(c).cast("double") for c in cols]
    lows = np.array([low or 0.0 for low in df.agg(*[F.min(F.nanvl(c, F.lit(None))).alias(f"x{i}") for i, c in enumerate(double)]).first()])

    def partial(batches: Iterator[pd.DataFrame]) -> dict[int, np.ndarray]:
        total = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan) - lows
            there = ~np.isnan(x)
            x = np.where(there, x, 0.0)
            z = np.concatenate([x, x * x, there], axis=1)
            total = z.T @ z if total is None else total + z.T @ z
        return {} if total is None else {0: total.ravel()}

    summed = summed_arrays(df.select(*[c.alias(f"x{i}") for i, c in enumerate(double)]), partial)
    gram = summed.get(0, np.zeros(9 * k * k)).reshape(3 * k, 3 * k)
    # Of the line's column, on the rows where the other column has a value, too.
    products, sums, squares, n = gram[:k, :k], gram[:k, 2 * k :], gram[k : 2 * k, 2 * k :], gram[2 * k :, 2 * k :]
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = squares - sums**2 / n
        r = np.clip((products - sums * sums.T / n) / np.sqrt(spread * spread.T), -1, 1)
    constant = ~(spread > 1e-13 * squares)
    r[(n < 2) | constant | constant.T] = np.nan
    np.fill_diagonal(r, np.where(np.isnan(np.diag(r)), np.nan, 1.0))
    return r


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair; see ``pairwise_correlations``."""
    r = pairwise_correlations(df, cols)
    rows = [(a, b, None if np.isnan(r[i, j]) else float(r[i, j])) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def corr_lower_triangle(corr: DataFrame, cols: list[str]) -> DataFrame:
    """Each unordered pair once (later column first), labels upper-cased."""
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return corr.filter(order[F.col("col_a")] > order[F.col("col_b")]).select(
        F.upper("col_a").alias("col_a"), F.upper("col_b").alias("col_b"), "r"
    )


def target_correlation(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """r of each column with ``target`` (target included), ranked descending;
    ties share a rank and null r ranks last."""
    every = [*cols, *([] if target in cols else [target])]
    r = pairwise_correlations(df, every)[every.index(target)]
    known = sorted((x for x in r[: len(cols)] if not np.isnan(x)), reverse=True)
    rows = [(c, None, len(known) + 1) if np.isnan(x) else (c, float(x), known.index(x) + 1) for c, x in zip(cols, r)]
    return df.sparkSession.createDataFrame(rows, "column string, r double, rank int")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Every column of a numeric type, in table order."""
    return df.select(*numeric_columns(df))


def approx_distinct_profile(tables: dict[str, DataFrame], rsd: float = 0.01, exact_below: int = 2000) -> DataFrame:
    """(table, column, distinct_approx, nulls, rows) for every column.

    One pass per table computes HyperLogLog++ estimates and exact null and
    row counts; columns estimated under ``exact_below`` are then counted
    exactly in one more pass, which is cheap because they are small.
    """
    out = None
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [F.approx_count_distinct(F.col(c), rsd).alias(f"a{i}"), F.count_if(F.col(c).isNull()).alias(f"z{i}")]
        r = df.agg(*aggs).first()
        small = [c for i, c in enumerate(cols) if r[f"a{i}"] < exact_below]
        exact = {}
        if small:
            e = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in small]).first()
            exact = {c: e[c] for c in small}
        rows = [(name, c, int(exact.get(c, r[f"a{i}"])), int(r[f"z{i}"]), int(r["_rows"])) for i, c in enumerate(cols)]
        part = df.sparkSession.createDataFrame(
            rows, "table string, column string, distinct_approx bigint, nulls bigint, rows bigint")
        out = part if out is None else out.unionByName(part)
    return out


def arrival_lateness(sources: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Per source and UTC day of event time: rows and counts of arrivals
    over 1 hour, 1 day and 7 days late, and the largest delay in seconds.

    ``sources`` maps a name to (deduplicated rows, event-time column,
    arrival-time column). Negative delays count as 0.
    """
    from sparkfolio.functions.canon import utc_date
    out = None
    for name, (df, event_col, arrival_col) in sources.items():
        delay_us = F.greatest(F.unix_micros(F.col(arrival_col)) - F.unix_micros(F.col(event_col)), F.lit(0))
        d = df.select(utc_date(F.col(event_col)).alias("day"), delay_us.alias("_d"))
        g = d.groupBy("day").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.col("_d") > 3_600_000_000).cast("bigint").alias("late_1h"),
            F.count_if(F.col("_d") > 86_400_000_000).cast("bigint").alias("late_1d"),
            F.count_if(F.col("_d") > 7 * 86_400_000_000).cast("bigint").alias("late_7d"),
            F.floor(F.max("_d") / 1_000_000).cast("bigint").alias("max_delay_s"))
        g = g.select(F.lit(name).alias("source"), "day", "rows", "late_1h", "late_1d", "late_7d", "max_delay_s")
        out = g if out is None else out.unionByName(g)
    return out
