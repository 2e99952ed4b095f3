"""Cleaning: mode imputation and IQR fences, capping and outlier reports.

Fitting (modes, fences) is a single aggregate that returns a small table;
applying it is a projection, so it also works on a stream. The exact
``percentile`` aggregate keeps a value -> count map per column, which stays
small for the integer-valued columns profiled here; ``approx_fences`` is the
bounded-memory variant for high-cardinality columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mode_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, mode, filled): most frequent non-null value (ties: smallest)
    and the number of nulls it fills."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.mode(F.col(c), True).alias(f"m{i}"), F.count_if(F.col(c).isNull()).alias(f"z{i}")]
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"m{i}").cast("string").alias("mode"),
                     F.col(f"z{i}").cast("bigint").alias("filled")) for i, c in enumerate(cols)]
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def fill_with(df: DataFrame, modes: dict[str, str]) -> DataFrame:
    """Replace nulls with the fitted value per column; other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in modes.items()})


def iqr_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """(column, q1, q3, iqr, lower, upper) with exact interpolated quartiles."""
    aggs = [F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q{i}")
            for i, c in enumerate(cols)]
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("q3"))
            for i, c in enumerate(cols)]
    return _fences_from_quartiles(df.agg(*aggs).select(F.explode(F.array(*rows)).alias("s")).select("s.*"), k)


def _fences_from_quartiles(q: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column", F.col("q1").cast("double"), F.col("q3").cast("double"), iqr.cast("double").alias("iqr"),
        (F.col("q1") - k * iqr).cast("double").alias("lower"),
        (F.col("q3") + k * iqr).cast("double").alias("upper"),
    )


def approx_fences(df: DataFrame, cols: list[str], accuracy: int = 100_000, k: float = 1.5) -> DataFrame:
    """Fences from ``percentile_approx`` quartiles: bounded memory per column
    (rank error about n / accuracy), for large high-cardinality columns."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.75)), accuracy).alias(f"q{i}"),
                 F.count(x).alias(f"n{i}")]
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("rows"),
                     F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("q3")) for i, c in enumerate(cols)]
    q = df.agg(*aggs).select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    f = _fences_from_quartiles(q, k)
    return q.select("column", F.col("rows").cast("bigint")).join(f, "column").select(
        "column", "rows", "q1", "q3", "lower", "upper")


def fence_dict(fences: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect a fences table (one row per column) for use in projections."""
    return {r["column"]: (r["lower"], r["upper"]) for r in fences.select("column", "lower", "upper").collect()}


def clamp(c: Column, lower: float, upper: float) -> Column:
    """Clamp to [lower, upper]; null stays null (least/greatest would not)."""
    x = c.cast("double")
    return F.when(x < F.lit(lower), F.lit(lower)).when(x > F.lit(upper), F.lit(upper)).otherwise(x)


def cap(df: DataFrame, fences: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: clamp(F.col(c), lo, hi) for c, (lo, hi) in fences.items()})


def outlier_values(df: DataFrame, fences: dict[str, tuple[float, float]], value_type: str = "bigint") -> DataFrame:
    """(column, value, rows, column_outliers) for values strictly outside."""
    parts = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"),
                 F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for c, (lo, hi) in fences.items()
    ]))
    long = df.select(parts.alias("p")).select("p.*").filter((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi")))
    counts = long.groupBy("column", "x").agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window
    per_col = Window.partitionBy("column")
    return counts.select(
        "column", F.col("x").cast(value_type).alias("value"), F.col("rows").cast("bigint"),
        F.sum("rows").over(per_col).cast("bigint").alias("column_outliers"),
    )


def outlier_report(df: DataFrame, fences: dict[str, tuple[float, float]]) -> DataFrame:
    """Outliers before and after capping, against the same fences."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    rows = []
    for i, (c, (lo, hi)) in enumerate(fences.items()):
        x = F.col(c).cast("double")
        capped = clamp(F.col(c), lo, hi)
        aggs += [F.count_if((x < lo) | (x > hi)).alias(f"b{i}"),
                 F.count_if((capped < lo) | (capped > hi)).alias(f"a{i}")]
        rows.append(F.struct(F.lit(c).alias("column"), F.col(f"b{i}").alias("before"), F.col(f"a{i}").alias("after")))
    pct = lambda n: F.when(F.col("rows") > 0, F.round(F.col(n) * 100.0 / F.col("rows"), 2)).cast("double")
    return df.agg(*aggs).select("rows", F.explode(F.array(*rows)).alias("s")).select(
        F.col("s.column").alias("column"), F.col("rows").cast("bigint").alias("rows"),
        F.col("s.before").cast("bigint").alias("before"), F.col("s.after").cast("bigint").alias("after"),
    ).select("column", "rows", "before", pct("before").alias("before_pct"), "after", pct("after").alias("after_pct"))


def boxplot_stats(df: DataFrame, cols: list[str], stage: str) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and outlier
    counts, with fences from this input's own quartiles. Two passes: one
    for quartiles, one for whiskers and counts against broadcast fences."""
    q = iqr_fences(df, cols)
    fences = fence_dict(q)
    med = df.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in cols]).first()
    aggs, rows = [], []
    for i, c in enumerate(cols):
        lo, hi = fences[c]
        x = F.col(c).cast("double")
        aggs += [F.min(F.when(x >= lo, x)).alias(f"lw{i}"), F.max(F.when(x <= hi, x)).alias(f"uw{i}"),
                 F.count_if((x < lo) | (x > hi)).alias(f"o{i}")]
        rows.append(F.struct(F.lit(c).alias("column"), F.lit(med[c]).cast("double").alias("median"),
                             F.col(f"lw{i}").alias("lower_whisker"), F.col(f"uw{i}").alias("upper_whisker"),
                             F.col(f"o{i}").cast("bigint").alias("outliers")))
    w = df.agg(*aggs).select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    return q.join(w, "column").select(
        "column", F.lit(stage).alias("stage"), "q1", "median", "q3",
        F.col("lower_whisker").cast("double"), F.col("upper_whisker").cast("double"), "outliers",
    )
