"""How far new records differ from old ones, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, numeric: list[str], text: list[str], side: str) -> DataFrame:
    """Rows per column and value: column, number or text, and ``side``."""
    numbers = df.select(*(F.col(c).cast("double") for c in numeric)).unpivot([], numeric, "column", "number").withColumn("text", F.lit(None).cast("string"))
    texts = df.select(*(F.lower(F.trim(c)).alias(c) for c in text)).unpivot([], text, "column", "text").select(
        "column", F.lit(None).cast("double").alias("number"), "text")
    return numbers.union(texts).groupBy("column", "number", "text").agg(F.count("*").alias(side))


def column_drift(old: DataFrame, new: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Per column: old_null_pct, new_null_pct, unseen (new rows whose value no
    old row has) and distance, from 0 (equal shares) to 1.

    The distance of a numeric column is the greatest difference between the
    shares of values up to any point; that of a text column is the share of
    rows that would have to change. Text is trimmed and compared in lower
    case. What an empty side leaves undefined is null.
    """
    counts = value_counts(old, numeric, text, "old").withColumn("new", F.lit(0)).unionByName(
        value_counts(new, numeric, text, "new").withColumn("old", F.lit(0))).groupBy("column", "number", "text").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    counts = counts.withColumn("known", known)
    # Rows are counted by now: a partition holds a column's distinct values.
    of_column = Window.partitionBy("column", "known")
    whole = lambda c: c.cast("decimal(19,0)")  # products of counts stay exact
    n_old, n_new = F.sum("old").over(of_column), F.sum("new").over(of_column)
    up_to = of_column.orderBy("number")
    apart = lambda a, b: F.abs(whole(a) * whole(F.col("n_new")) - whole(b) * whole(F.col("n_old")))
    sized = counts.withColumns({"n_old": n_old, "n_new": n_new, "old_up_to": F.sum("old").over(up_to), "new_up_to": F.sum("new").over(up_to)})
    both = F.max(F.when(F.col("known"), F.col("n_old"))).cast("double") * F.max(F.when(F.col("known"), F.col("n_new")))
    steps = F.max(F.when(F.col("number").isNotNull(), apart(F.col("old_up_to"), F.col("new_up_to"))))
    moved = F.sum(F.when(F.col("text").isNotNull(), apart(F.col("old"), F.col("new"))))
    nulls = lambda side: F.when(F.sum(side) > 0, 100 * F.coalesce(F.sum(F.when(~F.col("known"), F.col(side))), F.lit(0)) / F.sum(side))
    found = sized.groupBy("column").agg(
        nulls("old").alias("old_null_pct"), nulls("new").alias("new_null_pct"),
        F.sum(F.when(F.col("known") & (F.col("old") == 0), F.col("new"))).alias("unseen"),
        F.when(both > 0, F.coalesce(steps.cast("double"), moved.cast("double") / 2) / both).alias("distance"))
    names = old.sparkSession.createDataFrame([(c,) for c in [*numeric, *text]], "column string")
    return names.join(found, "column", "left").select(
        "column", "old_null_pct", "new_null_pct", F.coalesce("unseen", F.lit(0)).cast("bigint").alias("unseen"), "distance")
