"""Connected components of a table of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (columns ``a`` and ``b``, long) with the
    smallest node that it is connected to: columns ``node``, ``component``.

    Each turn hangs a node's larger neighbours on its smallest one, then
    its smaller neighbours likewise, until the links form stars. The number
    of turns grows with the logarithm of the longest chain. Every turn is
    written to the shared folder, so none is computed twice. Links with a
    null end are ignored; no links give an empty table.
    """
    now = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b")).distinct()
        before = sums
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = hung.filter("a <> b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        stars = hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        now = materialize(stars.filter("a <> b").distinct(), "links")
