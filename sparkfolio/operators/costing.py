"""First-in, first-out costing of gold-store sales.

The pieces of an item that come in are numbered from 0 in the order of their
moves, and so are those that go out. Piece k going out is piece k that came in,
so both kinds of moves cut the same line of numbers into stretches, and a stretch
with one incoming and one outgoing move has one cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.functions import canon
from sparkfolio.operators.inventory import dedup_moves

SPAN = 100_000  # pieces of an item that one task looks at


def numbered_pieces(moves: DataFrame) -> DataFrame:
    """``start`` and ``end`` (exclusive) of each move's pieces among those
    that come in (``side`` 'in') or go out ('out') of its item.

    Pieces are added up within days, and days on top of each other, so that
    the moves of a busy item are dealt out.
    """
    sided = (moves.filter("qty <> 0").withColumn("side", F.when(F.col("qty") > 0, "in").otherwise("out"))
             .withColumns({"pieces": F.abs(F.col("qty").cast("bigint")), "_day": canon.utc_date(F.col("moved_at"))}))
    key = ["sku", "side", "_day"]
    days = sided.groupBy(*key).agg(F.sum("pieces").alias("_held"))
    before = F.sum("_held").over(Window.partitionBy("sku", "side").orderBy("_day")) - F.col("_held")
    end = F.col("_before") + F.sum("pieces").over(
        Window.partitionBy(*key).orderBy("moved_at", "move_id").rowsBetween(Window.unboundedPreceding, 0))
    return (sided.join(days.select(*key, before.alias("_before")), key).withColumn("end", end)
            .withColumn("start", F.col("end") - F.col("pieces")).drop("_day", "_before"))


def sale_profit(moves: DataFrame, snaps: DataFrame) -> DataFrame:
    """Gross profit of each sale: move_id, sku, moved_at, quantity,
    revenue_vnd, cost_vnd, uncosted, profit_vnd.

    A piece costs the unit price of the move that brought it in, even if that
    was entered for a later time. ``uncosted`` pieces never came in, or at an
    unknown price; a sale with such pieces has no profit. A missing price is
    the item's price in its latest snapshot.
    """
    latest = snaps.groupBy("sku").agg(F.max_by("price_vnd", "snap_date").alias("_latest"))
    priced = dedup_moves(moves).join(latest, "sku", "left").withColumn("price", F.coalesce("unit_price_vnd", "_latest"))
    ranges = numbered_pieces(priced.select("move_id", "sku", "kind", "qty", "moved_at", "price"))
    # A move that reaches into the next span starts there anew.
    spans = F.sequence(F.floor(F.col("start") / SPAN), F.floor((F.col("end") - 1) / SPAN))
    cut = ranges.withColumn("span", F.explode(spans)).withColumn("at", F.greatest("start", F.col("span") * SPAN))
    move = F.struct("move_id", "kind", "moved_at", "pieces", "price", F.least("end", (F.col("span") + 1) * SPAN).alias("end"))
    starts = cut.groupBy("sku", "span", "at").agg(*(F.max(F.when(F.col("side") == side, move)).alias(f"_{side}") for side in ("in", "out")))
    order = Window.partitionBy("sku", "span").orderBy("at")
    stretches = starts.select("sku", "at", F.lead("at").over(order).alias("next"), F.last("_in", True).over(order).alias("bought"),
                              F.last("_out", True).over(order).alias("sold"))
    until = F.least("next", "sold.end", "bought.end")  # nulls are passed over
    costed = F.when(F.col("bought.price").isNotNull(), F.greatest(F.lit(0), until - F.col("at"))).otherwise(0)
    sales = stretches.filter("sold.kind = 'OUT_SALE' and at < sold.end").groupBy("sold.move_id", "sku").agg(
        F.first("sold").alias("sold"), F.sum(costed).alias("costed"), F.coalesce(F.sum(costed * F.col("bought.price")), F.lit(0)).alias("cost_vnd"))
    revenue, uncosted = F.col("sold.pieces") * F.col("sold.price"), F.col("sold.pieces") - F.col("costed")
    return sales.select("move_id", "sku", "sold.moved_at", F.col("sold.pieces").alias("quantity"), revenue.alias("revenue_vnd"), "cost_vnd",
                        uncosted.alias("uncosted"), F.when(uncosted == 0, revenue - F.col("cost_vnd")).alias("profit_vnd"))
