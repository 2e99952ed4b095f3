"""Gold-store jobs: ledger, balances, valuation, snapshot delta and restore,
sale posting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.operators import costing, inventory
from sparkfolio.plans.publish import write_table
from sparkfolio.session import materialize, scratch_path
from sparkfolio.sources.tables import Tables

DEFAULT_AS_OF = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
OLD_SNAPSHOT = dt.date(2025, 11, 29)
NEW_SNAPSHOT = dt.date(2025, 11, 30)


def stock_ledger(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger table (deduplicated moves with running balances)."""
    return write_table(inventory.ledger(Tables(spark, base).stock_moves), "stock-ledger", out_dir)


def stock_balance_asof(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return inventory.balance_as_of(Tables(spark, base).stock_moves, as_of)


def stock_valuation(spark: SparkSession, base: str, snap_date: dt.date | None = None) -> DataFrame:
    return inventory.valuation(Tables(spark, base).item_snapshots, snap_date)


def _snap(spark: SparkSession, base: str, d: dt.date) -> DataFrame:
    return Tables(spark, base).item_snapshots.filter(F.col("snap_date") == F.lit(d))


def delta_between(spark: SparkSession, base: str, old: dt.date = OLD_SNAPSHOT, new: dt.date = NEW_SNAPSHOT) -> DataFrame:
    return inventory.snapshot_delta(_snap(spark, base, old), _snap(spark, base, new))


def snapshot_delta(spark: SparkSession, base: str, old: dt.date = OLD_SNAPSHOT, new: dt.date = NEW_SNAPSHOT,
                   out_dir: str | None = None) -> DataFrame:
    """Write the delta between two snapshots as an incremental backup."""
    return write_table(delta_between(spark, base, old, new), "snapshot-delta", out_dir)


def snapshot_restore(spark: SparkSession, base: str, old: dt.date = OLD_SNAPSHOT, new: dt.date = NEW_SNAPSHOT) -> DataFrame:
    """Restore the newer snapshot from the older full snapshot plus the
    incremental backup written by ``snapshot_delta``."""
    delta = snapshot_delta(spark, base, old, new)
    return inventory.apply_delta(_snap(spark, base, old), delta, new)


def _bills(t: Tables) -> DataFrame:
    return inventory.invoices(t.stock_moves, t.item_snapshots, t.gold_customers, t.gold_sales)


def gold_sale_posting(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Post all sales: write ``invoices``, ``stock`` on hand per sku and each
    customer's closing ``balances`` under ``out_dir``, and return the
    invoices. Posting again writes the same tables."""
    t = Tables(spark, base)
    out_dir = out_dir or scratch_path(spark, "sale-posting")
    bills = materialize(_bills(t), "bills")
    stock = inventory.dedup_moves(t.stock_moves).groupBy("sku").agg(F.sum("qty").alias("qty_on_hand"))
    write_table(stock, "stock", f"{out_dir}/stock")
    closing = inventory.account_entries(bills, t.gold_customers, t.gold_payments)
    write_table(closing.groupBy("customer_id").agg(F.sum("amount").alias("balance_vnd")), "balances", f"{out_dir}/balances")
    return write_table(inventory.post_sales(bills, t.gold_customers, t.gold_payments), "invoices", f"{out_dir}/invoices")


def receivables_ageing(spark: SparkSession, base: str, as_of: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """What each gold-store customer owes, by age of the debt."""
    t = Tables(spark, base)
    return inventory.receivables(_bills(t), t.gold_customers, t.gold_payments, as_of)


def gold_sale_profit(spark: SparkSession, base: str) -> DataFrame:
    """Gross profit of each gold sale, costing the oldest stock first."""
    t = Tables(spark, base)
    return costing.sale_profit(t.stock_moves, t.item_snapshots)


def stock_negative_balances(spark: SparkSession, base: str) -> DataFrame:
    """Items whose stock goes below zero, with the move that does it first."""
    return inventory.negative_balances(inventory.ledger(Tables(spark, base).stock_moves))


# --- reference SQL (DuckDB, tables registered as views under their names) ---

STOCK_BALANCE_ASOF_SQL = """
SELECT sku, sum(qty)::BIGINT AS qty_on_hand, sum(qty * weight_mg)::BIGINT AS weight_on_hand_mg,
  max(moved_at) AS last_move_at, count(*)::BIGINT AS moves
FROM (SELECT DISTINCT ON (move_id) * FROM stock_moves)
WHERE moved_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00'
GROUP BY sku
"""

STOCK_VALUATION_SQL = """
SELECT karat, status, count(DISTINCT sku)::BIGINT AS items, sum(weight_mg)::BIGINT AS weight_mg,
  sum(price_vnd)::BIGINT AS value_vnd
FROM item_snapshots WHERE snap_date = (SELECT max(snap_date) FROM item_snapshots)
GROUP BY karat, status
"""

SNAPSHOT_DELTA_SQL = """
WITH o AS (SELECT * FROM item_snapshots WHERE snap_date = DATE '2025-11-29'),
n AS (SELECT * FROM item_snapshots WHERE snap_date = DATE '2025-11-30')
SELECT coalesce(n.sku, o.sku) AS sku,
  CASE WHEN o.sku IS NULL THEN 'insert' WHEN n.sku IS NULL THEN 'delete' ELSE 'update' END AS change,
  n.item_name, n.karat, n.weight_mg, n.price_vnd, n.status, n.shelf,
  o.item_name AS old_item_name, o.karat AS old_karat, o.weight_mg AS old_weight_mg, o.price_vnd AS old_price_vnd,
  o.status AS old_status, o.shelf AS old_shelf
FROM n FULL OUTER JOIN o ON n.sku = o.sku
WHERE o.sku IS NULL OR n.sku IS NULL
   OR n.item_name IS DISTINCT FROM o.item_name OR n.karat IS DISTINCT FROM o.karat
   OR n.weight_mg IS DISTINCT FROM o.weight_mg OR n.price_vnd IS DISTINCT FROM o.price_vnd
   OR n.status IS DISTINCT FROM o.status OR n.shelf IS DISTINCT FROM o.shelf
"""
