"""Gold-store inventory: a running stock ledger, balances as of an instant,
snapshot valuation, snapshot deltas (incremental backup) and restore, and
sale posting into invoices.

The ledger's running sums are computed in two levels so a hot sku (one
item may carry a large share of all moves) never becomes one task: moves
are ranked within (sku, day) partitions, and each day's opening balance
comes from a prefix sum over the much smaller per-(sku, day) totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.functions import canon

SNAPSHOT_ATTRS = ["item_name", "karat", "weight_mg", "price_vnd", "status", "shelf"]


def dedup_moves(moves: DataFrame) -> DataFrame:
    return moves.dropDuplicates(["move_id"]).withColumn("kind", F.upper(F.trim("kind")))


def ledger(moves: DataFrame) -> DataFrame:
    """(sku, move_id, moved_at, kind, qty, balance, weight_balance_mg)."""
    m = dedup_moves(moves).withColumn("_day", canon.utc_date(F.col("moved_at"))).withColumn(
        "_w", F.col("qty").cast("bigint") * F.col("weight_mg"))
    in_day = Window.partitionBy("sku", "_day").orderBy("moved_at", "move_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    m = m.withColumns({"_q_in": F.sum(F.col("qty").cast("bigint")).over(in_day), "_w_in": F.sum("_w").over(in_day)})
    days = m.groupBy("sku", "_day").agg(F.sum(F.col("qty").cast("bigint")).alias("_dq"), F.sum("_w").alias("_dw"))
    before = Window.partitionBy("sku").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("sku", "_day", F.coalesce(F.sum("_dq").over(before), F.lit(0)).alias("_oq"),
                       F.coalesce(F.sum("_dw").over(before), F.lit(0)).alias("_ow"))
    return m.join(days, ["sku", "_day"]).select(
        "sku", "move_id", "moved_at", "kind", F.col("qty").cast("int"),
        (F.col("_oq") + F.col("_q_in")).cast("bigint").alias("balance"),
        (F.col("_ow") + F.col("_w_in")).cast("bigint").alias("weight_balance_mg"))


def balance_as_of(moves: DataFrame, as_of) -> DataFrame:
    # Copies are equal in every column, so filtering before deduplication is
    # equivalent and lets the predicate reach the Parquet scan.
    m = dedup_moves(moves.filter(F.col("moved_at") <= F.lit(as_of).cast("timestamp")))
    return m.groupBy("sku").agg(
        F.sum(F.col("qty").cast("bigint")).cast("bigint").alias("qty_on_hand"),
        F.sum(F.col("qty").cast("bigint") * F.col("weight_mg")).cast("bigint").alias("weight_on_hand_mg"),
        F.max("moved_at").alias("last_move_at"),
        F.count(F.lit(1)).cast("bigint").alias("moves"))


def latest_snap_date(snaps: DataFrame):
    return snaps.agg(F.max("snap_date")).first()[0]


def valuation(snaps: DataFrame, snap_date=None) -> DataFrame:
    d = snap_date or latest_snap_date(snaps)
    s = snaps.filter(F.col("snap_date") == F.lit(d).cast("date"))
    return s.groupBy("karat", "status").agg(
        F.count_distinct("sku").cast("bigint").alias("items"),
        F.sum("weight_mg").cast("bigint").alias("weight_mg"),
        F.sum("price_vnd").cast("bigint").alias("value_vnd"))


def snapshot_delta(old: DataFrame, new: DataFrame, key: str = "sku") -> DataFrame:
    """Inserted, deleted and updated keys with new values and old_* values."""
    o = old.select(key, *[F.col(a).alias(f"old_{a}") for a in SNAPSHOT_ATTRS], F.lit(True).alias("_in_old"))
    n = new.select(key, *SNAPSHOT_ATTRS, F.lit(True).alias("_in_new"))
    j = n.join(o, key, "full_outer")
    same = None
    for a in SNAPSHOT_ATTRS:
        eq = F.col(a).eqNullSafe(F.col(f"old_{a}"))
        same = eq if same is None else (same & eq)
    change = (F.when(F.col("_in_old").isNull(), F.lit("insert"))
              .when(F.col("_in_new").isNull(), F.lit("delete"))
              .when(~same, F.lit("update")))
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        key, "change", *SNAPSHOT_ATTRS, *[f"old_{a}" for a in SNAPSHOT_ATTRS])


def reverse_delta(delta: DataFrame, key: str = "sku") -> DataFrame:
    """The delta that undoes ``delta``: insert <-> delete, new <-> old."""
    change = F.when(F.col("change") == "insert", "delete").when(F.col("change") == "delete", "insert").otherwise("update")
    return delta.select(key, change.alias("change"), *[F.col(f"old_{a}").alias(a) for a in SNAPSHOT_ATTRS],
                        *[F.col(a).alias(f"old_{a}") for a in SNAPSHOT_ATTRS])


def apply_delta(old: DataFrame, delta: DataFrame, snap_date, key: str = "sku") -> DataFrame:
    """old minus deleted and updated keys, plus new values of updates and inserts."""
    touched = delta.select(key)
    kept = old.join(touched, key, "left_anti").select(key, *SNAPSHOT_ATTRS)
    added = delta.filter(F.col("change").isin("insert", "update")).select(key, *SNAPSHOT_ATTRS)
    return kept.unionByName(added).select(F.lit(snap_date).cast("date").alias("snap_date"), key, *SNAPSHOT_ATTRS)


def negative_balances(ledger_rows: DataFrame) -> DataFrame:
    """The first move of each sku that takes its balance below zero."""
    first = F.min_by(F.struct("move_id", "moved_at", "kind", "qty", "balance"), F.struct("moved_at", "move_id"))
    return ledger_rows.filter("balance < 0").groupBy("sku").agg(first.alias("f")).select("sku", "f.*")


def invoices(moves: DataFrame, snaps: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """One invoice per sale reference: sale_ref, customer_id, sold_at,
    quantity, weight_mg, amount_vnd, unpriced_moves.

    A missing price is the item's price in its latest snapshot. Buyers
    without an account are null.
    """
    sold = dedup_moves(moves).filter((F.col("kind") == "OUT_SALE") & F.col("ref_no").isNotNull())
    latest = snaps.groupBy("sku").agg(F.max_by("price_vnd", "snap_date").alias("_latest"))
    price, out = F.coalesce("unit_price_vnd", "_latest"), -F.col("qty").cast("bigint")
    made = sold.join(latest, "sku", "left").groupBy(F.col("ref_no").alias("sale_ref")).agg(
        F.min("moved_at").alias("sold_at"), F.sum(out).alias("quantity"), F.sum(out * F.col("weight_mg")).alias("weight_mg"),
        F.coalesce(F.sum(out * price), F.lit(0)).cast("bigint").alias("amount_vnd"), F.count_if(price.isNull()).alias("unpriced_moves"))
    buyers = (sales.filter("customer_id is not null").groupBy("sale_ref").agg(F.min("customer_id").alias("customer_id"))
              .join(customers.select("customer_id"), "customer_id", "left_semi"))
    return made.join(buyers, "sale_ref", "left").select(
        "sale_ref", "customer_id", "sold_at", "quantity", "weight_mg", "amount_vnd", "unpriced_moves")


def account_entries(bills: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """What changes a customer's debt: opening balances (``at`` null),
    invoices and payments (negative)."""
    paid = payments.dropDuplicates(["payment_id"]).join(customers.select("customer_id"), "customer_id", "left_semi")
    opening = customers.select("customer_id", F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("string").alias("sale_ref"),
                               F.coalesce("opening_balance_vnd", F.lit(0)).cast("bigint").alias("amount"))
    return (opening.union(bills.filter("customer_id is not null").select("customer_id", "sold_at", "sale_ref", "amount_vnd"))
            .union(paid.select("customer_id", "paid_at", F.lit(None).cast("string"), -F.col("amount_vnd"))))


def post_sales(bills: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices with ``balance_vnd``, the customer's debt right after each;
    payments of the same instant count before it."""
    order = Window.partitionBy("customer_id").orderBy(F.col("at").asc_nulls_first(), F.col("sale_ref").asc_nulls_first())
    owed = F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, 0))
    balances = account_entries(bills, customers, payments).withColumn("balance_vnd", owed).filter("sale_ref is not null")
    return bills.join(balances.select("sale_ref", "balance_vnd"), "sale_ref", "left")


def receivables(bills: DataFrame, customers: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Unsettled debt of each customer by age at ``as_of``.

    All credits settle debts from the oldest on, so what is left of a debt is
    the part of the running sum of debts that exceeds the customer's credits.
    """
    moment = F.lit(as_of).cast("timestamp")
    entries = account_entries(bills, customers, payments).filter(F.col("at").isNull() | (F.col("at") <= moment))
    credit = entries.filter("amount < 0").groupBy("customer_id").agg((-F.sum("amount")).alias("credit"))
    oldest = Window.partitionBy("customer_id").orderBy(F.col("at").asc_nulls_first(), F.col("sale_ref").asc_nulls_first(), "amount")
    debts = (entries.filter("amount > 0").withColumn("_sum", F.sum("amount").over(oldest.rowsBetween(Window.unboundedPreceding, 0)))
             .join(credit, "customer_id", "left")
             .withColumn("left", F.greatest(F.lit(0), F.least("amount", F.col("_sum") - F.coalesce("credit", F.lit(0))))))
    age = F.unix_micros(moment) - F.unix_micros("at")
    days = lambda n: n * 86_400_000_000
    part = lambda test: F.coalesce(F.sum(F.when(test, F.col("left"))), F.lit(0)).cast("bigint")
    owed = debts.groupBy("customer_id").agg(
        part(age <= days(30)).alias("owed_30_vnd"), part((age > days(30)) & (age <= days(60))).alias("owed_60_vnd"),
        part((age > days(60)) & (age <= days(90))).alias("owed_90_vnd"),
        part(F.col("at").isNull() | (age > days(90))).alias("owed_older_vnd"), F.sum("amount").alias("debt"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    columns = ["owed_30_vnd", "owed_60_vnd", "owed_90_vnd", "owed_older_vnd"]
    balance = zero("debt") - zero("credit")
    return (customers.select("customer_id").join(owed, "customer_id", "left").join(credit, "customer_id", "left")
            .select("customer_id", *(zero(c).alias(c) for c in columns),
                    F.greatest(F.lit(0), -balance).cast("bigint").alias("credit_vnd"), balance.alias("balance_vnd")))
