import datetime as dt

from sparkfolio.operators import inventory
from sparkfolio.sources.tables import SCHEMAS

MOVES = SCHEMAS["stock_moves"]
UTC = dt.timezone.utc


def at(day, month=11):
    return dt.datetime(2025, month, day, 12, tzinfo=UTC)


def move(i, sku, kind, qty, price, when, ref):
    return (i, sku, 1, kind, qty, 1000, price, when, when, ref, "x")


def tables(spark):
    moves = spark.createDataFrame([
        move(1, "a", "OUT_SALE", -1, 100, at(1, 8), "S1"), move(2, "b", "out_sale ", -2, None, at(1, 8), "S1"),
        move(2, "b", "out_sale ", -2, None, at(1, 8), "S1"),  # a repeat
        move(3, "c", "OUT_SALE", -1, None, at(10, 10), "S2"), move(4, "a", "OUT_SALE", -1, 500, at(20), "S3"),
        move(5, "a", "IN_PURCHASE", 4, 90, at(21), "P1"), move(6, "a", "OUT_SALE", -1, 50, at(25), "S4")], MOVES)
    snaps = spark.createDataFrame([(dt.date(2025, 11, d), "b", "n", 18, 1, p, "sold", None) for d, p in ((29, 30), (30, 40))], SCHEMAS["item_snapshots"])
    customers = spark.createDataFrame([(7, 1000), (8, -60), (9, None)], "customer_id long, opening_balance_vnd long")
    sales = spark.createDataFrame([("S1", 7), ("S1", 7), ("S2", 7), ("S3", 7), ("S4", 8), ("S9", 99)], "sale_ref string, customer_id long")
    payments = spark.createDataFrame([(1, 7, 1100, at(20)), (1, 7, 1100, at(20)), (2, 8, -5, at(28)), (3, 99, 9, at(1))],
                                     "payment_id long, customer_id long, amount_vnd long, paid_at timestamp")
    return moves, snaps, customers, sales, payments


def test_posting_and_running_balances(spark):
    moves, snaps, customers, sales, payments = tables(spark)
    bills = inventory.invoices(moves, snaps, customers, sales)
    found = {r.sale_ref: (r.customer_id, r.quantity, r.amount_vnd, r.unpriced_moves, r.balance_vnd)
             for r in inventory.post_sales(bills, customers, payments).collect()}
    # S3 is sold in the instant of the payment, which counts first.
    assert found == {"S1": (7, 3, 180, 0, 1180), "S2": (7, 1, 0, 1, 1180), "S3": (7, 1, 500, 0, 580), "S4": (8, 1, 50, 0, -10)}


def test_debts_are_settled_oldest_first(spark):
    moves, snaps, customers, sales, payments = tables(spark)
    bills = inventory.invoices(moves, snaps, customers, sales)
    found = {r[0]: tuple(r)[1:] for r in inventory.receivables(bills, customers, payments, "2025-12-01T00:00:00Z").collect()}
    # 7: 1000 + 180 + 500 owed, 1100 paid: 80 of August's invoice and all of November's stay open.
    assert found == {7: (500, 0, 0, 80, 0, 580), 8: (0, 0, 0, 0, 5, -5), 9: (0, 0, 0, 0, 0, 0)}


def test_first_move_below_zero(spark):
    rows = spark.createDataFrame([move(i, "a", "ADJUST", q, 1, at(i), None) for i, q in ((1, 1), (2, -2), (3, -1), (4, 5))]
                                 + [move(9, "b", "ADJUST", 0, 1, at(1), None)], MOVES)
    assert [tuple(r) for r in inventory.negative_balances(inventory.ledger(rows)).select("sku", "move_id", "qty", "balance").collect()] == [("a", 2, -2, -1)]
