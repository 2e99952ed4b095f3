import datetime as dt
import random

from pyspark.sql import functions as F

from sparkfolio.operators import inventory
from sparkfolio.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _moves():
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        sku = "HOT" if i % 3 else f"S{i % 7}"
        moved = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        rows.append((i, sku, 1, rnd.choice(["IN_PURCHASE", " out_sale", "ADJUST"]), rnd.choice([-2, -1, 1, 3]),
                     rnd.randint(500, 900), None, moved, moved + dt.timedelta(days=rnd.choice([0, 0, 5])), None, "nv"))
    return rows + rows[:10]


def test_ledger_matches_brute_force(spark):
    rows = _moves()
    got = {r["move_id"]: r for r in inventory.ledger(spark.createDataFrame(rows, SCHEMAS["stock_moves"])).collect()}
    uniq = {r[0]: r for r in rows}
    assert len(got) == len(uniq)
    for sku in {r[1] for r in uniq.values()}:
        bal = wb = 0
        for r in sorted((r for r in uniq.values() if r[1] == sku), key=lambda r: (r[7], r[0])):
            bal += r[4]
            wb += r[4] * r[5]
            assert got[r[0]]["balance"] == bal and got[r[0]]["weight_balance_mg"] == wb
    assert got[1]["kind"] == got[1]["kind"].strip().upper()


def test_balance_asof_equals_ledger(spark):
    df = spark.createDataFrame(_moves(), SCHEMAS["stock_moves"])
    as_of = T0 + dt.timedelta(days=10)
    bal = {r["sku"]: r["qty_on_hand"] for r in inventory.balance_as_of(df, as_of).collect()}
    led = inventory.ledger(df).filter(F.col("moved_at") <= F.lit(as_of))
    last = {}
    for r in sorted(led.collect(), key=lambda r: (r["moved_at"], r["move_id"])):
        last[r["sku"]] = r["balance"]
    assert bal == last


def test_delta_restore_and_reverse(spark):
    old = spark.createDataFrame([
        (dt.date(2025, 11, 29), "a", "n1", 18, 10, 100, "in_stock", "K1"),
        (dt.date(2025, 11, 29), "b", "n2", 24, 20, 200, "in_stock", None),
        (dt.date(2025, 11, 29), "c", "n3", 10, 30, 300, "reserved", "K2"),
    ], SCHEMAS["item_snapshots"])
    new = spark.createDataFrame([
        (dt.date(2025, 11, 30), "a", "n1", 18, 10, 100, "in_stock", "K1"),
        (dt.date(2025, 11, 30), "b", "n2", 24, 20, 250, "in_stock", None),
        (dt.date(2025, 11, 30), "d", "n4", 14, 40, 400, "in_stock", None),
    ], SCHEMAS["item_snapshots"])
    delta = inventory.snapshot_delta(old, new)
    assert {r["sku"]: r["change"] for r in delta.collect()} == {"b": "update", "c": "delete", "d": "insert"}
    restored = inventory.apply_delta(old, delta, dt.date(2025, 11, 30))
    assert restored.exceptAll(new).count() == 0 and new.exceptAll(restored).count() == 0
    back = inventory.apply_delta(restored, inventory.reverse_delta(delta), dt.date(2025, 11, 29))
    assert back.exceptAll(old).count() == 0 and old.exceptAll(back).count() == 0
