import datetime as dt
import random

import pytest

import sparkfolio.operators.costing as costing

MOVES = "move_id long, sku string, kind string, qty int, unit_price_vnd long, moved_at timestamp"


def piece_by_piece(moves, latest):
    """Profit of each sale with a list of pieces per item."""
    out = []
    for sku in {m[1] for m in moves}:
        own = sorted((m for m in moves if m[1] == sku), key=lambda m: (m[5], m[0]))
        price = lambda m: m[4] if m[4] is not None else latest.get(sku)
        bought = [price(m) for m in own for _ in range(m[3])]
        for m in own:
            if m[3] < 0:
                taken, bought = bought[: -m[3]], bought[-m[3]:]
                known = [c for c in taken if c is not None]
                revenue = None if price(m) is None else -m[3] * price(m)
                uncosted = -m[3] - len(known)
                if m[2].strip().upper() == "OUT_SALE":
                    out.append((m[0], sku, -m[3], revenue, sum(known), uncosted, None if uncosted or revenue is None else revenue - sum(known)))
    return sorted(out)


@pytest.mark.parametrize("span", [100_000, 7])
def test_equals_piece_by_piece(spark, monkeypatch, span):
    monkeypatch.setattr(costing, "SPAN", span)
    rng = random.Random(6)
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    moves = [(i, rng.choice("aaab") if i < 300 else "c", rng.choice(["OUT_SALE", " out_sale", "TRANSFER"]), rng.choice([-3, -2, -1, 0, 1, 2, 9, -11]),
              rng.choice([None, 10, 12, 15]), start + dt.timedelta(hours=rng.randint(0, 200))) for i in range(320)]
    moves += [(1000, "d", "BUY", 2, 10, start), (1001, "d", "OUT_SALE", -3, 15, start + dt.timedelta(hours=1)), (1002, "d", "BUY", 5, 12, start + dt.timedelta(days=2))]
    snaps = spark.createDataFrame([("a", dt.date(2025, 1, 1), 5), ("a", dt.date(2025, 2, 1), 11)], "sku string, snap_date date, price_vnd long")
    found = costing.sale_profit(spark.createDataFrame(moves + moves[:20], MOVES), snaps)
    expected = piece_by_piece(moves, {"a": 11})
    assert (1001, "d", 3, 45, 32, 0, 13) in expected
    assert sorted(map(tuple, found.drop("moved_at").collect())) == expected


def test_no_moves(spark):
    snaps = spark.createDataFrame([], "sku string, snap_date date, price_vnd long")
    assert costing.sale_profit(spark.createDataFrame([], MOVES), snaps).count() == 0
