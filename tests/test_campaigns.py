import datetime as dt

from sparkfolio.operators import campaigns, drift, forecast

START = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)
hour = lambda n: START + dt.timedelta(hours=n)


def test_sales_follow_the_latest_earlier_view(spark):
    views = [(1, 7, 1, 0), (2, 7, 1, 100), (3, 8, 1, 0), (4, 9, 1, 0), (5, 7, 2, 0), (6, 7, 99, 0)]  # id, user, product, hour
    events = spark.createDataFrame([(i, u, "ViewProduct", p, hour(h)) for i, u, p, h in [*views, views[0]]] + [(9, 8, "Login", None, hour(1))],
                                   "event_id long, user_id long, step string, product_id long, event_ts timestamp")
    sales = [(7, 1, 100, 5), (7, 1, 102, 10), (7, 1, 100 + 168, 20), (7, 1, 101 + 168, 40), (8, 1, 0, 80), (9, 1, 167, 160), (None, 1, 3, 1), (7, 2, -1, 1)]
    fact = spark.createDataFrame([(u, p, hour(h), v) for u, p, h, v in sales], "patron_id long, product_id long, ordered_at timestamp, sales_vnd long")
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    found = sorted(map(tuple, campaigns.view_to_purchase(events, fact, products).collect()))
    # Hours since the latest earlier view: 100, 2, 168 and 167.
    assert found == [(1, 3, 2, 200 / 3, 4, 195, 133.5), (2, 1, 0, 0.0, 0, 0, None)]


def test_campaign_offers(spark):
    # Of ten receipts with product 1, four hold 2 and three hold 3; patron 5 bought only 1.
    baskets = {r: [1] + [2] * (r < 4) + [3] * (4 <= r < 7) + [4] * (r < 6) for r in range(10)}
    lines = [(r, 5 if r == 9 else 6 if r == 0 else None, p, 1) for r, held in baskets.items() for p in held] + [(20, 8, 7, 3)]
    fact = spark.createDataFrame(lines, "receipt_id long, patron_id long, product_id long, quantity int")
    scores = spark.createDataFrame([(5, "VIP"), (6, "Dormant"), (7, "Other"), (8, "At risk"), (9, "VIP")], "patron_id long, segment string")
    patrons = spark.createDataFrame([(5, "A", "090", None), (6, "B", None, "b@mail.example"), (7, "C", "091", ""), (8, "D", "092", ""), (9, "E", None, "")],
                                    "patron_id long, full_name string, phone string, email string")
    products = spark.createDataFrame([(1, True), (2, True), (3, True), (4, False), (7, True)], "product_id long, active boolean")
    found = campaigns.campaign_list(scores, fact, patrons, products).select("patron_id", "goal", "favourite_id", "offer_id").collect()
    assert sorted(map(tuple, found)) == [(5, "retain", 1, 2), (6, "reactivate", 1, 3), (8, "special offer", 7, None)]


def test_forecast_rests_on_earlier_days(spark):
    last = dt.date(2025, 6, 29)
    days = [last - dt.timedelta(days=i) for i in range(90)]
    schema = "shop_id long, ordered_at timestamp, sales_vnd long"
    at = lambda d: dt.datetime(d.year, d.month, d.day, 9, tzinfo=dt.timezone.utc)
    rows = [(1, at(d), 100 + 10 * d.weekday()) for d in days] + [(2, at(last), 5)]
    found = {(r.shop_id, r.day): r for r in forecast.forecast_sales(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 2 * 56
    assert all(r.forecast_vnd == 100 + 10 * d.weekday() for (shop, d), r in found.items() if shop == 1)
    assert found[2, last].kind == "backtest" and found[2, last].actual_vnd == 5 and found[2, last].forecast_vnd == 0
    assert found[2, last + dt.timedelta(days=7)].forecast_vnd == 5 and found[2, last + dt.timedelta(days=1)].forecast_vnd == 0
    changed = [(s, t, v * 3 if t.date() > last - dt.timedelta(days=28) else v) for s, t, v in rows]
    again = forecast.forecast_sales(spark.createDataFrame(changed, schema)).filter("kind = 'backtest'").collect()
    assert all(r.forecast_vnd == found[r.shop_id, r.day].forecast_vnd for r in again)


def test_drift(spark):
    schema = "same long, moved long, word string, gone string"
    old = spark.createDataFrame([(1, 1, "Yes ", "a"), (2, 2, "no", "b"), (3, 3, "no", None), (3, 4, None, "b")], schema)
    new = spark.createDataFrame([(3, 5, "YES", None), (1, 6, "", None), (2, 7, "no", None), (3, 1, "no", None)], schema)
    find = lambda a, b: {r[0]: tuple(r)[1:] for r in drift.column_drift(a, b, ["same", "moved"], ["word", "gone"]).collect()}
    assert find(old, new) == {"same": (0.0, 0.0, 0, 0.0), "moved": (0.0, 0.0, 3, 0.75), "word": (25.0, 0.0, 1, 0.25), "gone": (25.0, 100.0, 0, None)}
    assert {c: v[3] for c, v in find(new, old).items()} == {c: v[3] for c, v in find(old, new).items()}
    assert find(old, old.limit(0))["same"] == (0.0, None, 0, None)
    assert find(old.limit(0), old.limit(0))["gone"] == (None, None, 0, None)
