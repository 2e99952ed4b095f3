"""Small inputs whose answers were worked out by hand."""

import datetime as dt
import os

import pytest

from sparkfolio.operators import clean, funnel, profile, retail
from sparkfolio.plans import retail as retail_plans

UTC = dt.timezone.utc
JAN, FEB, APR = (dt.datetime(2025, m, 3, 12, tzinfo=UTC) for m in (1, 2, 4))


def rows(df, *cols):
    return {tuple(r[c] for c in cols or df.columns) for r in df.collect()}


@pytest.fixture(scope="module")
def fact(spark):
    # receipt, ordered_at, shop, channel, payment, gender, product, category, quantity, sales, profit
    lines = [
        (1, JAN, 1, "A", "Delivery", "Cash", "Male", 10, "Latte", "Coffee", 2, 100, 40),
        (1, JAN, 1, "A", "Delivery", "Cash", "Male", 11, "Bun", "Bakery", 1, 50, 30),
        (2, JAN, 1, "A", "In-store", None, None, 10, "Latte", "Coffee", 1, 50, 20),
        (3, FEB, 2, "B", "In-store", "Card", "Female", 10, "Latte", "Coffee", 6, 300, 120),
        (4, APR, 2, "B", "In-store", "Card", "Female", 12, "Mocha", "Coffee", 5, 300, 60),
    ]
    return spark.createDataFrame(lines, "receipt_id long, ordered_at timestamp, shop_id long, shop_name string, channel string, payment_method string, "
                                 "gender string, product_id long, product_name string, category string, quantity int, sales_vnd long, profit_vnd long")


def test_sales_figures(fact):
    assert rows(retail.sales_kpis(fact)) == {(2, 4, 800, 270, 15)}
    assert rows(retail.sales_kpis(fact, fact.shop_id == 1)) == {(1, 2, 200, 90, 4)}
    months = rows(retail.monthly_trend(fact))
    assert months == {(dt.date(2025, 1, 1), 200, 4, 2, None), (dt.date(2025, 2, 1), 300, 6, 1, 50.0), (dt.date(2025, 4, 1), 300, 5, 1, None)}
    assert rows(retail.channel_share(fact)) == {("Delivery", 150, 18.75), ("In-store", 650, 81.25)}
    products = rows(retail.product_performance(fact), "product_id", "product_name", "quantity", "sales_vnd", "profit_vnd")
    assert products == {(10, "Latte", 9, 450, 180), (11, "Bun", 1, 50, 30), (12, "Mocha", 5, 300, 60)}
    matrix = rows(retail.channel_category_matrix(fact), "category", "delivery_vnd", "in_store_vnd", "take_away_vnd", "total_vnd")
    assert matrix == {("Coffee", 100, 650, 0, 750), ("Bakery", 50, 0, 0, 50), ("Total", 150, 650, 0, 800)}
    leaders = rows(retail.category_leaders(fact), "category", "sales_vnd", "margin_pct", "sales_rank", "margin_rank")
    assert leaders == {("Coffee", 750, 32.0, 1, 2), ("Bakery", 50, 60.0, 2, 1)}


def test_decomposition_tree(fact):
    tree = retail.decomposition_tree(fact)
    found = rows(tree)
    assert len(found) == tree.count() == 1 + 2 + 3 + 3 + 4 + 5
    assert {(0, None, None, None, None, None, 800, 1), (1, "B", None, None, None, None, 600, 1), (1, "A", None, None, None, None, 200, 2),
            (2, "A", "Male", None, None, None, 150, 1), (2, "A", "Unknown", None, None, None, 50, 2), (3, "A", "Unknown", None, None, None, 50, 1),
            (4, "A", "Male", "Cash", "Coffee", None, 100, 1), (4, "A", "Male", "Cash", "Bakery", None, 50, 2),
            (5, "B", "Female", "Card", "Coffee", "Latte", 300, 1), (5, "B", "Female", "Card", "Coffee", "Mocha", 300, 1)} <= found


def test_box_plots_and_outliers(spark):
    # Quartiles of 1 to 8 and 100: 3 and 7, so the fences are -3 and 13.
    df = spark.createDataFrame([(x, "a" if x < 4 else None) for x in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "x int, level string")
    box = clean.boxplot_stats(df, ["x"], "before").first()
    assert (box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker, box.outliers) == (3, 5, 7, 1, 8, 1)
    fences = clean.fence_dict(clean.iqr_fences(df, ["x"]))
    assert fences == {"x": (-3, 13)}
    assert rows(clean.outlier_values(df.union(df), fences)) == {("x", 100, 2, 2)}
    assert ("level", "a", 3) in rows(profile.category_counts(df, ["level"]))


def test_app_users_by_period(spark):
    day = lambda d: dt.datetime(2025, 5, d, 23, 59, tzinfo=UTC)
    events = spark.createDataFrame([
        (1, 7, "Login", day(1)), (2, 7, "Payment", day(1)), (2, 7, "Payment", day(1)), (3, 300_000_000_017, "Payment", day(2)),
        (4, 7, "Payment", day(2)), (5, 40_000, "AppCrash", day(3)), (6, None, "Payment", day(3))], "event_id long, user_id long, step string, event_ts timestamp")
    bitmaps = funnel.daily_user_bitmaps(events).cache()
    for days, users in {(1,): (1, 1), (2,): (2, 2), (1, 2): (2, 2), (1, 2, 3): (3, 2), (9,): (0, 0)}.items():
        assert rows(funnel.period_users(bitmaps.filter(bitmaps.day.isin([dt.date(2025, 5, d) for d in days])))) == {users}
    patrons = spark.createDataFrame([(7, "Gold"), (40_000, None), (300_000_000_017, None), (8, "Gold")], "patron_id long, tier string")
    assert rows(funnel.conversion_kpis(patrons, events)) == {(4, 3, 2, 50.0)}
    assert rows(funnel.buyers_by_tier(patrons, events.filter("user_id is not null"))) == {("Gold", 1, 50.0), ("Unknown", 1, 50.0)}


def test_dashboard_refreshes_replace_each_other_whole(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    first = retail_plans.sales_dashboard_refresh(spark, base, f"{scratch}/dashboard")
    second = retail_plans.sales_dashboard_refresh(spark, base, f"{scratch}/dashboard")
    assert rows(first) == rows(second)  # the first version can still be read
    assert first.inputFiles() != second.inputFiles()
    total = retail_plans.sales_kpis(spark, base).first()
    assert second.agg({"sales_vnd": "sum"}).first()[0] == total.sales_vnd
