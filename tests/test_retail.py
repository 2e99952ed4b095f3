import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfolio.operators import funnel, retail
from sparkfolio.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def _t(h):
    return T0 + dt.timedelta(hours=h)


def _fixture(spark):
    receipts = spark.createDataFrame([
        (1, 11, 1001, " take-away", "cash", "placed", _t(0), _t(0), _t(0.1)),
        (1, 11, 1001, "TAKEAWAY", "EWALLET", "paid", _t(0), _t(1), _t(1.1)),
        (1, 11, 1001, "TAKEAWAY", "EWALLET", "paid", _t(0), _t(1), _t(1.1)),  # exact repeat
        (2, None, 1002, "delivery ", None, "paid", _t(2), _t(2), _t(500)),  # guest, late, no payment
        (3, 12, 1001, "In-store", "Card", "cancelled", _t(3), _t(3), _t(3)),
    ], SCHEMAS["receipts"])
    lines = spark.createDataFrame([
        (1, 1, 2001, 3, None, 0.15, None),
        (1, 1, 2001, 3, None, 0.15, None),  # exact repeat
        (1, 2, 2002, 1, 34000, None, "ít đá"),
        (2, 1, 2001, 0, 29000, None, None),  # zero quantity
        (2, 2, 2999, 1, 10000, None, None),  # unknown product
        (9, 1, 2001, 1, 29000, None, None),  # unknown receipt
        (3, 1, 2001, 1, 29000, None, None),  # cancelled receipt: not a sale
    ], SCHEMAS["receipt_lines"])
    products = spark.createDataFrame([
        (2001, "Cà phê Đen Đá", "Coffee", "S", 29000, 10300, True),
        (2002, "Cà phê Đen Đá", "Coffee", "L", 39000, 12900, True),
    ], SCHEMAS["products"])
    shops = spark.createDataFrame([(1001, "A", "Hà Nội", dt.date(2020, 1, 1), None),
                                   (1002, "B", "Huế", dt.date(2020, 1, 1), 10)], SCHEMAS["shops"])
    patrons = spark.createDataFrame([(11, " nguyễn  văn AN ", "nam", "gold ", "+84 902 111 222", " A@B.VN ", T0, None)],
                                    SCHEMAS["patrons"])
    return receipts, lines, products, shops, patrons


def test_current_receipts_latest_version(spark):
    receipts = _fixture(spark)[0]
    cur = {r["receipt_id"]: r for r in retail.current_receipts(receipts).collect()}
    assert cur[1]["status"] == "paid" and cur[1]["channel"] == "Take-away" and cur[1]["payment_method"] == "E-wallet"
    assert cur[2]["payment_method"] is None and cur[2]["channel"] == "Delivery"
    shuffled = retail.current_receipts(receipts.repartition(3).orderBy(F.rand(1)))
    assert shuffled.exceptAll(retail.current_receipts(receipts)).count() == 0


def test_sales_fact_and_quarantine(spark):
    fact, quarantine = retail.sales_fact(*_fixture(spark))
    rows = {(r["receipt_id"], r["line_no"]): r for r in fact.collect()}
    assert set(rows) == {(1, 1), (1, 2)}
    r = rows[(1, 1)]
    assert r["unit_price_vnd"] == 29000 and r["sales_vnd"] == 73950  # 3 * 29000 * 0.85
    assert r["cost_vnd"] == 30900 and r["profit_vnd"] == 73950 - 30900
    assert r["tier"] == "Gold" and r["gender"] == "Male" and r["shop_name"] == "A"
    reasons = sorted(q["reason"] for q in quarantine.collect())
    assert reasons == ["invalid_quantity", "unknown_product", "unknown_receipt"]


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 5, 0.5), (3, 35000, 0.85)], "q int, p long, d double")
    got = [r[0] for r in df.select(retail.line_sales(F.col("q"), F.col("p"), F.col("d"))).collect()]
    assert got == [3, 15750]  # 1*5*0.5 = 2.5 rounds up; 3*35000*0.15 is exact


def test_patron_clean(spark):
    p = retail.clean_patrons(_fixture(spark)[4]).first()
    assert (p["full_name"], p["gender"], p["tier"], p["phone"], p["email"]) == (
        "Nguyễn Văn An", "Male", "Gold", "0902111222", "a@b.vn")


def test_rfm_segment_rules_cover_all_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame([(i, 1, 1, 1, r, f, m) for i, (r, f, m) in enumerate(triples)],
                               "patron_id long, recency_days int, frequency long, monetary_vnd long, "
                               "r_score int, f_score int, m_score int")
    counts = {x["segment"]: x["patrons"] for x in retail.rfm_segment_summary(df.withColumn("segment", retail.rfm_segment())).collect()}
    assert counts == {"VIP": 12, "Potential": 18, "Dormant": 30, "At risk": 8, "Other": 57}


def test_rfm_scores_ties_score_equally(spark):
    rfm = spark.createDataFrame([(i, 10, 2, 100) for i in range(4)] + [(9, 1, 9, 900)],
                                "patron_id long, recency_days int, frequency long, monetary_vnd long")
    s = {r["patron_id"]: r for r in retail.rfm_scores(rfm).collect()}
    assert len({(s[i]["r_score"], s[i]["f_score"], s[i]["m_score"]) for i in range(4)}) == 1
    assert s[9]["r_score"] == 5 and s[9]["f_score"] == 5


def test_exact_quantiles_match_percentile(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 9, 3, 3, 7, 2, 8]], "x double")
    got = retail.exact_quantiles(df, "x", [0.2, 0.5, 0.8], buckets=3)
    assert np.allclose(got, np.percentile([5, 1, 9, 3, 3, 7, 2, 8], [20, 50, 80]))


@pytest.mark.parametrize("buckets", [None, 1, 7])
def test_exact_quantiles_with_a_frequent_value(spark, buckets):
    values = [1.0] * 500 + [float(v % 97) for v in range(400)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    probs = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    assert np.allclose(retail.exact_quantiles(df, "x", probs, buckets), np.quantile(values, probs))
    assert retail.exact_quantiles(df.filter("x is null"), "x", probs, buckets) == [None] * 6


def test_funnel_published_dropoff(spark):
    counts = spark.createDataFrame([(k, s, n) for k, s, n in zip(range(1, 6), ["a"] * 5, [5000, 4000, 2500, 1500, 1000])],
                                   "step_no int, step string, users long")
    rep = {r["step_no"]: r for r in funnel.funnel_report(counts).collect()}
    assert [round(rep[k]["dropoff_pct"], 1) for k in range(2, 6)] == [20.0, 37.5, 40.0, 33.3]
    assert rep[5]["pct_of_first"] == 20.0 and rep[1]["dropoff_pct"] is None


def test_upsert_batches_equal_one_shot_and_are_idempotent(spark, scratch):
    from sparkfolio.plans import retail as plans_retail
    receipts = _fixture(spark)[0]
    table = f"{scratch}/state"
    early = receipts.filter(F.col("ingested_at") < F.lit(_t(1)))
    late = receipts.filter(F.col("ingested_at") >= F.lit(_t(1)))
    plans_retail.upsert_receipts(late, table)
    plans_retail.upsert_receipts(early, table)  # arrives after the newer version
    plans_retail.upsert_receipts(late, table)  # re-delivered batch
    got = plans_retail.read_published(spark, table)
    want = retail.current_receipts(receipts)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
