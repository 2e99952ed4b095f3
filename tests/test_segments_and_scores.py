import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfolio.operators import retail
from sparkfolio.plans import exam


def test_segment_moves_add_up(spark):
    rows = []
    for patron in range(1, 26):
        for month in range(1, 5):
            if (patron + month) % 3:
                when = dt.datetime(2025, month, 1 + patron, tzinfo=dt.timezone.utc)
                rows.append((patron if patron < 25 else None, len(rows), when, 100 * patron * month))
    fact = spark.createDataFrame(rows, "patron_id long, receipt_id long, ordered_at timestamp, sales_vnd long")
    moves = retail.rfm_segment_moves(fact).collect()
    known = set()
    for month in range(1, 5):
        of = [m for m in moves if m.month == dt.date(2025, month, 1)]
        buyers = {r[0] for r in rows if r[0] and r[2].month == month}
        assert sum(m.patrons for m in of if m.from_segment == "New") == len(buyers - known)
        known |= buyers
        assert sum(m.patrons for m in of) == len(known)
        assert sum(m.sales_vnd for m in of) == sum(r[3] for r in rows if r[0] and r[2].month == month)
    last = {}
    for m in moves:
        if m.month.month == 4:
            last[m.to_segment] = last.get(m.to_segment, 0) + m.patrons
    scores = retail.rfm_scores(retail.rfm_metrics(fact, dt.date(2025, 5, 1)))
    assert last == {r.segment: r["count"] for r in scores.groupBy("segment").count().collect()}


@pytest.mark.parametrize("buckets", [None, 5])
def test_grouped_quantiles(spark, buckets):
    rng = np.random.default_rng(2)
    groups = {"one": [7.0], "two": [3.0, 4.0], "ties": [1.0] * 40 + [2.0] * 3, "many": rng.integers(0, 60, 500).astype(float).tolist()}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "g string, v double")
    probs = [0.0, 0.2, 0.5, 0.8, 1.0]
    found = {r.g: r.quantiles for r in retail.grouped_quantiles(df, ["g"], "v", probs, buckets).collect()}
    assert found == {g: pytest.approx(np.quantile(values, probs)) for g, values in groups.items()}


def test_saved_models_score_like_fitted_ones(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    ctx = exam.context(spark, base)
    exam.save_state(ctx, scratch + "/state")
    models = {r.model: r.alpha for r in spark.read.parquet(scratch + "/state/coefficients").select("model", "alpha").distinct().collect()}
    assert set(models) == {"linear", "ridge", "lasso", "poly2"} and models["ridge"] == ctx.ridge_alpha and models["lasso"] == ctx.lasso[0]
    b, w = ctx.lasso[1:]
    rows = ctx.scaled.select("record_id", *ctx.feature_names).limit(50).collect()
    expected = {r[0]: b + sum(x * c for x, c in zip(r[1:], w)) for r in rows}
    state = exam.load_state(spark, scratch + "/state", "lasso")
    found = exam.score_with_state(exam.load(spark, base), state, degree=1).filter(F.col("record_id").isin(*expected)).collect()
    assert {r.record_id: r.predicted for r in found} == pytest.approx(expected)
