from statistics import NormalDist

import numpy as np
from pyspark.sql import functions as F

from sparkfolio.functions.ordering import hash_bucket, seeded_hash
from sparkfolio.operators import diagnostics, regression


def test_durbin_watson_alternating(spark):
    df = spark.createDataFrame([(i, float(e)) for i, e in enumerate([1, -1, 1, -1])], "k long, e double")
    df = df.withColumn("_b", F.lit(0))
    dw, n = diagnostics.durbin_watson(df, "e", "_b", ["k"])
    assert n == 4 and dw == 3.0 and diagnostics.dw_verdict(dw) == "negative"


def test_durbin_watson_across_buckets_matches_numpy(spark):
    rng = np.random.default_rng(7)
    e = rng.normal(size=500)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(e)], "k long, e double")
    df = df.withColumn("_h", seeded_hash(F.col("k"))).withColumn("_hb", hash_bucket(F.col("_h"), 4))
    dw, _ = diagnostics.durbin_watson(df, "e", "_hb", ["_h", "k"])
    order = sorted(df.select("_h", "k", "e").collect())
    s = np.array([r["e"] for r in order])
    assert np.isclose(dw, np.sum(np.diff(s) ** 2) / np.sum(s ** 2))


def test_qq_points_and_shapiro(spark):
    rng = np.random.default_rng(8)
    e = rng.normal(size=400)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(e)], "k long, e double")
    ranked = diagnostics.sorted_ranks(df, "e", "k", rows_per_task=50)
    pts = sorted(diagnostics.qq_points(ranked, "e", 400).collect())
    assert [p["sample"] for p in pts] == sorted(e.tolist())
    n = 400
    m = [(i - 0.3175) / (n + 0.365) for i in range(1, n + 1)]
    m[0], m[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    assert np.allclose([p["theoretical"] for p in pts], [NormalDist().inv_cdf(x) for x in m], atol=1e-12)
    w, p = diagnostics.shapiro_wilk(ranked, "e", n)
    assert 0.98 < w <= 1 and p > 0.01
    skew = spark.createDataFrame([(i, float(v)) for i, v in enumerate(rng.exponential(size=400))], "k long, e double")
    w2, p2 = diagnostics.shapiro_wilk(diagnostics.sorted_ranks(skew, "e", "k"), "e", n)
    assert w2 < w and p2 < 1e-6


def test_ranks_of_ties_and_few_rows(spark):
    e = [0.5, -1.0, 0.5, 2.0, 0.5, -0.25, 0.5, 0.5]
    for n in (0, 1, 2, 3, 5, 8):
        df = spark.createDataFrame([(100 - i, e[i]) for i in range(n)], "k long, e double")
        for rows_per_task in (1, 3, 100):
            ranked = diagnostics.sorted_ranks(df, "e", "k", rows_per_task)
            assert [(r.e, r.k, r.i) for r in ranked.orderBy("i").collect()] == [
                (v, k, i) for i, (v, k) in enumerate(sorted((e[i], 100 - i) for i in range(n)), 1)]


def test_shapiro_wilk_of_few_rows(spark):
    def w(values):
        df = spark.createDataFrame(list(enumerate(values)), "k long, e double")
        return diagnostics.shapiro_wilk(diagnostics.sorted_ranks(df, "e", "k"), "e", len(values))

    assert w([1.0, 2.0]) == (None, None)
    # Three rows: W = (max - min)^2 / 2 over the sum of squares; evenly spaced ones give 1.
    assert np.allclose(w([1.0, 3.0, 2.0]), (1, 1), atol=1e-6)
    assert np.isclose(w([0.0, 0.0, 1.0])[0], 0.75)
    assert w([4.0] * 5) == (None, None)


def test_breusch_pagan_and_vif_equal_numpy(spark):
    rng = np.random.default_rng(9)
    X = rng.normal(size=(200, 2))
    X[:, 1] += 0.8 * X[:, 0]
    y = 1 + X[:, 0] + rng.normal(size=200) * np.exp(X[:, 0] / 2)
    df = spark.createDataFrame([(*map(float, x), float(v)) for x, v in zip(X, y)], "a double, b double, y double")
    fit = lambda A, t: A @ np.linalg.lstsq(A, t, rcond=None)[0]
    A = np.column_stack([np.ones(200), X])
    squares = (y - fit(A, y)) ** 2
    r2 = 1 - ((squares - fit(A, squares)) ** 2).sum() / ((squares - squares.mean()) ** 2).sum()
    found = diagnostics.breusch_pagan(df, ["a", "b"], "y")
    assert np.isclose(found["bp_lm"], 200 * r2) and np.isclose(found["bp_f"], r2 / 2 / ((1 - r2) / 197))
    r = np.corrcoef(X.T)[0, 1]
    assert np.allclose([v[2] for v in diagnostics.vif(regression.moments(df, ["a", "b"], "y")[None], ["a", "b"])], 1 / (1 - r * r))
