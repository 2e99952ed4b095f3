import numpy as np

from sparkfolio.operators import profile


def test_describe_matches_numpy(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = profile.describe(df, ["x"]).first()
    arr = np.array([v for v in vals if v is not None])
    assert r["count"] == 6
    assert np.isclose(r["mean"], arr.mean()) and np.isclose(r["std"], arr.std(ddof=1))
    assert (r["q25"], r["q50"], r["q75"]) == tuple(np.percentile(arr, [25, 50, 75]))


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (2.0, 5.0), (10.0, 5.0), (None, None)], "x double, c double")
    h = {(r["column"], r["bin"]): r for r in profile.histogram(df, ["x", "c"]).collect()}
    assert len([k for k in h if k[0] == "x"]) == 4  # 4 distinct values -> 4 bins
    assert h[("x", 4)]["rows"] == 1 and h[("x", 4)]["bin_hi"] == 10.0  # the maximum lands in the last bin
    assert sum(h[("x", b)]["rows"] for b in range(1, 5)) == 4
    assert h[("c", 1)]["rows"] == 4 and h[("c", 1)]["bin_lo"] == h[("c", 1)]["bin_hi"] == 5.0


def test_corr_matrix_null_for_constant_and_pairwise(spark):
    rows = [(1.0, 2.0, 7.0), (2.0, 4.1, 7.0), (3.0, None, 7.0), (4.0, 8.2, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = {(r["col_a"], r["col_b"]): r["r"] for r in profile.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert m[("a", "c")] is None and m[("c", "c")] is None and m[("a", "a")] == 1.0
    x, y = np.array([1, 2, 4.0]), np.array([2, 4.1, 8.2])
    assert np.isclose(m[("a", "b")], np.corrcoef(x, y)[0, 1]) and m[("a", "b")] == m[("b", "a")]


def test_table_profile_counts_duplicates_with_nulls(spark):
    rows = [(1, None), (1, None), (2, "x"), (2, "x"), (2, "x"), (3, "y")]
    r = {x["column"]: x for x in profile.table_profile(spark.createDataFrame(rows, "k long, s string")).collect()}
    assert r["s"]["nulls"] == 2 and r["s"]["distinct_values"] == 2 and r["s"]["null_pct"] == 33.33
    assert r["k"]["rows"] == 6 and r["k"]["duplicate_rows"] == 3


def test_kde_integrates_to_one(spark):
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(size=300)], "x double")
    pts = sorted((r["idx"], r["x"], r["density"]) for r in profile.kde(df, ["x"]).collect())
    xs, ds = np.array([p[1] for p in pts]), np.array([p[2] for p in pts])
    assert len(pts) == 200 and abs(np.trapezoid(ds, xs) - 1) < 0.01


def test_correlations_with_nulls_and_offsets(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    x[:, 1] += x[:, 0]
    x[:, 2] = 1e9 + x[:, 0] / 3 + rng.normal(size=300)
    x[:, 3] = 7.5
    x[rng.random(size=x.shape) < 0.2] = np.nan
    x[0] = [np.nan, np.nan, np.nan, 8.0]  # the last column is constant wherever another one has a value
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in x]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = {(r.col_a, r.col_b): r.r for r in profile.corr_matrix(df, list("abcd")).collect()}
    assert len(found) == 16
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            expected = np.corrcoef(x[both, i], x[both, j])[0, 1]
            assert np.isclose(found[a, b], expected, atol=1e-8) and found[a, b] == found[b, a]
    assert found["d", "a"] is None and found["d", "d"] == 1 and found["a", "a"] == 1
    lower = profile.corr_lower_triangle(profile.corr_matrix(df, list("abcd")), list("abcd")).collect()
    assert {(r.col_a, r.col_b) for r in lower} == {("B", "A"), ("C", "A"), ("C", "B"), ("D", "A"), ("D", "B"), ("D", "C")}


def test_target_correlation_ranks(spark):
    # y rises with a and b alike, falls with c, and never changes with d.
    df = spark.createDataFrame([(i, 2 * i, -i, 5, i) for i in range(4)], "a int, b int, c int, d int, y int")
    found = profile.target_correlation(df, ["a", "b", "c", "d", "y"], "y").collect()
    assert {(r.column, r.r and round(r.r, 9), r["rank"]) for r in found} == {("a", 1, 1), ("b", 1, 1), ("y", 1, 1), ("c", -1, 4), ("d", None, 5)}
    assert {r.r for r in profile.target_correlation(df.limit(0), ["a", "y"], "y").collect()} == {None}
