import numpy as np

from sparkfolio.operators import regression


def _df(spark, X, y, extra=None):
    cols = [f"x{j}" for j in range(X.shape[1])]
    rows = [tuple(float(v) for v in X[i]) + (float(y[i]),) for i in range(len(y))]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y double"), cols


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(0)
    X = rng.normal(size=(200, 3))
    y = 1.5 + X @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.1, size=200)
    df, cols = _df(spark, X, y)
    b, w, rank = regression.solve_ols(regression.moments(df, cols, "y")[None])
    ref = np.linalg.lstsq(np.column_stack([np.ones(200), X]), y, rcond=None)[0]
    assert rank == 3 and np.allclose([b, *w], ref, atol=1e-9)


def test_ridge_example(spark):
    df = spark.createDataFrame([(-1.0, -2.0), (0.0, 0.0), (1.0, 2.0)], "x double, y double")
    b, w = regression.solve_ridge(regression.moments(df, ["x"], "y")[None], 2.0)
    assert abs(b) < 1e-12 and abs(w[0] - 1.0) < 1e-12


def test_lasso_one_feature_closed_form(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=100)
    y = 3 * x + rng.normal(size=100)
    df, cols = _df(spark, x.reshape(-1, 1), y)
    m = regression.moments(df, cols, "y")[None]
    for a in (0.01, 0.5, 10.0):
        b, w = regression.solve_lasso(m, a)
        xc, yc = x - x.mean(), y - y.mean()
        rho = xc @ yc / 100
        ref = np.sign(rho) * max(abs(rho) - a, 0) / (xc @ xc / 100)
        assert abs(w[0] - ref) < 1e-9


def test_loo_ridge_matches_refits(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(30, 2))
    y = X @ np.array([1.0, 2.0]) + rng.normal(size=30)
    df, cols = _df(spark, X, y)
    m = regression.moments(df, cols, "y")[None]
    got = regression.ridge_loo_sse(df, cols, "y", m, [0.5, 5.0])
    for a in (0.5, 5.0):
        sse = 0.0
        for i in range(30):
            keep = np.arange(30) != i
            Xi, yi = X[keep], y[keep]
            xm, ym = Xi.mean(0), yi.mean()
            w = np.linalg.solve((Xi - xm).T @ (Xi - xm) + a * np.eye(2), (Xi - xm).T @ (yi - ym))
            sse += (y[i] - (ym - xm @ w) - X[i] @ w) ** 2
        assert np.isclose(got[a], sse, rtol=1e-9)


def test_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "a double, p double")
    r = regression.regression_metrics(df, "a", "p", []).first()
    assert np.isclose(r["mae"], 1 / 3) and np.isclose(r["mse"], 1 / 3) and np.isclose(r["r2"], 0.5)


def test_rank_deficient_poly_predictions_match_pinv(spark):
    rng = np.random.default_rng(4)
    d = rng.integers(0, 2, size=(120, 2)).astype(float)  # dummies: d^2 == d
    z = rng.normal(size=(120, 1))
    X = np.column_stack([z, d])
    y = 1 + 2 * z[:, 0] + d[:, 0] - d[:, 1] + 0.5 * z[:, 0] ** 2 + rng.normal(scale=0.05, size=120)
    df, cols = _df(spark, X, y)
    m = regression.moments(df, cols, "y", degree=2)[None]
    b, w, rank = regression.solve_ols(m)
    terms = regression.poly_terms(3, 2)
    P = regression.expand(X, 2)
    ref = np.linalg.pinv(np.column_stack([np.ones(120), P])) @ y
    pred = b + P @ w
    assert rank < len(terms)
    assert np.allclose(pred, np.column_stack([np.ones(120), P]) @ ref, atol=1e-6)
    scored = regression.predict(df, cols, 2, b, w, "p").select("p").collect()
    assert np.allclose([r[0] for r in scored], pred, atol=1e-9)


def test_wide_moments_equal_sql_moments(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(50, 3))
    df, cols = _df(spark, X, rng.normal(size=50))
    sql = regression._sql_moments(df.selectExpr(*[f"{c} as _z{i}" for i, c in enumerate(cols + ["y"])]),
                                  [f"_z{i}" for i in range(4)], None)[None]
    arrow = regression._arrow_moments(df.repartition(3), cols, "y", 1, None)[None]
    assert np.allclose(sql.M, arrow.M)


def test_expansion_follows_the_order_of_terms():
    X = np.random.default_rng(6).normal(size=(4, 3))
    for degree in (1, 2, 4):
        expected = np.column_stack([np.prod(X[:, idx], axis=1) for idx in regression.poly_terms(3, degree)])
        assert np.allclose(regression.expand(X, degree), expected)


def test_more_terms_than_a_gram_matrix_could_hold(spark):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(40, 30))
    y = 3 + X[:, 0] - X[:, 1] * X[:, 2] + rng.normal(scale=0.1, size=40)
    df, cols = _df(spark, X, y)
    P = regression.expand(X, 3)
    assert P.shape[1] == regression.n_terms(30, 3) == 5455
    centred = P - P.mean(axis=0)
    w_ref = np.linalg.pinv(centred) @ (y - y.mean())
    b, w = regression.least_squares(df, cols, "y", 3)
    assert np.allclose(w, w_ref, atol=1e-8)
    assert np.isclose(b, y.mean() - P.mean(axis=0) @ w_ref)
    scored = regression.predict(df, cols, 3, b, w, "p").select("p").collect()
    assert np.allclose([r[0] for r in scored], b + P @ w_ref, atol=1e-7)


def test_gradients_equal_the_gram_matrix(spark):
    rng = np.random.default_rng(8)
    X = np.column_stack([rng.normal(size=150), rng.integers(0, 2, size=150)])  # a dummy equals its square
    df, cols = _df(spark, X, 5 + X[:, 0] ** 2 + X[:, 1] + rng.normal(size=150))
    b, w, used = regression.conjugate_gradients(df, cols, "y", 2)
    b_ref, w_ref = regression.least_squares(df, cols, "y", 2)
    assert np.allclose([b, *w], [b_ref, *w_ref], atol=1e-8) and used <= 12
    assert regression.conjugate_gradients(df.limit(0), cols, "y")[2] == 0
