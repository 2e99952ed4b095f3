"""The exam pipeline on the sf0.01 tables against NumPy on collected rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from sparkfolio.operators import regression
from sparkfolio.plans import exam


def test_pipeline_laws_and_fits(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    ctx = exam.context(spark, base)
    names = ctx.feature_names
    assert len(names) == 24

    split = ctx.split.groupBy("split").count().collect()
    n = sum(r["count"] for r in split)
    sizes = dict((r["split"], r["count"]) for r in split)
    held = -(-3 * n // 10)
    assert sizes["valid"] == -(-held // 2) and sizes["train"] == n - held

    capped = exam.exam_iqr_cap(spark, base)
    for c, (lo, hi) in ctx.prep.fences.items():
        assert capped.filter((F.col(c) < lo) | (F.col(c) > hi)).count() == 0

    train = ctx.train.select(*names, exam.TARGET).toPandas()
    X, y = train[names].to_numpy(float), train[exam.TARGET].to_numpy(float)
    scaled_cols = [names.index(c) for c in exam.SCALE_COLS]
    assert np.allclose(X[:, scaled_cols].mean(0), 0, atol=1e-9)
    assert np.allclose(X[:, scaled_cols].std(0), 1, atol=1e-9)

    b, w = ctx.ols
    ref = np.linalg.lstsq(np.column_stack([np.ones(len(y)), X]), y, rcond=None)[0]
    assert np.allclose([b, *w], ref, atol=1e-6)

    pb, pw = ctx.poly2
    P = regression.expand(X, 2)
    D = np.column_stack([np.ones(len(y)), P])
    ref_pred = D @ (np.linalg.pinv(D) @ y)
    assert np.allclose(pb + P @ np.asarray(pw), ref_pred, atol=1e-5)

    a, lb, lw = ctx.lasso
    grad = X.T @ (y - lb - X @ lw) / len(y)
    active = np.abs(lw) > 0
    assert np.allclose(grad[active], a * np.sign(lw[active]), atol=1e-6)
    assert np.all(np.abs(grad[~active]) <= a + 1e-6)
