"""Residual diagnostics: Durbin-Watson, Breusch-Pagan, Shapiro-Wilk,
normal Q-Q points and variance inflation factors.

Statistics that need row order (Durbin-Watson needs neighbours, Shapiro-Wilk
and Q-Q need sorted residuals) use ``global_rank``: rows are bucketed by a
hash prefix or by approximate value quantiles, ranked inside each bucket and
offset by broadcast bucket counts. Neighbours are then paired by an equi-join
on rank, which shuffles on a unique key and so cannot skew.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.functions.ordering import global_rank
from sparkfolio.functions.stats import (SW_AN1_POLY, SW_AN_POLY, chi2_sf, f_sf, normal_ppf,
                                        shapiro_p_value)
from sparkfolio.operators.regression import Moments, moments, predict, solve_ols
from sparkfolio.session import materialize


def durbin_watson(df: DataFrame, resid: str, bucket: str, order: list[str]) -> tuple[float | None, int]:
    """sum (e_t - e_{t-1})^2 / sum e_t^2 in the given order. Returns (dw, n)."""
    ranked = global_rank(df.select(resid, bucket, *order), bucket, order, "_t").select("_t", resid)
    prev = ranked.select((F.col("_t") + 1).alias("_t"), F.col(resid).alias("_prev"))
    num = ranked.join(prev, "_t").agg(F.sum((F.col(resid) - F.col("_prev")) ** 2).alias("num")).first()["num"]
    den = ranked.agg(F.sum(F.col(resid) ** 2).alias("den"), F.count(F.lit(1)).alias("n")).first()
    if den["den"] is None or den["den"] == 0:
        return None, den["n"]
    return float(num or 0.0) / den["den"], den["n"]


def dw_verdict(dw: float | None) -> str | None:
    if dw is None:
        return None
    return "positive" if dw < 1.5 else ("negative" if dw > 2.5 else "independent")


def breusch_pagan(df: DataFrame, features: list[str], target: str, degree: int = 1) -> dict:
    """Refit least squares of target on the design over these rows, then
    regress the squared residuals on the same design.

    LM = n * R^2 ~ chi2(rank - 1); F = (R^2/(rank-1)) / ((1-R^2)/(n-rank)).
    """
    m = moments(df, features, target, degree=degree)[None]
    b, w, rank = solve_ols(m)
    fitted = predict(df.na.drop(subset=features + [target]), features, degree, b, w, "_fit")
    sq = fitted.withColumn("_u2", (F.col(target) - F.col("_fit")) ** 2)
    m2 = moments(sq, features, "_u2", degree=degree)[None]
    b2, w2, rank2 = solve_ols(m2)
    n = m2.n
    sst = m2.sst()
    r2 = 0.0 if sst <= 0 else 1.0 - m2.sse(b2, w2) / sst
    k = rank2  # slope terms in the auxiliary fit; rank of design incl. constant - 1
    lm = n * r2
    df_resid = n - k - 1
    fval = (r2 / k) / ((1 - r2) / df_resid) if k > 0 and df_resid > 0 and r2 < 1 else None
    return {
        "n": int(n), "bp_lm": lm, "bp_lm_p": chi2_sf(lm, k) if k > 0 else None,
        "bp_f": fval, "bp_f_p": f_sf(fval, k, df_resid) if fval is not None else None,
    }


def sorted_ranks(df: DataFrame, value: str, key: str, rows_per_task: int = 1 << 20) -> DataFrame:
    """Add ``i``: 1-based rank of ``value`` ascending (ties by ``key``).

    Rows are sorted in ranges of about ``rows_per_task``, however many there
    are, and a range's ranks go on from those before it. Ties may span
    ranges. The sorted rows are written, since ranges may differ when they are
    drawn again.
    """
    tasks = df.count() // rows_per_task + 1
    ordered = df.repartitionByRange(tasks, value, key).sortWithinPartitions(value, key)
    # The id holds the number of the range from bit 33 on, and the place in it below.
    ordered = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()), "sorted")
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy(part.alias("_part")).count()  # one row per range
    before = F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("_part", before.alias("_before"))
    ranked = ordered.withColumn("_part", part).join(F.broadcast(sizes), "_part")
    return ranked.withColumn("i", place + F.col("_before") + 1).drop("_id", "_part", "_before")


def shapiro_wilk(ranked: DataFrame, value: str, n: int) -> tuple[float | None, float | None]:
    """Royston's Shapiro-Wilk W (and p-value) from rows carrying rank ``i``.

    m_i = Phi^-1((i - 3/8)/(n + 1/4)); the two extreme weights get
    Royston's polynomial corrections in u = 1/sqrt(n); the rest are m_i/sqrt(eps).
    """
    if n < 3:
        return None, None
    mi = normal_ppf((F.col("i") - F.lit(0.375)) / F.lit(n + 0.25))
    aux = ranked.withColumn("_m", mi)
    s = aux.agg(
        F.sum(F.col("_m") ** 2).alias("mm"), F.avg(value).alias("mean"),
        F.sum(F.when(F.col("i") == n, F.col("_m"))).alias("mn"),
        F.sum(F.when(F.col("i") == n - 1, F.col("_m"))).alias("mn1"),
    ).first()
    mm, mn, mn1 = s["mm"], s["mn"], s["mn1"]
    u = 1.0 / math.sqrt(n)
    poly = lambda c: sum(ci * u ** k for k, ci in enumerate(c))
    if n == 3:
        an, an1, eps = math.sqrt(0.5), None, None
    else:
        an = mn / math.sqrt(mm) + poly(SW_AN_POLY)
        if n > 5:
            an1 = mn1 / math.sqrt(mm) + poly(SW_AN1_POLY)
            eps = (mm - 2 * mn ** 2 - 2 * mn1 ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
        else:
            an1 = None
            eps = (mm - 2 * mn ** 2) / (1 - 2 * an ** 2)
    i = F.col("i")
    if n == 3:
        a = F.when(i == 1, -an).when(i == 3, an).otherwise(F.lit(0.0))
    else:
        a = F.col("_m") / F.lit(math.sqrt(eps))
        a = F.when(i == n, F.lit(an)).when(i == 1, F.lit(-an)).otherwise(a)
        if an1 is not None:
            a = F.when(i == n - 1, F.lit(an1)).when(i == 2, F.lit(-an1)).otherwise(a)
    r = aux.agg(F.sum(a * F.col(value)).alias("num"),
                F.sum((F.col(value) - F.lit(s["mean"])) ** 2).alias("ss")).first()
    if not r["ss"]:
        return None, None
    w = min(r["num"] ** 2 / r["ss"], 1.0)
    return w, shapiro_p_value(w, n)


def qq_points(ranked: DataFrame, value: str, n: int) -> DataFrame:
    """(i, theoretical, sample, slope, intercept, r) with Filliben positions."""
    i = F.col("i")
    pos = (i - F.lit(0.3175)) / F.lit(n + 0.365)
    pos = F.when(i == 1, F.lit(1 - 0.5 ** (1.0 / n))).when(i == n, F.lit(0.5 ** (1.0 / n))).otherwise(pos)
    pts = ranked.select(i, normal_ppf(pos).alias("theoretical"), F.col(value).cast("double").alias("sample"))
    line = pts.agg(
        F.regr_slope("sample", "theoretical").alias("slope"),
        F.regr_intercept("sample", "theoretical").alias("intercept"),
        F.corr("sample", "theoretical").alias("r"),
    ).first()
    return pts.select(F.col("i").cast("bigint"), "theoretical", "sample",
                      *[F.lit(line[k]).cast("double").alias(k) for k in ("slope", "intercept", "r")])


def vif(m: Moments, features: list[str], rcond: float = 1e-12) -> list[tuple[str, float | None, float | None]]:
    """R^2 of each feature on the others (plus intercept) and 1/(1 - R^2),
    from the centred covariance of the features."""
    C = m.centered()[0]
    out = []
    for j, f in enumerate(features):
        if C[j, j] <= 0:
            out.append((f, None, None))
            continue
        others = [k for k in range(len(features)) if k != j]
        A, c = C[np.ix_(others, others)], C[others, j]
        lam, V = np.linalg.eigh(A)
        keep = lam > rcond * max(lam.max(), 0.0)
        inv = np.zeros_like(lam)
        inv[keep] = 1.0 / lam[keep]
        beta = V @ (inv * (V.T @ c))
        sse = max(C[j, j] - 2 * beta @ c + beta @ A @ beta, 0.0)
        r2 = 1.0 - sse / C[j, j]
        out.append((f, r2, None if r2 >= 1.0 - 1e-12 else 1.0 / (1.0 - r2)))
    return out
