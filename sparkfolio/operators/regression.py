"""Linear models from distributed moments.

Every fit here needs only the Gram matrix of Z = [1, x_1..x_q, y] over the
fit rows. Executors reduce their rows to partial Gram matrices (one SQL
aggregate for narrow designs, Arrow batches through NumPy for polynomial
expansions) and Spark sums the partials with map-side combine, so the
driver receives O(q^2) numbers however many rows there are. Solving the
small systems (minimum-norm least squares, ridge, coordinate-descent lasso)
then happens on the driver.

Polynomial fits whose Gram matrix would be too large for the driver are found
by conjugate gradients instead: each pass over the rows adds up two vectors of
q numbers, and no q x q matrix exists anywhere.

Cross-validation reuses the same pass: moments grouped by fold give every
fold's training moments as total minus fold, so every penalty on the grid
is scored without touching the rows again. Leave-one-out ridge needs row
leverages, computed in one more pass with the small inverse matrices shipped
to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Designs up to this many columns are reduced by one SQL aggregate; wider
# (polynomial) designs go through Arrow batches.
SQL_MOMENTS_MAX = 40
# Terms up to which ``least_squares`` keeps a q x q matrix on the driver.
GRAM_TERMS = 4096
# Expanded values that a task holds at once.
EXPANDED = 1 << 22


# --- polynomial terms ----------------------------------------------------

def poly_terms(p: int, degree: int) -> list[tuple[int, ...]]:
    """Index tuples of all monomials of degree 1..degree, no constant,
    degree by degree, each degree in lexicographic column order."""
    out: list[tuple[int, ...]] = []
    for d in range(1, degree + 1):
        out.extend(combinations_with_replacement(range(p), d))
    return out


def term_name(names: list[str], idx: tuple[int, ...]) -> str:
    """'a' for degree 1, 'a^2' for a square, 'a b' for a product."""
    parts = []
    for i in sorted(set(idx)):
        k = idx.count(i)
        parts.append(names[i] if k == 1 else f"{names[i]}^{k}")
    return " ".join(parts)


def n_terms(p: int, degree: int) -> int:
    return math.comb(p + degree, degree) - 1


def expand(X: np.ndarray, degree: int) -> np.ndarray:
    """All monomials of the rows of ``X``, in the order of ``poly_terms``.

    A monomial whose first factor is column i is that column times one of
    the next lower degree without columns before i; these lie side by side.
    """
    blocks, first = [X], range(X.shape[1])
    for _ in range(degree - 1):
        parts = [X[:, i : i + 1] * blocks[-1][:, start:] for i, start in enumerate(first)]
        first = np.cumsum([0] + [part.shape[1] for part in parts[:-1]])
        blocks.append(np.concatenate(parts, axis=1))
    return np.concatenate(blocks, axis=1)


def expanded_parts(pdf: pd.DataFrame, features: list[str], degree: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows with their monomials, few enough at a time to fit in memory."""
    step = max(1, EXPANDED // max(1, n_terms(len(features), degree)))
    for i in range(0, len(pdf), step):
        part = pdf.iloc[i : i + step]
        yield part, expand(part[features].to_numpy(dtype=np.float64), degree)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def term_sql(features: list[str], idx: tuple[int, ...]) -> str:
    """SQL text of one monomial (a product of double casts)."""
    return " * ".join(f"cast({_q(features[i])} as double)" for i in idx)


# --- moments -------------------------------------------------------------

@dataclass
class Moments:
    """Gram matrix of [1, x_1..x_q, y] over some rows."""

    M: np.ndarray

    @property
    def q(self) -> int:
        return self.M.shape[0] - 2

    @property
    def n(self) -> float:
        return float(self.M[0, 0])

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.M + o.M)

    def __sub__(self, o: "Moments") -> "Moments":
        return Moments(self.M - o.M)

    def centered(self):
        n = self.n
        s = self.M[0, 1:] / n
        C = self.M[1:, 1:] - n * np.outer(s, s)
        q = self.q
        return C[:q, :q], C[:q, q], C[q, q], s[:q], s[q]

    def sse(self, b: float, w: np.ndarray) -> float:
        """Sum of squared residuals of y - b - x.w over these rows."""
        beta = np.concatenate([[b], w, [-1.0]])
        return float(max(beta @ self.M @ beta, 0.0))

    def sst(self) -> float:
        return float(max(self.centered()[2], 0.0))


def _sql_moments(df: DataFrame, cols: list[str], group: str | None) -> dict:
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        aggs.append(F.expr(f"sum({cols[i]}) as s{i}"))
        for j in range(i, k):
            aggs.append(F.expr(f"sum({cols[i]} * {cols[j]}) as p{i}_{j}"))
    gb = df.groupBy(group) if group else df.groupBy()
    out = {}
    for r in gb.agg(*aggs).collect():
        M = np.zeros((k + 1, k + 1))
        M[0, 0] = r["n"]
        for i in range(k):
            M[0, i + 1] = M[i + 1, 0] = r[f"s{i}"] or 0.0
            for j in range(i, k):
                M[i + 1, j + 1] = M[j + 1, i + 1] = r[f"p{i}_{j}"] or 0.0
        out[r[group] if group else None] = Moments(M)
    return out


def summed_arrays(df: DataFrame, partial: Callable[[Iterator[pd.DataFrame]], dict[int, np.ndarray]],
                  chunk: int = 64) -> dict[int, np.ndarray]:
    """Sum of the arrays that ``partial`` makes of each partition, by key.

    Arrays travel in chunks with one sum per place, so no task holds the
    partial arrays of many others.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, flat in partial(batches).items():
            rows = [(int(key), c // chunk, flat[c : c + chunk].tolist()) for c in range(0, len(flat), chunk)]
            yield pd.DataFrame(rows, columns=["key", "chunk", "v"])

    total = F.array_compact(F.array(*[F.sum(F.get("v", F.lit(i))) for i in range(chunk)]))
    summed = df.mapInPandas(pieces, "key long, chunk int, v array<double>").groupBy("key", "chunk").agg(total.alias("v"))
    by_key: dict = {}
    for r in summed.collect():
        by_key.setdefault(r["key"], {})[r["chunk"]] = r["v"]
    return {key: np.concatenate([chunks[c] for c in sorted(chunks)]) for key, chunks in by_key.items()}


def _arrow_moments(df: DataFrame, features: list[str], target: str, degree: int, group: str | None) -> dict:
    q = n_terms(len(features), degree) + 2
    iu = np.triu_indices(q)

    def partial(batches: Iterator[pd.DataFrame]) -> dict[int, np.ndarray]:
        acc: dict = {}
        for pdf in batches:
            for part, P in expanded_parts(pdf, features, degree):
                Z = np.column_stack([np.ones(len(part)), P, part[target].to_numpy(dtype=np.float64)])
                keys = part[group].to_numpy() if group else np.zeros(len(part), dtype=np.int64)
                for g in np.unique(keys):
                    Zg = Z[keys == g]
                    acc[g] = acc.get(g, 0.0) + Zg.T @ Zg
        return {g: M[iu] for g, M in acc.items()}

    src = df.select(*(features + [target] + ([F.col(group).cast("long").alias(group)] if group else [])))
    out = {}
    for g, flat in summed_arrays(src, partial).items():
        M = np.zeros((q, q))
        M[iu] = flat
        out[g if group else None] = Moments(M + np.triu(M, 1).T)
    return out


def moments(df: DataFrame, features: list[str], target: str, group: str | None = None,
            degree: int = 1) -> dict:
    """Gram matrices of [1, expanded features, target] per group value.

    Rows with a null feature or target are left out.
    """
    q = n_terms(len(features), degree)
    clean = df.na.drop(subset=features + [target])
    if q <= SQL_MOMENTS_MAX:
        exprs = [term_sql(features, idx) for idx in poly_terms(len(features), degree)]
        exprs.append(f"cast({_q(target)} as double)")
        names = [f"_z{i}" for i in range(len(exprs))]
        sel = [f"{e} as {n}" for e, n in zip(exprs, names)] + ([_q(group)] if group else [])
        return _sql_moments(clean.selectExpr(*sel), names, group)
    return _arrow_moments(clean, features, target, degree, group)


# --- solvers -------------------------------------------------------------

def solve_ols(m: Moments, rcond: float = 1e-9):
    """Least squares with intercept; minimum-norm w when rank-deficient.
    Returns (b, w, rank)."""
    C, c, _, xbar, ybar = m.centered()
    lam, V = np.linalg.eigh(C)
    keep = lam > rcond * max(lam.max(), 0.0) if lam.size else np.array([], bool)
    inv = np.zeros_like(lam)
    inv[keep] = 1.0 / lam[keep]
    w = V @ (inv * (V.T @ c))
    return float(ybar - xbar @ w), w, int(keep.sum())


def conjugate_gradients(df: DataFrame, features: list[str], target: str, degree: int = 1,
                        tol: float = 1e-12, passes: int = 1000) -> tuple[float, np.ndarray, int]:
    """Minimum-norm least squares with intercept, without a Gram matrix.

    Returns (b, w, passes used). Each pass over the rows multiplies them with
    the search direction and takes the gradient afresh, so rounding errors
    don't add up. It ends once the gradient has shrunk by ``tol``, at the
    latest after ``passes``; what it has then is the fit that so many steps
    reach, smoother than the exact one. Rows with a null are left out.
    """
    rows = df.na.drop(subset=features + [target]).select(*features, target)

    def summed(vectors: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
        def partial(batches: Iterator[pd.DataFrame]) -> dict[int, np.ndarray]:
            total = None
            for pdf in batches:
                for part, P in expanded_parts(pdf, features, degree):
                    v = vectors(P, part[target].to_numpy(dtype=np.float64))
                    total = v if total is None else total + v
            return {} if total is None else {0: total}

        return summed_arrays(rows, partial).get(0)

    sums = summed(lambda P, y: np.concatenate([[len(y), y.sum()], P.sum(axis=0)]))
    if sums is None:
        return math.nan, np.zeros(n_terms(len(features), degree)), 0
    y_mean, means = sums[1] / sums[0], sums[2:] / sums[0]

    def gradient_and_curve(w: np.ndarray, direction: np.ndarray) -> list[np.ndarray]:
        def vectors(P: np.ndarray, y: np.ndarray) -> np.ndarray:
            P = P - means
            return np.concatenate([P.T @ (y - y_mean - P @ w), P.T @ (P @ direction)])

        return np.split(summed(vectors), 2)

    w = np.zeros(len(means))
    direction = left = gradient_and_curve(w, w)[0]
    start, used = np.linalg.norm(left), 0
    while used < passes and np.linalg.norm(left) > tol * start:
        gradient, curve = gradient_and_curve(w, direction)
        used, bend = used + 1, direction @ curve
        if bend <= 0:
            break  # nothing but rounding errors is left
        step = (gradient @ direction) / bend
        w = w + step * direction
        left = gradient - step * curve
        direction = left - (left @ curve) / bend * direction
    return float(y_mean - means @ w), w, used


def least_squares(df: DataFrame, features: list[str], target: str, degree: int = 1) -> tuple[float, np.ndarray]:
    """Minimum-norm least-squares fit (b, w) of a polynomial of any size:
    from one Gram matrix while the driver can hold it, else by conjugate
    gradients."""
    if n_terms(len(features), degree) <= GRAM_TERMS:
        return solve_ols(moments(df, features, target, degree=degree)[None])[:2]
    return conjugate_gradients(df, features, target, degree)[:2]


def solve_ridge(m: Moments, alpha: float):
    """argmin RSS + alpha*|w|^2 with an unpenalised intercept."""
    C, c, _, xbar, ybar = m.centered()
    A = C + alpha * np.eye(C.shape[0])
    w = np.linalg.lstsq(A, c, rcond=None)[0] if alpha == 0 else np.linalg.solve(A, c)
    return float(ybar - xbar @ w), w


def solve_lasso(m: Moments, alpha: float, w0: np.ndarray | None = None,
                tol: float = 1e-13, max_sweeps: int = 200_000):
    """argmin RSS/(2n) + alpha*|w|_1, intercept unpenalised, by cyclic
    coordinate descent on the centred Gram matrix."""
    C, c, _, xbar, ybar = m.centered()
    n = m.n
    G, g = C / n, c / n
    p = G.shape[0]
    w = np.zeros(p) if w0 is None else w0.copy()
    diag = np.diag(G).copy()
    grad = g - G @ w  # g - G w, kept up to date
    scale = max(np.abs(g).max(), 1e-300)
    for _ in range(max_sweeps):
        max_delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = grad[j] + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            d = new - w[j]
            if d != 0.0:
                grad -= G[:, j] * d
                w[j] = new
                max_delta = max(max_delta, abs(d) * diag[j])
        if max_delta < tol * scale:
            break
    else:
        raise RuntimeError(f"the lasso for penalty {alpha} didn't converge in {max_sweeps} sweeps")
    w[np.abs(w) < 1e-8] = 0.0
    return float(ybar - xbar @ w), w


def r2_from(m: Moments, b: float, w: np.ndarray) -> float | None:
    sst = m.sst()
    return None if sst <= 0 else 1.0 - m.sse(b, w) / sst


# --- applying a model ----------------------------------------------------

def _lit(x: float) -> str:
    return f"cast({float(x)!r} as double)"


def linear_predictor(features: list[str], b: float, w) -> Column:
    return poly_predictor(features, 1, b, w)


def poly_predictor(features: list[str], degree: int, b: float, w) -> Column:
    """b + sum w_t * term_t as one SQL expression (zero terms skipped)."""
    parts = [_lit(b)]
    for idx, wj in zip(poly_terms(len(features), degree), w):
        if wj != 0.0:
            parts.append(f"{_lit(wj)} * {term_sql(features, idx)}")
    return F.expr(" + ".join(parts))


def predict_wide(df: DataFrame, features: list[str], degree: int, b: float, w, out: str) -> DataFrame:
    """Score a wide polynomial model in Arrow batches (NumPy expansion)."""
    wv = np.asarray(w, dtype=np.float64)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

    def score(it):
        for pdf in it:
            for part, P in expanded_parts(pdf, features, degree):
                yield part.assign(**{out: b + P @ wv})

    return df.mapInPandas(score, schema)


# Wider models are scored in Arrow batches: a sum of hundreds of products
# overflows the 64 KB method limit of whole-stage code generation.
SQL_PREDICT_MAX = 60


def predict(df: DataFrame, features: list[str], degree: int, b: float, w, out: str = "predicted") -> DataFrame:
    if n_terms(len(features), degree) <= SQL_PREDICT_MAX:
        return df.withColumn(out, poly_predictor(features, degree, b, w))
    return predict_wide(df, features, degree, b, w, out)


def coefficient_table(spark, features: list[str], b: float, w, degree: int = 1, **extra) -> DataFrame:
    names = ["intercept"] + [term_name(features, t) for t in poly_terms(len(features), degree)]
    vals = [float(b)] + [float(x) for x in w]
    rows = [(n, v, *extra.values()) for n, v in zip(names, vals)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())]
                          + [T.StructField(k, T.DoubleType()) for k in extra])
    return spark.createDataFrame(rows, schema)


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: list[str]) -> DataFrame:
    """n, MAE, MSE, RMSE and R^2 (around each group's own mean) per group."""
    e = F.col(actual) - F.col(predicted)
    g = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("_sse"), (F.var_pop(F.col(actual)) * F.count(F.lit(1))).alias("_sst"),
    )
    return g.select(
        *by, F.col("n").cast("bigint"), F.col("mae").cast("double"), F.col("mse").cast("double"),
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).cast("double").alias("r2"),
    )


# --- leave-one-out ridge -------------------------------------------------

def ridge_loo_sse(df: DataFrame, features: list[str], target: str, m: Moments,
                  alphas: list[float]) -> dict[float, float]:
    """Sum over rows of the squared leave-one-out residual e/(1-h) per alpha.

    The (q+1)x(q+1) inverses of Z'Z + diag(0, alpha..) ship to executors;
    each row's leverage h = z' A^-1 z and residual are computed in Arrow
    batches and summed per alpha.
    """
    q = m.q
    Zt = m.M[: q + 1, : q + 1]
    Zy = m.M[: q + 1, q + 1]
    params = []
    for a in alphas:
        A = Zt + np.diag([0.0] + [a] * q)
        Ainv = np.linalg.pinv(A)
        params.append((a, Ainv, Ainv @ Zy))

    def loo(it):
        acc = np.zeros(len(params))
        for pdf in it:
            if len(pdf) == 0:
                continue
            Z = np.column_stack([np.ones(len(pdf)), pdf[features].to_numpy(dtype=np.float64)])
            y = pdf[target].to_numpy(dtype=np.float64)
            for k, (_, Ainv, beta) in enumerate(params):
                h = np.einsum("ij,jk,ik->i", Z, Ainv, Z)
                e = (y - Z @ beta) / (1.0 - h)
                acc[k] += float(e @ e)
        yield pd.DataFrame({"k": np.arange(len(params)), "sse": acc})

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("sse", T.DoubleType())])
    res = (df.na.drop(subset=features + [target]).select(*features, target)
           .mapInPandas(loo, schema).groupBy("k").agg(F.sum("sse").alias("sse")).collect())
    return {alphas[r["k"]]: r["sse"] for r in res}
