"""Exam-score study: profile, clean, encode, split, scale, fit, diagnose, score.

Every public function taking ``(spark, base)`` reads the ``exam_records``
table under ``base`` and returns one result DataFrame. The fitted state
(modes, fences, vocabularies, scaler, coefficients) is kept in small
Python structures or parameter tables and applied as projections; rows
never leave the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfolio.functions.canon import levels_lookup
from sparkfolio.operators import clean, diagnostics, drift, features, profile, regression
from sparkfolio.session import materialize, scratch_path
from sparkfolio.sources.tables import EXAM_NUMERIC, read_table, table_path

# Listed spelling of every category column's levels.
CATEGORY_LEVELS = {
    "Parental_Involvement": ["Low", "Medium", "High"],
    "Access_to_Resources": ["Low", "Medium", "High"],
    "Extracurricular_Activities": ["Yes", "No"],
    "Motivation_Level": ["Low", "Medium", "High"],
    "Internet_Access": ["Yes", "No"],
    "Family_Income": ["Low", "Medium", "High"],
    "Teacher_Quality": ["Low", "Medium", "High"],
    "School_Type": ["Public", "Private"],
    "Peer_Influence": ["Positive", "Neutral", "Negative"],
    "Learning_Disabilities": ["Yes", "No"],
    "Parental_Education_Level": ["High School", "College", "Postgraduate"],
    "Distance_from_Home": ["Near", "Moderate", "Far"],
    "Gender": ["Male", "Female"],
}
CATEGORY_COLS = [
    "Parental_Involvement", "Access_to_Resources", "Extracurricular_Activities", "Motivation_Level",
    "Internet_Access", "Family_Income", "Teacher_Quality", "School_Type", "Peer_Influence",
    "Learning_Disabilities", "Parental_Education_Level", "Distance_from_Home", "Gender",
]
NULLABLE_CATEGORIES = ["Teacher_Quality", "Parental_Education_Level", "Distance_from_Home"]
IMPUTE_COLS = ["Teacher_Quality", "Parental_Education_Level", "Distance_from_Home"]
CAP_COLS = ["Hours_Studied", "Tutoring_Sessions", "Exam_Score"]
LABEL_COLS = ["Parental_Education_Level", "Motivation_Level", "Teacher_Quality"]
ONEHOT_COLS = [
    "Gender", "School_Type", "Distance_from_Home", "Parental_Involvement", "Access_to_Resources",
    "Extracurricular_Activities", "Internet_Access", "Family_Income", "Peer_Influence",
    "Learning_Disabilities",
]
BASE_NUMERIC = ["Hours_Studied", "Attendance", "Sleep_Hours", "Previous_Scores", "Tutoring_Sessions",
                "Physical_Activity"]
SCALE_COLS = ["Hours_Studied", "Attendance", "Previous_Scores", "Tutoring_Sessions", "Sleep_Hours",
              "Physical_Activity"]
TARGET = "Exam_Score"
KEY = "record_id"
RIDGE_ALPHAS = [1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0, 100.0, 1000.0]
LASSO_ALPHAS = [10 ** (-3 + 6 * k / 49) for k in range(50)]


def load(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "exam_records")


def canonical_rows(raw: DataFrame) -> DataFrame:
    """Exact repeats once (rows equal in record_id are copies), categories
    trimmed and matched case-insensitively to their listed spelling."""
    rows = raw.dropDuplicates([KEY])
    return rows.withColumns({c: levels_lookup(F.col(c), CATEGORY_LEVELS[c]) for c in CATEGORY_COLS})


# --- fitted preparation --------------------------------------------------

@dataclass
class Preparation:
    modes: dict[str, str]
    fences: dict[str, tuple[float, float]]
    labels: dict[str, list[str]]
    dummies: dict[str, list[str]]

    @property
    def feature_names(self) -> list[str]:
        names = list(BASE_NUMERIC) + list(LABEL_COLS)
        for c in ONEHOT_COLS:
            names += [f"{c}_{lv}" for lv in sorted(self.dummies[c])[1:]]
        return names


def fit_preparation(rows: DataFrame) -> Preparation:
    """Modes and fences in one aggregate pass. Codes and dummy columns follow
    from the listed levels, so they are the same for every table, also for
    one in which a level doesn't occur or that has no rows."""
    aggs = [F.mode(F.col(c), True).alias(f"mode_{c}") for c in IMPUTE_COLS]
    aggs += [F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q_{c}")
             for c in CAP_COLS]
    r = rows.agg(*aggs).first()
    modes = {c: r[f"mode_{c}"] for c in IMPUTE_COLS}
    fences = {}
    for c in CAP_COLS:
        q = r[f"q_{c}"]
        if q is not None and q[0] is not None:
            iqr = q[1] - q[0]
            fences[c] = (q[0] - 1.5 * iqr, q[1] + 1.5 * iqr)
    return Preparation(modes, fences, {c: sorted(CATEGORY_LEVELS[c]) for c in LABEL_COLS},
                       {c: sorted(CATEGORY_LEVELS[c]) for c in ONEHOT_COLS})


def encode(rows: DataFrame, prep: Preparation) -> DataFrame:
    """Fill, cap then truncate toward zero, code and dummy-encode."""
    d = clean.fill_with(rows, {c: v for c, v in prep.modes.items() if v is not None})
    d = d.withColumns({c: clean.clamp(F.col(c), lo, hi).cast("bigint") for c, (lo, hi) in prep.fences.items()})
    cols = [F.col(KEY)] + [F.col(c).cast("bigint") for c in BASE_NUMERIC]
    cols += [features.label_code(F.col(c), prep.labels[c]).alias(c) for c in LABEL_COLS]
    for c in ONEHOT_COLS:
        cols += [expr.alias(name) for name, expr in features.dummy_columns(c, prep.dummies[c])]
    cols.append(F.col(TARGET).cast("bigint"))
    return d.select(*cols)


# --- modelling context ---------------------------------------------------

@dataclass
class ExamContext:
    """Lazily built stages of one run over one exam table."""

    spark: SparkSession
    raw: DataFrame
    materialize_split: bool = True
    _cache: dict = field(default_factory=dict)

    @cached_property
    def rows(self) -> DataFrame:
        """Canonical rows, written once because every stage re-reads them."""
        return materialize(canonical_rows(self.raw), "exam-rows")

    @cached_property
    def prep(self) -> Preparation:
        return fit_preparation(self.rows)

    @cached_property
    def encoded(self) -> DataFrame:
        return encode(self.rows, self.prep)

    @cached_property
    def split(self) -> DataFrame:
        """Encoded rows with split, hash order key and bucket; written once
        to the shared folder because every later stage re-reads it."""
        s = features.three_way_split(self.encoded, KEY)
        return materialize(s, "exam-split") if self.materialize_split else s

    @cached_property
    def scaler(self) -> dict[str, tuple[float, float]]:
        train = self.split.filter(F.col("split") == "train")
        return features.scaler_dict(features.fit_scaler(train, SCALE_COLS))

    @cached_property
    def scaled(self) -> DataFrame:
        return features.apply_scaler(self.split, self.scaler).withColumn(TARGET, F.col(TARGET).cast("double"))

    @property
    def feature_names(self) -> list[str]:
        return self.prep.feature_names

    @cached_property
    def train(self) -> DataFrame:
        return self.scaled.filter(F.col("split") == "train")

    @cached_property
    def train_moments(self) -> regression.Moments:
        return regression.moments(self.train, self.feature_names, TARGET)[None]

    @cached_property
    def ols(self):
        b, w, _ = regression.solve_ols(self.train_moments)
        return b, w

    @cached_property
    def poly2(self):
        m = regression.moments(self.train, self.feature_names, TARGET, degree=2)[None]
        b, w, _ = regression.solve_ols(m)
        return b, w

    @cached_property
    def fold_moments(self) -> dict[int, regression.Moments]:
        folded = features.contiguous_folds(self.train, KEY, 5)
        return regression.moments(folded, self.feature_names, TARGET, group="fold")

    @cached_property
    def loo_scores(self) -> list[tuple[float, float]]:
        m = self.train_moments
        sse = regression.ridge_loo_sse(self.train, self.feature_names, TARGET, m, RIDGE_ALPHAS)
        sst = m.sst()
        return [(a, (1.0 - sse[a] / sst) if sst > 0 else None) for a in RIDGE_ALPHAS]

    @cached_property
    def ridge_alpha(self) -> float:
        best = max(self.loo_scores, key=lambda t: (t[1] if t[1] is not None else -math.inf, -t[0]))
        return best[0]

    @cached_property
    def lasso(self):
        folds = self.fold_moments
        total = sum(folds.values(), regression.Moments(np.zeros_like(next(iter(folds.values())).M)))
        scores = []
        warm = {f: None for f in folds}
        for a in sorted(LASSO_ALPHAS, reverse=True):
            mses = []
            for f, mf in folds.items():
                b, w = regression.solve_lasso(total - mf, a, warm[f])
                warm[f] = w
                mses.append(mf.sse(b, w) / mf.n)
            scores.append((a, float(np.mean(mses))))
        best = min(scores, key=lambda t: (t[1], -t[0]))[0]
        b, w = regression.solve_lasso(total, best)
        return best, b, w

    def model_predictions(self, df: DataFrame) -> DataFrame:
        """Add one prediction column per trained model."""
        names = self.feature_names
        rb, rw = regression.solve_ridge(self.train_moments, self.ridge_alpha)
        _, lb, lw = self.lasso
        d = df.withColumns({
            "p_linear": regression.linear_predictor(names, *self.ols),
            "p_ridge": regression.linear_predictor(names, rb, rw),
            "p_lasso": regression.linear_predictor(names, lb, lw),
        })
        return regression.predict(d, names, 2, *self.poly2, out="p_poly2")

    @cached_property
    def valid_residuals(self) -> DataFrame:
        """Validation residuals of the linear and degree-2 models in long
        form, written once because every diagnostic re-reads them."""
        valid = self.scaled.filter(F.col("split") == "valid")
        d = valid.withColumn("_lin", regression.linear_predictor(self.feature_names, *self.ols))
        d = regression.predict(d, self.feature_names, 2, *self.poly2, out="_poly")
        long = d.select(KEY, "_h", "_hb", F.explode(F.array(
            F.struct(F.lit("linear").alias("model"), (F.col(TARGET) - F.col("_lin")).alias("e")),
            F.struct(F.lit("poly2").alias("model"), (F.col(TARGET) - F.col("_poly")).alias("e")),
        )).alias("m")).select(KEY, "_h", "_hb", "m.model", "m.e")
        return materialize(long, "exam-residuals")


def context(spark: SparkSession, base: str) -> ExamContext:
    return ExamContext(spark, load(spark, base))


# --- profiling queries (table as stored) ---------------------------------

def exam_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.table_profile(load(spark, base))


def exam_describe(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe(load(spark, base), EXAM_NUMERIC)


def exam_drift_check(spark: SparkSession, base: str) -> DataFrame:
    """How far newly arrived exam records differ from the known ones."""
    old, new = (read_table(spark, base, name).dropDuplicates([KEY]) for name in ("exam_records", "exam_intake"))
    text = [c for c, kind in old.dtypes if kind == "string" and c != "student_code"]
    return drift.column_drift(old, new, EXAM_NUMERIC, text)


def exam_histogram(spark: SparkSession, base: str) -> DataFrame:
    return profile.histogram(load(spark, base), EXAM_NUMERIC)


def exam_kde(spark: SparkSession, base: str) -> DataFrame:
    return profile.kde(load(spark, base), EXAM_NUMERIC)


def exam_category_counts(spark: SparkSession, base: str) -> DataFrame:
    return profile.category_counts(load(spark, base), CATEGORY_COLS)


def exam_corr_matrix(spark: SparkSession, base: str) -> DataFrame:
    return profile.corr_matrix(load(spark, base), EXAM_NUMERIC)


def exam_corr_lower_triangle(spark: SparkSession, base: str) -> DataFrame:
    return profile.corr_lower_triangle(exam_corr_matrix(spark, base), EXAM_NUMERIC)


# --- cleaning queries ----------------------------------------------------

def exam_mode_impute(spark: SparkSession, base: str) -> DataFrame:
    return clean.mode_values(canonical_rows(load(spark, base)), IMPUTE_COLS)


def exam_iqr_fences(spark: SparkSession, base: str) -> DataFrame:
    return clean.iqr_fences(canonical_rows(load(spark, base)), EXAM_NUMERIC)


def exam_approx_fences(spark: SparkSession, base: str) -> DataFrame:
    return clean.approx_fences(canonical_rows(load(spark, base)), EXAM_NUMERIC)


def _cap_fences(rows: DataFrame) -> dict[str, tuple[float, float]]:
    return clean.fence_dict(clean.iqr_fences(rows, CAP_COLS))


def exam_outlier_values(spark: SparkSession, base: str) -> DataFrame:
    rows = canonical_rows(load(spark, base))
    return clean.outlier_values(rows, _cap_fences(rows))


def exam_iqr_cap(spark: SparkSession, base: str) -> DataFrame:
    ctx = context(spark, base)
    d = clean.fill_with(ctx.rows, {c: v for c, v in ctx.prep.modes.items() if v is not None})
    return clean.cap(d, ctx.prep.fences).select(KEY, *CAP_COLS)


def exam_outlier_report(spark: SparkSession, base: str) -> DataFrame:
    rows = canonical_rows(load(spark, base))
    return clean.outlier_report(rows, _cap_fences(rows))


def exam_boxplot_stats(spark: SparkSession, base: str) -> DataFrame:
    ctx = context(spark, base)
    before = clean.boxplot_stats(ctx.rows, CAP_COLS, "before")
    after = clean.boxplot_stats(clean.cap(ctx.rows, ctx.prep.fences), CAP_COLS, "after")
    return before.unionByName(after)


# --- encoding ------------------------------------------------------------

def _filled(ctx: ExamContext) -> DataFrame:
    return clean.fill_with(ctx.rows, {c: v for c, v in ctx.prep.modes.items() if v is not None})


def exam_label_encode(spark: SparkSession, base: str) -> DataFrame:
    return features.level_vocabulary(_filled(context(spark, base)), LABEL_COLS)


def exam_one_hot(spark: SparkSession, base: str) -> DataFrame:
    return features.one_hot_vocabulary(_filled(context(spark, base)), ONEHOT_COLS)


def exam_clean_encode(spark: SparkSession, base: str) -> DataFrame:
    """Write the model-ready table and return it."""
    return materialize(context(spark, base).encoded, "exam-encoded")


def exam_target_correlation(spark: SparkSession, base: str) -> DataFrame:
    enc = context(spark, base).encoded
    cols = [c for c in enc.columns if c != KEY]
    return profile.target_correlation(enc, cols, TARGET)


def exam_split(spark: SparkSession, base: str) -> DataFrame:
    return context(spark, base).split.select(KEY, "split")


def exam_standard_scale(spark: SparkSession, base: str) -> DataFrame:
    return context(spark, base).scaled.select(KEY, "split", *SCALE_COLS)


def exam_polynomial_features(spark: SparkSession, base: str, degree: int = 2) -> DataFrame:
    ctx = context(spark, base)
    return features.polynomial_long(ctx.scaled, KEY, ctx.feature_names, degree)


def exam_vif(spark: SparkSession, base: str) -> DataFrame:
    ctx = context(spark, base)
    rows = [(f, None if r is None else float(r), None if v is None else float(v))
            for f, r, v in diagnostics.vif(ctx.train_moments, ctx.feature_names)]
    schema = "feature string, r2 double, vif double"
    return spark.createDataFrame(rows, schema)


# --- fits ----------------------------------------------------------------

def exam_ols_fit(spark: SparkSession, base: str) -> DataFrame:
    ctx = context(spark, base)
    return regression.coefficient_table(spark, ctx.feature_names, *ctx.ols)


def exam_ridge_fit(spark: SparkSession, base: str, alpha: float | None = None) -> DataFrame:
    ctx = context(spark, base)
    a = ctx.ridge_alpha if alpha is None else alpha
    b, w = regression.solve_ridge(ctx.train_moments, a)
    return regression.coefficient_table(spark, ctx.feature_names, b, w, alpha=float(a))


def exam_ridge_loo_cv(spark: SparkSession, base: str) -> DataFrame:
    ctx = context(spark, base)
    chosen = ctx.ridge_alpha
    rows = [(float(a), r, a == chosen) for a, r in ctx.loo_scores]
    return spark.createDataFrame(rows, "alpha double, loo_r2 double, chosen boolean")


def exam_ridge_kfold_scores(spark: SparkSession, base: str) -> DataFrame:
    ctx = context(spark, base)
    folds = ctx.fold_moments
    total = sum(folds.values(), regression.Moments(np.zeros_like(next(iter(folds.values())).M)))
    rows = []
    for a in RIDGE_ALPHAS:
        scores = []
        for _, mf in sorted(folds.items()):
            b, w = regression.solve_ridge(total - mf, a)
            scores.append(regression.r2_from(mf, b, w))
        valid = [s for s in scores if s is not None]
        rows.append((float(a), float(np.mean(valid)) if valid else None,
                     min(valid) if valid else None, max(valid) if valid else None))
    return spark.createDataFrame(rows, "alpha double, mean_r2 double, min_r2 double, max_r2 double")


def exam_lasso_cv(spark: SparkSession, base: str) -> DataFrame:
    ctx = context(spark, base)
    a, b, w = ctx.lasso
    return regression.coefficient_table(spark, ctx.feature_names, b, w, alpha=float(a))


def _prediction_rows(df: DataFrame, pred: str) -> DataFrame:
    return df.select(
        KEY, "split", F.col(TARGET).alias("actual"), F.col(pred).alias("predicted"),
        (F.col(TARGET) - F.col(pred)).alias("residual"),
    )


def exam_predict(spark: SparkSession, base: str) -> DataFrame:
    ctx = context(spark, base)
    d = ctx.scaled.withColumn("_p", regression.linear_predictor(ctx.feature_names, *ctx.ols))
    return _prediction_rows(d, "_p")


def exam_polynomial_regression(spark: SparkSession, base: str) -> DataFrame:
    ctx = context(spark, base)
    d = regression.predict(ctx.scaled, ctx.feature_names, 2, *ctx.poly2, out="_p")
    return _prediction_rows(d, "_p")


def exam_regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    return regression.regression_metrics(exam_predict(spark, base), "actual", "predicted", ["split"])


def exam_holdout_evaluation(spark: SparkSession, base: str) -> DataFrame:
    ctx = context(spark, base)
    test = ctx.scaled.filter(F.col("split") == "test")
    d = test.withColumn("linear", regression.linear_predictor(ctx.feature_names, *ctx.ols))
    d = regression.predict(d, ctx.feature_names, 2, *ctx.poly2, out="poly2")
    long = d.select(TARGET, F.explode(F.array(
        F.struct(F.lit("linear").alias("model"), F.col("linear").alias("pred")),
        F.struct(F.lit("poly2").alias("model"), F.col("poly2").alias("pred")),
    )).alias("m")).select(TARGET, "m.model", "m.pred")
    return regression.regression_metrics(long, TARGET, "pred", ["model"])


def exam_degree_sweep(spark: SparkSession, base: str, degrees: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Size and validation fit of each degree; any degree can be asked for."""
    ctx = context(spark, base)
    names = ctx.feature_names
    valid = ctx.scaled.filter(F.col("split") == "valid")
    rows = []
    for d in degrees:
        b, w = regression.least_squares(ctx.train, names, TARGET, d)
        scored = regression.predict(valid, names, d, b, w, "_p")
        met = regression.regression_metrics(scored, TARGET, "_p", []).first()
        rows.append((int(d), regression.n_terms(len(names), d), met["r2"] if met else None,
                     met["rmse"] if met else None))
    return spark.createDataFrame(rows, "degree int, n_features int, valid_r2 double, valid_rmse double")


def exam_model_comparison(ctx: ExamContext) -> DataFrame:
    """One row per model with validation and test scores; ``best`` marks the
    highest validation R^2."""
    spark = ctx.spark
    held = ctx.model_predictions(ctx.scaled.filter(F.col("split").isin("valid", "test")))
    models = ["linear", "ridge", "lasso", "poly2"]
    long = held.select("split", TARGET, F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"p_{m}").alias("pred")) for m in models
    ])).alias("m")).select("split", TARGET, "m.model", "m.pred")
    met = regression.regression_metrics(long, TARGET, "pred", ["model", "split"])
    wide = met.groupBy("model").pivot("split", ["valid", "test"]).agg(
        F.first("r2").alias("r2"), F.first("rmse").alias("rmse"), F.first("mae").alias("mae"))
    meta = spark.createDataFrame([
        ("linear", None, len(ctx.feature_names)),
        ("ridge", float(ctx.ridge_alpha), len(ctx.feature_names)),
        ("lasso", float(ctx.lasso[0]), len(ctx.feature_names)),
        ("poly2", None, regression.n_terms(len(ctx.feature_names), 2)),
    ], "model string, alpha double, n_features int")
    out = meta.join(wide, "model", "left").select(
        "model", "alpha", "n_features",
        F.col("valid_r2"), F.col("valid_rmse"), F.col("valid_mae"),
        F.col("test_r2"), F.col("test_rmse"), F.col("test_mae"),
    )
    # Four model rows: the best score is a window over them.
    from pyspark.sql import Window
    out = out.withColumn("_b", F.max("valid_r2").over(Window.partitionBy()))
    return out.withColumn("best", F.coalesce(F.col("valid_r2") == F.col("_b"), F.lit(False))).drop("_b")


def exam_model_training(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Fit all models; with ``out_dir``, also write the split assignment,
    the fitted state and the comparison table there."""
    from sparkfolio.session import scratch_path
    ctx = context(spark, base)
    out_dir = out_dir or scratch_path(spark, "exam-models")
    save_state(ctx, out_dir)
    ctx.split.select(KEY, "split").write.mode("overwrite").parquet(f"{out_dir}/split")
    exam_model_comparison(ctx).write.mode("overwrite").parquet(f"{out_dir}/comparison")
    return spark.read.parquet(f"{out_dir}/comparison")


# --- saved state and scoring ---------------------------------------------

def save_state(ctx: ExamContext, out_dir: str) -> None:
    """Write modes, fences, vocabularies, scaler and each model's penalty
    and coefficients as small Parquet tables under ``out_dir``."""
    spark = ctx.spark
    p = ctx.prep
    spark.createDataFrame([(c, v) for c, v in p.modes.items()], "column string, mode string") \
        .write.mode("overwrite").parquet(f"{out_dir}/modes")
    spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in p.fences.items()],
                          "column string, lower double, upper double").write.mode("overwrite").parquet(f"{out_dir}/fences")
    vocab = [(c, "label", lv) for c, lvs in p.labels.items() for lv in lvs]
    vocab += [(c, "dummy", lv) for c, lvs in p.dummies.items() for lv in lvs]
    spark.createDataFrame(vocab, "column string, kind string, level string") \
        .write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    spark.createDataFrame([(c, m, s) for c, (m, s) in ctx.scaler.items()],
                          "column string, mean double, std double").write.mode("overwrite").parquet(f"{out_dir}/scaler")
    lasso_alpha, *lasso = ctx.lasso
    models = {"linear": (ctx.ols, 1, 0.0), "poly2": (ctx.poly2, 2, 0.0), "lasso": (lasso, 1, float(lasso_alpha)),
              "ridge": (regression.solve_ridge(ctx.train_moments, ctx.ridge_alpha), 1, float(ctx.ridge_alpha))}
    tables = [regression.coefficient_table(spark, ctx.feature_names, b, w, degree=degree, alpha=alpha).withColumn("model", F.lit(name))
              for name, ((b, w), degree, alpha) in models.items()]
    reduce(DataFrame.unionByName, tables).write.mode("overwrite").parquet(f"{out_dir}/coefficients")


@dataclass
class SavedModel:
    prep: Preparation
    scaler: dict[str, tuple[float, float]]
    intercept: float
    coefficients: list[float]


def load_state(spark: SparkSession, out_dir: str, model: str = "poly2") -> SavedModel:
    modes = {r["column"]: r["mode"] for r in spark.read.parquet(f"{out_dir}/modes").collect()}
    fences = {r["column"]: (r["lower"], r["upper"]) for r in spark.read.parquet(f"{out_dir}/fences").collect()}
    labels: dict[str, list[str]] = {c: [] for c in LABEL_COLS}
    dummies: dict[str, list[str]] = {c: [] for c in ONEHOT_COLS}
    for r in spark.read.parquet(f"{out_dir}/vocabulary").collect():
        (labels if r["kind"] == "label" else dummies)[r["column"]].append(r["level"])
    scaler = {r["column"]: (r["mean"], r["std"]) for r in spark.read.parquet(f"{out_dir}/scaler").collect()}
    prep = Preparation(modes, fences, labels, dummies)
    degree = 2 if model == "poly2" else 1
    names = ["intercept"] + [regression.term_name(prep.feature_names, t)
                             for t in regression.poly_terms(len(prep.feature_names), degree)]
    coef = {r["term"]: r["coefficient"] for r in
            spark.read.parquet(f"{out_dir}/coefficients").filter(F.col("model") == model).collect()}
    return SavedModel(prep, scaler, coef[names[0]], [coef[n] for n in names[1:]])


def score_with_state(raw: DataFrame, state: SavedModel, degree: int = 2) -> DataFrame:
    """Fill, cap, encode, scale and expand with saved state only; unknown
    levels encode as null, which makes the prediction null."""
    enc = encode(canonical_rows(raw), state.prep)
    names = state.prep.feature_names
    scaled = features.apply_scaler(enc, state.scaler).select(KEY, *names)
    complete = F.lit(True)
    for c in names:
        complete = complete & F.col(c).isNotNull()
    known = scaled.filter(complete).withColumns({c: F.col(c).cast("double") for c in names})
    scored = regression.predict(known, names, degree, state.intercept, state.coefficients, out="predicted")
    missing = scaled.filter(~complete).select(KEY, F.lit(None).cast("double").alias("predicted"))
    return scored.select(KEY, F.col("predicted").cast("double")).unionByName(missing)


def exam_intake_scoring(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Write the linear, ridge and lasso predictions of newly arrived
    records, from saved preparation and models only. Without ``state_dir``
    the models are first trained on the exam records and saved."""
    if state_dir is None:
        state_dir = scratch_path(spark, "exam-model")
        save_state(context(spark, base), state_dir)
    intake = read_table(spark, base, "exam_intake")
    scored = [score_with_state(intake, load_state(spark, state_dir, m), degree=1).select(KEY, F.lit(m).alias("model"), "predicted")
              for m in ("linear", "ridge", "lasso")]
    return materialize(reduce(DataFrame.union, scored), "intake-scores")


def exam_score_scoring(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Score every record with a saved degree-2 model. Without ``state_dir``
    the model is trained on the same table first and saved to the shared
    folder, then loaded back, so scoring never sees fitting statistics."""
    from sparkfolio.session import scratch_path
    if state_dir is None:
        state_dir = scratch_path(spark, "exam-model")
        ctx = context(spark, base)
        save_state(ctx, state_dir)
    return materialize(score_with_state(load(spark, base), load_state(spark, state_dir, "poly2")), "exam-scores")


# --- residual diagnostics ------------------------------------------------

def _valid_residuals(ctx: ExamContext) -> DataFrame:
    return ctx.valid_residuals


def exam_residual_histogram(spark: SparkSession, base: str) -> DataFrame:
    res = _valid_residuals(context(spark, base))
    long = res.select(F.col("model").alias("column"), F.col("e").alias("value"))
    return profile.equal_width_histogram(long, bins=30).withColumnRenamed("column", "model")


def exam_qq_points(spark: SparkSession, base: str) -> DataFrame:
    res = _valid_residuals(context(spark, base))
    out = None
    for model in ("linear", "poly2"):
        r = res.filter(F.col("model") == model)
        n = r.count()
        pts = diagnostics.qq_points(diagnostics.sorted_ranks(r, "e", KEY), "e", n)
        pts = pts.select(F.lit(model).alias("model"), *pts.columns)
        out = pts if out is None else out.unionByName(pts)
    return out


def exam_residual_diagnostics(spark: SparkSession, base: str, shapiro_max_n: int = 5000) -> DataFrame:
    ctx = context(spark, base)
    res = _valid_residuals(ctx)
    valid = ctx.scaled.filter(F.col("split") == "valid")
    rows = []
    for model, degree in (("linear", 1), ("poly2", 2)):
        r = res.filter(F.col("model") == model)
        dw, n = diagnostics.durbin_watson(r, "e", "_hb", ["_h", KEY])
        bp = diagnostics.breusch_pagan(valid, ctx.feature_names, TARGET, degree)
        w, p = diagnostics.shapiro_wilk(diagnostics.sorted_ranks(r, "e", KEY), "e", n)
        if n > shapiro_max_n:
            p = None
        rows.append((model, int(n), dw, diagnostics.dw_verdict(dw), bp["bp_lm"], bp["bp_lm_p"],
                     bp["bp_f"], bp["bp_f_p"], w, p, (p > 0.05) if p is not None else None))
    schema = ("model string, n bigint, durbin_watson double, dw_verdict string, bp_lm double, "
              "bp_lm_p double, bp_f double, bp_f_p double, shapiro_w double, shapiro_p double, normal boolean")
    return spark.createDataFrame(rows, schema)


# --- ingestion -----------------------------------------------------------

def checks() -> list[tuple[str, str, Column]]:
    """(column, reason, condition that fails) in the order of checking."""
    out = []
    for c in EXAM_NUMERIC:
        out += [(c, "missing", F.col(c).isNull()), (c, "negative", F.col(c) < 0)]
    out.append(("Attendance", "above_100", F.col("Attendance") > 100))
    for c in CATEGORY_COLS:
        if c not in NULLABLE_CATEGORIES:
            out.append((c, "missing", F.col(c).isNull()))
        out.append((c, "unknown_level", ~levels_lookup(F.col(c), CATEGORY_LEVELS[c]).isin(*CATEGORY_LEVELS[c])))
    return out


def validate(raw: DataFrame) -> DataFrame:
    """Add the first failed check as failed_column, reason and value (as
    text); all are null for a valid row."""
    failed = F.coalesce(*(F.when(bad, F.struct(F.lit(c).alias("failed_column"), F.lit(reason).alias("reason"),
                                               F.col(c).cast("string").alias("value"))) for c, reason, bad in checks()))
    return raw.withColumn("_failed", failed).select(*raw.columns, "_failed.*")


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per record_id; valid rows with listed
    category spellings, invalid rows with their reason."""
    checked = validate(raw.dropDuplicates([KEY]))
    good = checked.filter(F.col("reason").isNull())
    good = good.withColumns({c: levels_lookup(F.col(c), CATEGORY_LEVELS[c]) for c in CATEGORY_COLS})
    return good.select(*raw.columns), checked.filter(F.col("reason").isNotNull())


def exam_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw records and overwrite ``clean`` and ``quarantine`` under
    ``out_dir`` (a fresh shared folder by default); a re-run on the same
    input gives the same tables."""
    from sparkfolio.session import scratch_path
    out_dir = out_dir or scratch_path(spark, "exam-ingest")
    good, bad = ingest(load(spark, base))
    good.write.mode("overwrite").parquet(f"{out_dir}/clean")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean")


def exam_ingest_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records of both exam tables with the first failed check."""
    of = lambda table: ingest(read_table(spark, base, table))[1].select(
        F.lit(table).alias("source"), "record_id", "failed_column", "reason", "value")
    return of("exam_records").union(of("exam_intake"))


def exam_select_numeric(spark: SparkSession, base: str) -> DataFrame:
    """The numeric columns of the stored exam records."""
    return profile.select_numeric(spark.read.parquet(table_path(base, "exam_records")))


# --- reference SQL (DuckDB, tables registered as views under their names) ---

_NUMERIC_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS x FROM exam_records" for c in EXAM_NUMERIC)

DESCRIBE_SQL = f"""
SELECT "column", count(x)::BIGINT AS count, avg(x) AS mean,
  CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM ({_NUMERIC_UNION}) GROUP BY "column"
"""

_DEDUP_NUMERIC_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS x FROM (SELECT DISTINCT ON (record_id) * FROM exam_records)"
    for c in EXAM_NUMERIC)

IQR_FENCES_SQL = f"""
SELECT "column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT "column", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM ({_DEDUP_NUMERIC_UNION}) GROUP BY "column")
"""
