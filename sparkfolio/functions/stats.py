"""Statistical column expressions and scalar tail probabilities.

Spark SQL has no normal quantile, so ``normal_ppf`` builds Wichura's AS241
(PPND16) rational approximation as a Column expression; it stays inside
whole-stage codegen. The scalar helpers (chi-square, F and normal tails,
Shapiro-Wilk p-value) run on the driver on single result rows only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# AS241 (Wichura 1988, PPND16) coefficients, lowest power first.
# Central region |p - 0.5| <= 0.425: numerator A, denominator B.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528544610e3]
# Intermediate tail, r = sqrt(-log(min(p, 1-p))) <= 5: numerator C, denominator D.
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
# Far tail, r > 5: numerator E, denominator F.
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    """Horner evaluation of sum(coefs[k] * x**k) as a Column."""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_ppf(p: Column) -> Column:
    """Standard normal quantile of probability column ``p`` (AS241)."""
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_c) / _poly(_B, r_c)
    r = F.sqrt(-F.log(F.when(q < 0, p).otherwise(F.lit(1.0) - p)))
    mid = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    far = _poly(_E, r - F.lit(5.0)) / _poly(_F, r - F.lit(5.0))
    tail = F.when(r <= 5, mid).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)


# --- scalar tails (driver side, single values) ---------------------------

def normal_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def continued_fraction(term: Callable[[int], tuple[float, float]]) -> float:
    """a1 / (b1 + a2 / (b2 + ...)), where ``term(k)`` gives ak and bk.

    It is evaluated from its far end, with twice as many terms each time
    until the value stays the same.
    """
    terms, before, value = 16, None, 0.0
    while value != before and terms < 1 << 18:
        terms, before, value = 2 * terms, value, 0.0
        for k in range(terms, 0, -1):
            a, b = term(k)
            value = a / (b + value)
    return value


def gamma_tail(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x)."""
    front = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:  # 1 - x^a e^-x (1/a + x/(a(a+1)) + ...), whose terms soon shrink here
        total, term, k = 0.0, 1 / a, 0
        while total + term != total:
            total, k = total + term, k + 1
            term *= x / (a + k)
        return max(0.0, 1 - front * total)
    return front * continued_fraction(lambda k: (1.0 if k == 1 else (k - 1) * (a - k + 1), x - a + 2 * k - 1))


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    return gamma_tail(df / 2, x / 2)


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):  # the fraction converges fast on the other side only
        return 1 - betainc(b, a, 1 - x)

    def term(k: int) -> tuple[float, float]:
        m, odd = divmod(k - 1, 2)
        if k == 1:
            return 1.0, 1.0
        over = (a + k - 2) * (a + k - 1)
        return (-(a + m) * (a + b + m) if odd else m * (b - m)) * x / over, 1.0

    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(log_front) / a * continued_fraction(term)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


# --- Shapiro-Wilk (Royston 1995) -----------------------------------------

# Polynomial corrections in u = 1/sqrt(n) for the two extreme weights.
SW_AN_POLY = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_AN1_POLY = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Normalising transform of log(1 - W): mean and log-sd polynomials in log(n)
# for n >= 12, and in n for 4 <= n <= 11 (with the gamma shift).
SW_MEAN_LARGE = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_LOGSD_LARGE = [-0.4803, -0.082676, 0.0030302]
SW_GAMMA_SMALL = [-2.273, 0.459]
SW_MEAN_SMALL = [0.544, -0.39978, 0.025054, -6.714e-4]
SW_LOGSD_SMALL = [1.3822, -0.77857, 0.062767, -0.0020322]


def _hpoly(coefs: list[float], x: float) -> float:
    return sum(c * x ** k for k, c in enumerate(coefs))


def shapiro_p_value(w: float, n: int) -> float | None:
    """Royston's p-value for the Shapiro-Wilk statistic W."""
    if w is None or n < 3:
        return None
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(min(w, 1.0))) - math.asin(math.sqrt(0.75)))
        return max(0.0, min(1.0, p))
    w = min(w, 1.0 - 1e-16)
    if n <= 11:
        gamma = _hpoly(SW_GAMMA_SMALL, n)
        m = _hpoly(SW_MEAN_SMALL, n)
        s = math.exp(_hpoly(SW_LOGSD_SMALL, n))
        arg = gamma - math.log1p(-w)
        if arg <= 0:
            return 0.0
        z = (-math.log(arg) - m) / s
    else:
        ln = math.log(n)
        m = _hpoly(SW_MEAN_LARGE, ln)
        s = math.exp(_hpoly(SW_LOGSD_LARGE, ln))
        z = (math.log1p(-w) - m) / s
    return normal_sf(z)
