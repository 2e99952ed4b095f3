import math
from statistics import NormalDist

from pyspark.sql import functions as F

from sparkfolio.functions import stats


def test_normal_ppf_matches_reference(spark):
    ps = [1e-10, 1e-4, 0.01, 0.025, 0.3, 0.5, 0.6, 0.975, 0.999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(stats.normal_ppf(F.col("p"))).collect()]
    for p, g in zip(ps, got):
        assert math.isclose(g, NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-12)


def test_tails():
    assert math.isclose(stats.chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(stats.chi2_sf(18.307038053275146, 10), 0.05, rel_tol=1e-9)
    # F(1, d) tail equals the two-sided t tail: t = 2.2281388519649385 at d = 10.
    assert math.isclose(stats.f_sf(2.2281388519649385 ** 2, 1, 10), 0.05, rel_tol=1e-8)
    # I_x(a, b) of whole a and b is a binomial tail.
    for a, b, x in ((2, 3, 0.4), (2, 3, 0.9), (40, 7, 0.8), (1, 1, 0.3)):
        n = a + b - 1
        tail = sum(math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1))
        assert math.isclose(stats.betainc(a, b, x), tail, rel_tol=1e-12)
    # Q(a, x) of a whole a is a Poisson tail.
    for a, x in ((1, 0.2), (5, 3.0), (5, 30.0), (60, 75.0)):
        tail = sum(math.exp(-x) * x**k / math.factorial(k) for k in range(a))
        assert math.isclose(stats.chi2_sf(2 * x, 2 * a), tail, rel_tol=1e-11)
    assert math.isclose(stats.normal_sf(1.959963984540054), 0.025, rel_tol=1e-12)


def test_shapiro_p_value_is_monotone_in_w():
    ps = [stats.shapiro_p_value(w, 200) for w in (0.90, 0.97, 0.99, 0.995)]
    assert ps == sorted(ps)
