import math

import numpy as np

from featureflow.operators.chisq import chi2_sf, chi_square_rows, select_top_rows, upper_gamma_q


def _poisson_tail(k: int, x: float) -> float:
    # For even dof 2k, P(chi2 > x) = exp(-x/2) * sum_{i<k} (x/2)^i / i!
    h = x / 2.0
    return math.exp(-h) * sum(h**i / math.factorial(i) for i in range(k))


def test_chi2_sf_closed_forms():
    for x in [0.001, 0.5, 1.0, 3.84, 10.0, 50.0]:
        assert abs(chi2_sf(x, 1) - math.erfc(math.sqrt(x / 2))) < 1e-12
        assert abs(chi2_sf(x, 2) - math.exp(-x / 2)) < 1e-12
        for k in (2, 5, 20):
            assert abs(chi2_sf(x, 2 * k) - _poisson_tail(k, x)) < 1e-12
    assert chi2_sf(0.0, 3) == 1.0 and chi2_sf(5.0, 0) == 1.0


def test_chi2_sf_large_dof_is_monotone_and_centred():
    # Around the mean of a large-dof chi-square the tail is near one half.
    for dof in (1_000, 100_000, 1_000_000):
        p = chi2_sf(float(dof), float(dof))
        assert 0.45 < p < 0.51
        assert chi2_sf(dof * 0.9, dof) > p > chi2_sf(dof * 1.1, dof)
    assert upper_gamma_q(3.0, 1e6) == 0.0


def test_statistic_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 400
    x1 = rng.integers(0, 4, n)
    y = (x1 + rng.integers(0, 3, n)) % 5
    x2 = rng.integers(0, 6, n)
    df = spark.createDataFrame([(int(a), int(b), int(c)) for a, b, c in zip(x1, x2, y)], "x1 int, x2 int, y int")
    got = {r["feature"]: r for r in chi_square_rows(df, ["x1", "x2"], "y")}
    for name, col in (("x1", x1), ("x2", x2)):
        vals, labs = np.unique(col), np.unique(y)
        table = np.array([[np.sum((col == v) & (y == w)) for w in labs] for v in vals], dtype=float)
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / n
        stat = float(((table - expected) ** 2 / expected).sum())
        dof = (len(vals) - 1) * (len(labs) - 1)
        assert abs(got[name]["statistic"] - stat) < 1e-9 * max(1.0, stat)
        assert got[name]["dof"] == dof
        assert abs(got[name]["p_value"] - chi2_sf(stat, dof)) < 1e-12
    assert got["x1"]["p_value"] < got["x2"]["p_value"]


def test_select_top_breaks_underflow_ties_by_score():
    rows = [
        {"feature": "a", "statistic": 10.0, "dof": 10, "p_value": 0.4},
        {"feature": "b", "statistic": 5000.0, "dof": 10, "p_value": 0.0},
        {"feature": "c", "statistic": 9000.0, "dof": 10, "p_value": 0.0},
        {"feature": "d", "statistic": 30.0, "dof": 10, "p_value": 0.001},
    ]
    assert select_top_rows(rows, ["a", "b", "c", "d"], 2) == ["b", "c"]
    assert select_top_rows(rows, ["a", "b", "c", "d"], 1) == ["c"]
