import numpy as np
from pyspark.sql import functions as F

from featureflow.operators import regression
from featureflow.operators.features import Levels


def _frame(spark, x, y, names):
    rows = [tuple(float(v) for v in r) + (float(t),) for r, t in zip(x, y)]
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names) + ", y double")


def _layout(names):
    return regression.Layout([(n, F.col(n)) for n in names])


def test_least_squares_matches_numpy_with_collinear_column(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(100, 30, 300), rng.normal(5, 2, 300)
    x = np.column_stack([a, b, a + b, np.full(300, 4.0)])
    y = 3 * a - 7 * b + rng.normal(0, 5, 300) + 1000
    names = ["a", "b", "s", "k"]
    df = _frame(spark, x, y, names)
    layout = _layout(names)
    fit = regression.solve(regression.fit_moments(df, layout, F.col("y")))
    design = np.column_stack([np.ones(300), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    fitted = design @ coef
    pred = np.array([r[0] for r in df.select(layout.linear_expr(fit.coefficients, fit.intercept)).collect()])
    assert np.allclose(pred, fitted, rtol=1e-8, atol=1e-6)
    assert fit.coefficients[3] == 0.0
    assert abs(fit.train_rmse - np.sqrt(np.mean((y - fitted) ** 2))) < 1e-6


def test_ridge_solves_the_penalised_normal_equations(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(0, [1, 10, 100], (200, 3))
    y = x @ np.array([2.0, -1.0, 0.05]) + rng.normal(0, 1, 200)
    df = _frame(spark, x, y, ["a", "b", "c"])
    m = regression.fit_moments(df, _layout(["a", "b", "c"]), F.col("y"))
    lam = 0.3
    fit = regression.solve(m, lam)
    c = np.cov(x, rowvar=False, bias=True)
    cxy = np.array([np.mean((x[:, i] - x[:, i].mean()) * (y - y.mean())) for i in range(3)])
    w = np.linalg.solve(c + (lam / np.std(y)) * np.diag(np.diag(c)), cxy)
    assert np.allclose(fit.coefficients, w, rtol=1e-8)
    assert abs(fit.intercept - (y.mean() - x.mean(0) @ w)) < 1e-6


def test_iterative_solver_reaches_least_squares(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(0, 1, 500)
    x = np.column_stack([a, 2 * a, rng.normal(0, 1, 500)])
    y = a + x[:, 2] + rng.normal(0, 0.1, 500)
    df = _frame(spark, x, y, ["a", "b", "c"])
    m = regression.fit_moments(df, _layout(["a", "b", "c"]), F.col("y"))
    direct, it = regression.solve(m), regression.solve_iterative(m, max_iter=1000)
    assert 0 < it.iterations <= 1000
    assert abs(it.train_rmse - direct.train_rmse) <= 1e-6 * direct.train_rmse


def test_held_out_rmse_from_moments(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(0, 1, (400, 2))
    y = x @ np.array([1.0, 2.0]) + rng.normal(0, 1, 400)
    train, test = _frame(spark, x[:300], y[:300], ["a", "b"]), _frame(spark, x[300:], y[300:], ["a", "b"])
    layout = _layout(["a", "b"])
    fit = regression.solve(regression.fit_moments(train, layout, F.col("y")))
    got = regression.held_out_rmse(regression.fit_moments(test, layout, F.col("y")), fit)
    pred = x[300:] @ fit.coefficients + fit.intercept
    assert abs(got - np.sqrt(np.mean((y[300:] - pred) ** 2))) < 1e-8


def test_one_hot_gram_equals_dense_design(spark):
    # Made-up rows: one numeric field and one three-level category.
    rows = [(1.0, "u", 10.0), (2.0, "v", 13.0), (3.0, "u", 15.0), (4.0, "w", 30.0), (5.0, "v", 26.0), (6.0, "u", 25.0)]
    df = spark.createDataFrame(rows, "x double, c string, y double")
    layout = regression.Layout([("x", F.col("x"))], [Levels("c", ("u", "v", "w"))])
    g = regression.gram_matrix(layout.gram_vectors(df, F.col("y")))
    idx = {"u": 0, "v": 1}
    design = np.array(
        [[1.0, x, 1.0 if idx.get(c) == 0 else 0.0, 1.0 if idx.get(c) == 1 else 0.0, y] for x, c, y in rows]
    )
    assert np.allclose(g, design.T @ design)
    arr = [r[0] for r in df.select(layout.as_array()).collect()]
    assert arr[3] == [4.0, 0.0, 0.0] and arr[1] == [2.0, 0.0, 1.0]
