"""Linear regression from distributed sufficient statistics.

A fit makes one pass over its rows: every row becomes the sparse vector
``[1, x..., y]`` and the executors tree-aggregate its Gram matrix (the packed upper
triangle of sum(v v^T)). One-hot blocks stay sparse, so a row costs nnz^2, not d^2.
The driver receives a (d+2)^2 matrix - bounded by the feature count, never by the
row count - and solves the centred normal equations:

* least squares: minimum-norm solution through the eigen-decomposition of the
  standardised covariance, so collinear features (sums of other fields, complete
  one-hot blocks) still give the exact least-squares fitted values;
* ridge: ``(C + (lambda / sigma_y) diag(C)) w = cov(X, y)``, the L2 penalty on
  standardised features and label that Spark's linear regression uses;
* conjugate gradients, when an iterative solve with an iteration count is wanted.

A penalty sweep reuses one set of statistics for every penalty. Training error
and R^2 follow from the statistics too, without another pass. Predictions are plain
column arithmetic (one map lookup per one-hot field), so scoring stays in codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.operators.features import Levels

# Relative eigenvalue cut-off below which a direction counts as collinear.
EIGEN_RCOND = 1e-9


@dataclass
class Layout:
    """Ordered feature terms: dense numeric terms, one-hot blocks, dense tail terms."""

    numeric: list[tuple[str, Column]]
    one_hot: list[Levels] = field(default_factory=list)
    tail: list[tuple[str, Column]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.one_hot = [lv for lv in self.one_hot if lv.width > 0]

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(lv.width for lv in self.one_hot) + len(self.tail)

    def as_array(self) -> Column:
        """All features as one array<double>, in layout order."""
        parts = [F.array(*[e.cast("double") for _, e in self.numeric])]
        parts += [lv.block() for lv in self.one_hot]
        if self.tail:
            parts.append(F.array(*[e.cast("double") for _, e in self.tail]))
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    def gram_vectors(self, df: DataFrame, label: Column) -> DataFrame:
        """One sparse-when-useful ``ml`` vector ``[1, x..., y]`` per row."""
        from pyspark.ml.feature import OneHotEncoder, VectorAssembler

        cols = [F.lit(1.0).alias("_one")]
        cols += [e.cast("double").alias(f"_n{i}") for i, (_, e) in enumerate(self.numeric)]
        for j, lv in enumerate(self.one_hot):
            # Declaring the level count up front lets the encoder skip its sizing pass.
            meta = {"ml_attr": {"type": "nominal", "num_vals": len(lv.levels), "name": f"_i{j}"}}
            cols.append(lv.index().cast("double").alias(f"_i{j}", metadata=meta))
        cols += [e.cast("double").alias(f"_t{i}") for i, (_, e) in enumerate(self.tail)]
        cols.append(label.cast("double").alias("_y"))
        rows = df.select(*cols)
        inputs = ["_one", *[f"_n{i}" for i in range(len(self.numeric))]]
        if self.one_hot:
            ins = [f"_i{j}" for j in range(len(self.one_hot))]
            outs = [f"_o{j}" for j in range(len(self.one_hot))]
            rows = OneHotEncoder(inputCols=ins, outputCols=outs, dropLast=True).fit(rows).transform(rows)
            inputs += outs
        inputs += [f"_t{i}" for i in range(len(self.tail))] + ["_y"]
        return VectorAssembler(inputCols=inputs, outputCol="_v").transform(rows).select("_v")

    def linear_expr(self, coef: np.ndarray, intercept: float) -> Column:
        """intercept + w . x as column arithmetic."""
        expr = F.lit(float(intercept))
        pos = 0
        for _, e in self.numeric:
            if coef[pos] != 0.0:
                expr = expr + F.lit(float(coef[pos])) * e.cast("double")
            pos += 1
        for lv in self.one_hot:
            # Coefficient by level index; the last level (index = width) adds nothing.
            weights = F.array(*[F.lit(float(c)) for c in coef[pos : pos + lv.width]])
            pos += lv.width
            lookup = F.try_element_at(weights, lv.index().cast("int") + 1)
            expr = expr + F.coalesce(lookup, F.lit(0.0))
        for _, e in self.tail:
            if coef[pos] != 0.0:
                expr = expr + F.lit(float(coef[pos])) * e.cast("double")
            pos += 1
        return expr


@dataclass
class Moments:
    """Centred first and second moments of features and label (population form)."""

    n: float
    mean: np.ndarray
    y_mean: float
    cov: np.ndarray
    cov_xy: np.ndarray
    var_y: float


def moments_from_gram(g: np.ndarray) -> Moments:
    """Centred moments; with no rows every statistic of the label is NaN."""
    n = g[0, 0]
    d = g.shape[0] - 2
    if n <= 0:
        nan = float("nan")
        return Moments(0.0, np.zeros(d), nan, np.zeros((d, d)), np.zeros(d), nan)
    mean = g[0, 1 : d + 1] / n
    y_mean = g[0, d + 1] / n
    cov = g[1 : d + 1, 1 : d + 1] / n - np.outer(mean, mean)
    cov_xy = g[1 : d + 1, d + 1] / n - mean * y_mean
    var_y = max(g[d + 1, d + 1] / n - y_mean * y_mean, 0.0)
    return Moments(n, mean, y_mean, (cov + cov.T) / 2.0, cov_xy, var_y)


def gram_matrix(vectors: DataFrame, size: int = 0) -> np.ndarray:
    """sum(v v^T) over a single-vector-column DataFrame, tree-aggregated in the JVM.

    A known vector ``size`` saves the job that would otherwise read one row to learn it.
    """
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils

    col = vectors.columns[0]
    old = MLUtils.convertVectorColumnsFromML(vectors, col)
    try:
        return RowMatrix(old, 0, size).computeGramianMatrix().toArray()
    except Exception:
        # The tree aggregation has no zero value for an empty input.
        if size and vectors.isEmpty():
            return np.zeros((size, size))
        raise


def fit_moments(df: DataFrame, layout: Layout, label: Column) -> Moments:
    return moments_from_gram(gram_matrix(layout.gram_vectors(df, label), layout.size + 2))


@dataclass
class LinearFit:
    coefficients: np.ndarray
    intercept: float
    iterations: int
    train_mse: float
    moments: Moments

    @property
    def train_rmse(self) -> float:
        if np.isnan(self.train_mse):
            return float("nan")
        return float(np.sqrt(max(self.train_mse, 0.0)))

    @property
    def r2(self) -> float:
        if self.moments.var_y == 0:
            return float("nan")
        return 1.0 - self.train_mse / self.moments.var_y


def _standardised(m: Moments):
    var = np.clip(np.diag(m.cov), 0.0, None)
    scale = np.maximum(m.mean * m.mean, 1.0)
    active = var > 1e-12 * scale
    sd = np.sqrt(var[active])
    r = m.cov[np.ix_(active, active)] / np.outer(sd, sd)
    rhs = m.cov_xy[active] / sd
    return active, sd, r, rhs


def _finish(m: Moments, active, sd, v, iterations: int) -> LinearFit:
    w = np.zeros(len(m.mean))
    w[active] = v / sd
    intercept = m.y_mean - float(m.mean @ w)
    mse = m.var_y - 2.0 * float(w @ m.cov_xy) + float(w @ m.cov @ w)
    return LinearFit(w, intercept, iterations, mse if np.isnan(mse) else max(mse, 0.0), m)


def solve(m: Moments, penalty: float = 0.0) -> LinearFit:
    """Least squares (``penalty`` 0) or ridge; zero-variance features get weight 0."""
    active, sd, r, rhs = _standardised(m)
    if r.size == 0:
        return _finish(m, active, sd, np.zeros(0), 0)
    if penalty > 0.0:
        sigma_y = np.sqrt(m.var_y)
        if sigma_y == 0.0:
            return _finish(m, active, sd, np.zeros(len(rhs)), 0)
        v = np.linalg.solve(r + (penalty / sigma_y) * np.eye(len(rhs)), rhs)
        return _finish(m, active, sd, v, 0)
    vals, vecs = np.linalg.eigh(r)
    keep = vals > EIGEN_RCOND * max(vals.max(), 0.0)
    basis = vecs[:, keep]
    v = basis @ ((basis.T @ rhs) / vals[keep])
    return _finish(m, active, sd, v, 0)


def solve_iterative(m: Moments, max_iter: int = 1000, tol: float = 1e-12) -> LinearFit:
    """Conjugate gradients on the standardised normal equations, from zero.

    Started at zero, the iterates stay in the range of the covariance, so on
    collinear features they approach the minimum-norm least-squares solution.
    """
    active, sd, r, rhs = _standardised(m)
    v = np.zeros(len(rhs))
    res = rhs.copy()
    p = res.copy()
    rr = float(res @ res)
    stop = tol * max(float(rhs @ rhs), 1e-300)
    it = 0
    while it < max_iter and rr > stop:
        rp = r @ p
        denom = float(p @ rp)
        if denom <= 0.0:
            break
        alpha = rr / denom
        v += alpha * p
        res -= alpha * rp
        rr_new = float(res @ res)
        p = res + (rr_new / rr) * p
        rr = rr_new
        it += 1
    return _finish(m, active, sd, v, it)


def held_out_rmse(test: Moments, fit: LinearFit) -> float:
    """RMSE of ``fit`` on the rows summarised by ``test``, without touching them again."""
    w = fit.coefficients
    bias = test.y_mean - fit.intercept - float(test.mean @ w)
    mse = test.var_y + bias * bias - 2.0 * float(w @ test.cov_xy) + float(w @ test.cov @ w)
    return float("nan") if np.isnan(mse) else float(np.sqrt(max(mse, 0.0)))


def coefficient_table(spark: SparkSession, names: Sequence[str], fit: LinearFit) -> DataFrame:
    rows = [(n, float(c)) for n, c in zip(names, fit.coefficients)]
    rows.append(("intercept", float(fit.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def rmse(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> Column:
    """Aggregate expression: sqrt(mean((label - prediction)^2))."""
    err = F.col(label).cast("double") - F.col(prediction)
    return F.sqrt(F.avg(err * err))
