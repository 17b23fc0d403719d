"""Pearson's chi-square independence test, computed as a distributed aggregation.

For a field X and label Y with contingency counts o(x, y), row totals r(x), column
totals c(y) and n rows, the statistic sum((o - e)^2 / e) with e = r c / n over all
cells equals ``n * sum(o^2 / (r c)) - n`` over the non-empty cells only. So the
test needs the non-empty cells (one group-by over the unpivoted fields), the two
margins, and a sum - the empty cells of a table that may be
(distinct values x distinct labels) large are never built.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EPS = 1e-17
_MAX_TERMS = 100_000_000


def _log_prefactor(a: float, x: float) -> float:
    """log(x^a e^-x / Gamma(a)), accurate for large a via a log1p form."""
    if a < 30.0:
        return a * math.log(x) - x - math.lgamma(a)
    t = (x - a) / a
    # Stirling series remainder of log Gamma(a).
    corr = 1.0 / (12.0 * a) - 1.0 / (360.0 * a**3) + 1.0 / (1260.0 * a**5)
    return -a * (t - math.log1p(t)) + 0.5 * math.log(a) - 0.5 * math.log(2.0 * math.pi) - corr


def upper_gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(_MAX_TERMS):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        else:
            raise ArithmeticError(f"the series for Q({a}, {x}) did not converge")
        return max(0.0, 1.0 - total * math.exp(_log_prefactor(a, x)))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_TERMS):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    else:
        raise ArithmeticError(f"the fraction for Q({a}, {x}) did not converge")
    return min(1.0, math.exp(_log_prefactor(a, x)) * h)


def chi2_sf(statistic: float, dof: float) -> float:
    """Upper-tail probability of a chi-square variable; 1.0 when there is no freedom."""
    if statistic is None or dof is None or math.isnan(statistic):
        return float("nan")
    if dof <= 0:
        return 1.0
    return upper_gamma_q(dof / 2.0, statistic / 2.0)


def chi_square_statistics(df: DataFrame, fields: Sequence[str], label: str) -> DataFrame:
    """``feature, statistic, dof`` for each field against ``label`` (lazy).

    ``df`` holds complete rows (no NULL in the fields or the label); every distinct
    value of a field and of the label is a category.
    """
    long = df.select(F.col(label).alias("_y"), *fields).unpivot(["_y"], list(fields), "feature", "value")
    cells = long.groupBy("feature", "value", "_y").agg(F.count(F.lit(1)).cast("double").alias("o"))
    labels = df.groupBy(F.col(label).alias("_y")).agg(F.count(F.lit(1)).alias("c"))
    share = F.col("o") / F.col("c")
    per_value = cells.join(labels, "_y").groupBy("feature", "value").agg(
        F.sum("o").alias("r"), F.sum(F.col("o") * share).alias("t"), F.sum(share).alias("l")
    )
    # Rows are complete, so a label's shares over all values of a field add up to one.
    per_field = per_value.groupBy("feature").agg(
        F.sum(F.col("t") / F.col("r")).alias("s"),
        F.sum("r").alias("n"),
        F.count(F.lit(1)).alias("n_values"),
        F.round(F.sum("l")).alias("n_labels"),
    )
    return per_field.select(
        "feature",
        (F.col("n") * F.col("s") - F.col("n")).alias("statistic"),
        ((F.col("n_values") - 1) * (F.col("n_labels") - 1)).cast("bigint").alias("dof"),
    )


def chi_square_rows(df: DataFrame, fields: Sequence[str], label: str) -> list[dict]:
    """Statistics with p-values, one dict per field.

    The statistics table has one row per field, so the upper-tail probabilities are
    evaluated on the driver after a bounded collect.
    """
    rows = chi_square_statistics(df, fields, label).collect()
    return [
        {
            "feature": r["feature"],
            "statistic": float(r["statistic"]),
            "dof": int(r["dof"]),
            "p_value": chi2_sf(float(r["statistic"]), float(r["dof"])),
        }
        for r in rows
    ]


def chi_square_scores(spark: SparkSession, df: DataFrame, fields: Sequence[str], label: str) -> DataFrame:
    """``feature, statistic, dof, p_value`` for each field against ``label``."""
    rows = [(r["feature"], r["statistic"], r["dof"], r["p_value"]) for r in chi_square_rows(df, fields, label)]
    return spark.createDataFrame(rows, "feature string, statistic double, dof bigint, p_value double")


def wilson_hilferty(statistic: float, dof: float) -> float:
    """Normal score of a chi-square value; orders fields whose p-values underflow."""
    if dof <= 0:
        return float("-inf")
    k = 2.0 / (9.0 * dof)
    return ((statistic / dof) ** (1.0 / 3.0) - 1.0 + k) / math.sqrt(k)


def select_top_rows(rows, fields: Sequence[str], k: int) -> list[str]:
    """The ``k`` fields with the smallest p-values, in field order.

    ``rows`` are collected scores (one per field, so bounded by the schema). Ties -
    p-values that underflow to 0 are common on large data - go to the larger
    Wilson-Hilferty score, then to the earlier field.
    """
    order = {f: i for i, f in enumerate(fields)}
    ranked = sorted(
        rows,
        key=lambda r: (r["p_value"], -wilson_hilferty(r["statistic"], r["dof"]), order[r["feature"]]),
    )
    chosen = {r["feature"] for r in ranked[:k]}
    return [f for f in fields if f in chosen]
