"""The four-field price model in use: how far it misses, and prices for unsold houses.

Errors come from five-fold cross-validation. One pass sums what a fit needs for each fold; the
sums of the other folds are the total less its own, so five fits cost no further pass.

Estimates come from a model saved to shared storage, which any later run can load.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions.parsing import lenient_int
from featureflow.operators import regression
from featureflow.plans.houses import BASELINE_FIELDS, LABEL, read_houses
from featureflow.session import work_path

FOLDS = 5
INTERCEPT = "intercept"


def sized_houses(raw: DataFrame, *others: str) -> DataFrame:
    """The model's fields and the price as integers, NULL where a cell is no number."""
    return raw.select(*others, *[lenient_int(name).alias(name) for name in (*BASELINE_FIELDS, LABEL)])


def fold_of(house_id: Column | str) -> Column:
    """A fold that depends on the id alone, so copies of a house share it."""
    return (F.conv(F.substring(F.md5(F.coalesce(house_id, F.lit(""))), 1, 8), 16, 10).cast("long") % FOLDS).cast("int")


def fold_sums(houses: DataFrame) -> np.ndarray:
    """For each fold, the sums of products of all pairs of (1, fields, price)."""
    terms = [F.lit(1.0), *[F.col(name).cast("double") for name in (*BASELINE_FIELDS, LABEL)]]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    rows = houses.groupBy("fold").agg(*[F.sum(terms[i] * terms[j]) for i, j in pairs]).collect()
    sums = np.zeros((FOLDS, len(terms), len(terms)))
    for fold, *values in rows:
        for (i, j), value in zip(pairs, values, strict=True):
            sums[fold, i, j] = sums[fold, j, i] = value
    return sums


def price_of(coefficients: dict[str, float]) -> Column:
    """The model's price, NULL if a field is missing."""
    terms = [F.lit(coefficients[name]) * F.col(name) for name in BASELINE_FIELDS]
    return sum(terms, F.lit(coefficients[INTERCEPT]))


def named(fit: regression.LinearFit) -> dict[str, float]:
    values = dict(zip(BASELINE_FIELDS, map(float, fit.coefficients), strict=True))
    return values | {INTERCEPT: float(fit.intercept)}


def error_report(raw: DataFrame) -> DataFrame:
    """Errors by neighborhood and over all houses, on houses fitted on and on others."""
    houses = sized_houses(raw, "neighborhood", fold_of("id").alias("fold")).dropna(subset=[*BASELINE_FIELDS, LABEL])
    sums = fold_sums(houses)
    fits = [regression.solve(regression.moments_from_gram(sums.sum(axis=0) - own)) for own in sums]
    scored = houses.select("neighborhood", "fold", LABEL, F.array(*[price_of(named(fit)) for fit in fits]).alias("prices"))
    held_out = F.get("prices", F.col("fold"))
    squares = F.transform("prices", lambda price: (price - F.col(LABEL)) * (price - F.col(LABEL)))
    every = F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    own = F.get(squares, F.col("fold"))
    parts = scored.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("houses"),
        F.sum(F.col(LABEL).cast("double")).alias("price"),
        F.sum(held_out).alias("prediction"),
        F.sum(every - own).alias("train"),
        F.sum(own).alias("test"),
    )
    scopes = F.array(
        F.struct(F.lit("neighborhood").alias("scope"), F.col("neighborhood")),
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("neighborhood")),
    )
    n = F.sum("houses")
    return (
        parts.select(F.inline(scopes), "houses", "price", "prediction", "train", "test")
        .groupBy("scope", "neighborhood")
        .agg(
            n.alias("houses"),
            (F.sum("price") / n).alias("mean_price"),
            (F.sum("prediction") / n).alias("mean_prediction"),
            F.sqrt(F.sum("train") / (n * (FOLDS - 1))).alias("train_rmse"),
            F.sqrt(F.sum("test") / n).alias("test_rmse"),
        )
    )


def save_price_model(raw: DataFrame, path: str) -> None:
    """Fit on all houses with a price and write the model's coefficients to ``path``."""
    houses = sized_houses(raw, F.lit(0).alias("fold")).dropna()
    fit = regression.solve(regression.moments_from_gram(fold_sums(houses)[0]))
    regression.coefficient_table(raw.sparkSession, BASELINE_FIELDS, fit).coalesce(1).write.parquet(path)


def load_price_model(spark: SparkSession, path: str) -> dict[str, float]:
    return {row["term"]: row["coefficient"] for row in spark.read.parquet(path).collect()}


def estimate_prices(raw: DataFrame, model: dict[str, float]) -> DataFrame:
    """``id, estimate`` for each house without a price, copies counting once."""
    unsold = sized_houses(raw, "id").where(F.col(LABEL).isNull()).dropDuplicates(["id"])
    return unsold.select("id", price_of(model).alias("estimate"))


def house_price_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_report(read_houses(spark, tables_dir))


def house_price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates by a model that is saved and loaded again, as a later run would."""
    path = work_path(spark, "price_model")
    raw = read_houses(spark, tables_dir)
    save_price_model(raw, path)
    return estimate_prices(raw, load_price_model(spark, path))
