"""Laws the house-price models must satisfy on the sf0.01 tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureflow.plans import houses


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return houses.read_houses(spark, sf001).cache()


def _arrays(df, cols):
    rows = df.select(*cols).collect()
    return [np.array([r[i] for r in rows], dtype=float) for i in range(len(cols))]


def test_baseline_train_residuals_satisfy_normal_equations(raw):
    pred = houses.variant_predictions(raw, "baseline")
    feats = houses.complete_rows(houses.typed(raw), (*houses.BASELINE_FIELDS, houses.LABEL))
    feats = feats.withColumn("side", houses.side_of("id")).where(F.col("side") == "train")
    # Rows sharing an id are copies, so one feature row per id lines up with every prediction.
    one_per_id = feats.select("id", *houses.BASELINE_FIELDS).dropDuplicates(["id"])
    joined = pred.where(F.col("side") == "train").join(one_per_id, "id")
    label, p, *xs = _arrays(joined, ["label", "prediction", *houses.BASELINE_FIELDS])
    res = label - p
    assert abs(res.sum()) < 1e-6 * np.abs(label).sum()
    for x in xs:
        assert abs((res * (x - x.mean())).sum()) < 1e-6 * np.sqrt((res**2).sum() * ((x - x.mean()) ** 2).sum())


def test_coefficients_match_numpy(spark, raw):
    kept = houses.complete_rows(houses.typed(raw), (*houses.BASELINE_FIELDS, houses.LABEL))
    *xs, y = _arrays(kept, [*houses.BASELINE_FIELDS, houses.LABEL])
    design = np.column_stack([np.ones(len(y)), *xs])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r["term"]: r["coefficient"] for r in houses.least_squares_coefficients(spark, raw).collect()}
    assert np.allclose([got["intercept"], *[got[f] for f in houses.BASELINE_FIELDS]], coef, rtol=1e-7)


def test_variant_laws(raw):
    cmp = {r["variant"]: r for r in houses.variant_comparison(raw).collect()}
    assert set(cmp) == set(houses.VARIANTS)
    assert abs(cmp["scaled"]["train_rmse"] - cmp["numeric"]["train_rmse"]) < 1e-6 * cmp["numeric"]["train_rmse"]
    assert abs(cmp["scaled"]["test_rmse"] - cmp["numeric"]["test_rmse"]) < 1e-6 * cmp["numeric"]["test_rmse"]
    assert cmp["bucketized"]["train_rmse"] <= cmp["numeric"]["train_rmse"] * (1 + 1e-9)
    assert cmp["all_features"]["train_rmse"] <= cmp["one_hot"]["train_rmse"] * (1 + 1e-9)
    share = cmp["baseline"]["n_train"] / (cmp["baseline"]["n_train"] + cmp["baseline"]["n_test"])
    assert 0.65 < share < 0.75


def test_penalty_sweep_is_monotone(spark, raw):
    rows = sorted(houses.penalty_sweep(spark, raw).collect(), key=lambda r: r["penalty"])
    train = [r["train_rmse"] for r in rows]
    assert all(b >= a * (1 - 1e-12) for a, b in zip(train, train[1:]))
    numeric = houses.variant_predictions(raw, "numeric").where(F.col("side") == "train")
    label, p = _arrays(numeric, ["label", "prediction"])
    assert abs(np.sqrt(np.mean((label - p) ** 2)) - train[0]) < 1e-6 * train[0]


def test_iterative_fit_reaches_the_optimum(spark, raw):
    it = houses.one_hot_iterative(spark, raw).first()
    moments = houses.one_hot_moments(spark, raw)
    direct = houses.regression.solve(moments)
    assert it["iterations"] <= 1000 and it["n_rows"] == int(moments.n)
    assert abs(it["train_rmse"] - direct.train_rmse) <= 1e-4 * direct.train_rmse


def test_training_summary_and_ridge(spark, raw):
    s = houses.training_summary(spark, raw).first()
    numeric = houses.complete_rows(houses.typed(raw), (*houses.NUMERIC_FIELDS, houses.LABEL))
    assert s["n_rows"] == numeric.count() and 0 < s["r2"] < 1 and s["iterations"] == 0
    ridge = {r["term"]: r["coefficient"] for r in houses.ridge_coefficients(spark, raw).collect()}
    assert len(ridge) == 28


def test_selected_variant_uses_twenty_fields(spark, raw):
    chosen = houses.chi_square_selected(spark, raw).collect()
    scores = {r["feature"]: r["p_value"] for r in houses.chi_square(spark, raw).collect()}
    assert len(chosen) == 20
    worst_in = max(r["p_value"] for r in chosen)
    assert all(p >= worst_in for f, p in scores.items() if f not in {r["feature"] for r in chosen})


def test_one_hot_positions_of_a_field_with_many_levels(spark):
    # Made-up rows: one field differs in every row, the others have a single level.
    n = 60_000
    same = {f: F.lit("x") for f in houses.CATEGORICAL_FIELDS}
    rows = spark.range(n).select(F.format_string("%05d", "id").alias("id")).withColumns(same)
    found = houses.one_hot_positions(rows.withColumn("neighborhood", F.col("id")))
    right = (F.col("level_index") == F.col("id").cast("int")) & (F.col("width") == n - 1)
    got = found.agg(F.count("*"), F.count_if(right), F.count("hot_position"), F.min("field"), F.max("field")).first()
    assert tuple(got) == (n, n, n - 1, "neighborhood", "neighborhood")


def test_models_without_kept_rows(spark, odd):
    # In the odd table no row has all 27 numbers, the label and all 52 categories.
    raw = houses.read_houses(spark, odd)
    assert houses.all_feature_vectors(raw).count() == 0
    fit = houses.one_hot_iterative(spark, raw).first()
    assert fit["n_rows"] == 0 and fit["train_rmse"] is None
    cmp = {r["variant"]: r for r in houses.variant_comparison(raw).collect()}
    assert set(cmp) == set(houses.VARIANTS)
    assert cmp["one_hot"]["n_train"] == 0 and cmp["one_hot"]["train_rmse"] is None
    assert cmp["baseline"]["n_train"] > 0


@pytest.mark.parametrize("variant", houses.VARIANTS)
def test_both_errors_are_written(spark, sf001, scratch, variant):
    """Training and held-out RMSE of every variant, against its own predictions."""
    raw = houses.read_houses(spark, sf001)
    raw.coalesce(1).write.option("header", True).csv(f"{scratch}/houses")
    rows = houses.house_price_from_csv(spark, f"{scratch}/houses", variant, f"{scratch}/errors").collect()
    errors = {r["side"]: (r["n_rows"], r["rmse"]) for r in spark.read.parquet(f"{scratch}/errors").collect()}
    assert set(errors) == {"train", "test"}
    for side, (n_rows, rmse) in errors.items():
        missed = [(r["label"] - r["prediction"]) ** 2 for r in rows if r["side"] == side]
        assert n_rows == len(missed) and rmse == pytest.approx((sum(missed) / n_rows) ** 0.5)
