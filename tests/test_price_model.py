import hashlib
import random

import numpy as np
import pytest

from featureflow.plans import price_model
from featureflow.plans.houses import BASELINE_FIELDS

KIND = "id string, neighborhood string, " + ", ".join(f"{name} string" for name in (*BASELINE_FIELDS, "sale_price"))


def made_up_houses(n=120):
    r = random.Random(4)
    rows = []
    for i in range(n):
        sizes = [r.randint(50, 3000) for _ in BASELINE_FIELDS]
        price = 1000 + 7 * sizes[0] + 90 * sizes[1] + r.randint(0, 9000)
        rows.append((str(i), r.choice(["Old Town", "old town", None]), *map(str, sizes), str(price)))
    return rows


def test_errors_equal_five_separate_fits(spark):
    rows = made_up_houses()
    rows += [rows[0], ("x", "Old Town", " 7 ", "65.7", "1", "2", "NA"), ("y", "Old Town", "1e3", "1", "1", "1", "5")]
    found = {(r.scope, r.neighborhood): tuple(r)[2:] for r in price_model.error_report(spark.createDataFrame(rows, KIND)).collect()}
    kept = rows[:121]
    x = np.array([[1, *map(float, r[2:6])] for r in kept])
    y = np.array([float(r[6]) for r in kept])
    fold = np.array([int(hashlib.md5(r[0].encode()).hexdigest()[:8], 16) % 5 for r in kept])
    prices = np.stack([x @ np.linalg.lstsq(x[fold != k], y[fold != k], rcond=None)[0] for k in range(5)])
    own = prices[fold, np.arange(121)]
    square = (prices - y) ** 2
    groups = {("all", None): np.ones(121, bool)}
    groups |= {("neighborhood", name): np.array([r[1] == name for r in kept]) for name in ("Old Town", "old town", None)}
    assert found.keys() == groups.keys()
    for key, here in groups.items():
        test = (own - y)[here] ** 2
        train = (square.sum(axis=0)[here].sum() - test.sum()) / (4 * here.sum())
        assert found[key] == pytest.approx((here.sum(), y[here].mean(), own[here].mean(), train**0.5, test.mean() ** 0.5), rel=1e-6)


def test_saved_model_estimates_without_a_new_fit(spark, scratch):
    sold = made_up_houses()
    unsold = [("a", None, "100", " 200 ", "300.9", "400", "NA"), ("a", None, "100", " 200 ", "300.9", "400", "NA"),
              ("b", None, "100", "NA", "300", "400", None), ("c", None, "1", "2", "3", "4", "1e3")]
    price_model.save_price_model(spark.createDataFrame(sold + unsold, KIND), f"{scratch}/model")
    model = price_model.load_price_model(spark.newSession(), f"{scratch}/model")
    found = {r.id: r.estimate for r in price_model.estimate_prices(spark.createDataFrame(unsold, KIND), model).collect()}
    x = np.array([[1, *map(float, r[2:6])] for r in sold])
    w = np.linalg.lstsq(x, np.array([float(r[6]) for r in sold]), rcond=None)[0]
    assert found == {"a": pytest.approx(w @ [1, 100, 200, 300, 400], rel=1e-6), "b": None, "c": pytest.approx(w @ [1, 1, 2, 3, 4], rel=1e-5)}


def test_no_complete_house(spark):
    assert price_model.error_report(spark.createDataFrame([("a", None, *["NA"] * 5)], KIND)).collect() == []
