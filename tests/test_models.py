import random

import numpy as np
import pytest

from spanlens.operators import  fits
from spanlens.operators.sampling import stratified_folds
from spanlens.plans import condition_models

FEATURES = ["a", "b"]
KEY = ["State_Code", "Structure_Number"]


@pytest.fixture(scope="module")
def separable(spark):
    # Made-up, well separated classes: the label follows the two features.
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        a, b = rnd.uniform(0, 10), rnd.uniform(0, 10)
        label = "Good" if a < 4 else ("Poor" if b > 8 else "Fair")
        rows.append((1, f"S{i:05d}", a, b, label, i % 5 == 0))
    return spark.createDataFrame(rows, "State_Code int, Structure_Number string, a double, b double, cls string, is_test boolean")


FOREST_GRID = {
    "n_estimators": [5, 10],
    "max_depth": [3, None],
    "class_weight": ["balanced", None],
    "min_samples_split": [2, 9],
    "min_samples_leaf": [1, 4],
}
BOOSTING_GRID = {
    "n_estimators": [2, 6],
    "learning_rate": [0.1, 0.3],
    "max_depth": [2],
    "scale_pos_weight": [1, 5],
    "subsample": [0.8],
    "colsample_bytree": [0.5, 1.0],
}
NETWORK_GRID = {"hidden_layers": ["8", "8,4"], "max_iter": [3, 20], "alpha": [0.01], "solver": ["adam", "sgd"]}


@pytest.fixture(scope="module")
def folded(separable):
    return stratified_folds(separable.where("not is_test"), KEY, "cls", k=3).cache()


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(500, 4)), 1)
    return x, (x[:, 0] > 0).astype(np.int64) + (x[:, 1] + rng.normal(size=500) > 1)


def test_fits_need_labelled_rows(separable):
    with pytest.raises(ValueError, match="no labelled rows"):
        fits.labelled_sample(separable.where("false"), FEATURES, "cls", ["Good"])


def test_balanced_training_rows_have_a_unique_fold_key(spark, sf, monkeypatch):
    class Stopped(Exception):
        pass

    def check_key(train, key, *args, **kwargs):
        assert "synthetic_no" in key
        assert train.groupBy(*key).count().where("count > 1").isEmpty()
        raise Stopped

    monkeypatch.setattr(condition_models, "fit_stacking", check_key)
    with pytest.raises(Stopped):
        condition_models.balanced_model_job(spark, sf)
