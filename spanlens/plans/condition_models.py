"""The condition-model jobs: predict Good, Fair or Poor condition from age, traffic,
temperature and precipitation, and report how well held-out structures are classified."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens import presets
from spanlens.operators import cleaning, metrics, models, tuning
from spanlens.operators.ensemble import StackedModel, fit_stacking
from spanlens.operators.features import Standardizer
from spanlens.operators.sampling import smote, stratified_folds, train_test_split
from spanlens.plans.condition_study import assets
from spanlens.storage import new_scratch_dir, stage

KEY = list(presets.STRUCTURE_KEY)
FEATURES = list(presets.MODEL_FEATURES)
COND = presets.CONDITION
CLASSES = list(presets.CONDITION_CLASSES)

# Rows per partition of the training tables: iterative fits on small tables are
# dominated by per-task overhead, large tables still spread over many tasks.
TRAIN_ROWS_PER_PARTITION = 20_000


def training_partitions(n_rows: int, rows_per_partition: int = TRAIN_ROWS_PER_PARTITION) -> int:
    return max(1, -(-n_rows // rows_per_partition))


def model_rows(spark: SparkSession, base_dir: str, upper: float | None = presets.EXTREME_LIMIT) -> DataFrame:
    """Key, the four features with missing, non-finite (and, with `upper`, over-limit) values
    replaced by the finite mean, the condition label and the seeded test flag; staged."""
    a = assets(spark, base_dir, [*FEATURES, COND]).select(*KEY, *[F.col(c).cast("double").alias(c) for c in FEATURES], COND)
    repaired = cleaning.replace_extremes(a, FEATURES, upper=upper)
    split = train_test_split(repaired, KEY, presets.TEST_FRACTION, presets.SEED)
    rows = stage(split, "model-rows")
    n = rows.count()
    return rows.repartition(training_partitions(n), *KEY)


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where(~F.col("is_test")).drop("is_test"), rows.where(F.col("is_test")).drop("is_test")


def _scored(model, test: DataFrame) -> DataFrame:
    out = model.predict_proba(test.select(*KEY, COND, *FEATURES))
    return out.select(*KEY, COND, "prediction", *[models.prob_col(c) for c in CLASSES])


def decision_tree_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of one Gini tree (depth up to 30) trained on the training rows."""
    train, test = _split(model_rows(spark, base_dir))
    return _scored(models.fit_decision_tree(train, FEATURES, COND, max_depth=30, seed=presets.SEED), test)


def random_forest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a 100-tree random forest (square-root feature sampling)."""
    train, test = _split(model_rows(spark, base_dir))
    model = models.fit_random_forest(train, FEATURES, COND, trees=100, seed=presets.SEED)
    return _scored(model, test)


def boosted_trees_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of three-class boosting: 100 rounds, depth 6, rate 0.3."""
    train, test = _split(model_rows(spark, base_dir))
    model = models.fit_boosted_trees(train, FEATURES, COND, rounds=100, max_depth=6, step=0.3, seed=presets.SEED)
    return _scored(model, test)


def mlp_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a 100-100 network (at most 1000 iterations, standardized inputs)."""
    train, test = _split(model_rows(spark, base_dir))
    model = models.fit_mlp(train, FEATURES, COND, hidden=(100, 100), max_iter=1000, seed=presets.SEED)
    return _scored(model, test)


def logistic_regression_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of multinomial logistic regression (L2, C = 1, 100 iterations)."""
    train, test = _split(model_rows(spark, base_dir))
    return _scored(models.fit_logistic(train, FEATURES, COND, max_iter=100, c=1.0), test)


def stacking_bases(mlp_iter: int = 1000) -> dict:
    """Forest (100 trees), boosting (100 rounds, depth 6, rate 0.3) and a 100-100 network."""
    return {
        "rf": partial(models.fit_random_forest, trees=100, seed=presets.SEED),
        "gbt": partial(models.fit_boosted_trees, rounds=100, max_depth=6, step=0.3, seed=presets.SEED),
        "mlp": partial(models.fit_mlp, hidden=(100, 100), max_iter=mlp_iter, seed=presets.SEED),
    }


def fit_condition_stack(
    train: DataFrame, mlp_iter: int = 1000, meta_iter: int = 100, key: list[str] = KEY
) -> StackedModel:
    return fit_stacking(
        train,
        key,
        FEATURES,
        COND,
        stacking_bases(mlp_iter),
        folds=5,
        seed=presets.SEED,
        meta_max_iter=meta_iter,
        parallelism=int(os.environ.get("SPANLENS_FIT_PARALLELISM", "8")),
    )


def stacking_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the stacked ensemble."""
    train, test = _split(model_rows(spark, base_dir))
    stack = fit_condition_stack(train)
    out = stack.predict_proba(test, [*KEY, COND, *FEATURES])
    return out.select(*KEY, COND, "prediction", *[models.prob_col(c) for c in CLASSES])


def _report(scored: DataFrame) -> DataFrame:
    return metrics.classification_report(scored, COND, "prediction", CLASSES)


def train_condition_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stack on unbalanced, unscaled training rows; report on held-out structures."""
    model, report = condition_model_job(spark, base_dir)
    return report


def condition_model_job(spark: SparkSession, base_dir: str) -> tuple[StackedModel, DataFrame]:
    """The fitted stack and its held-out classification report."""
    train, test = _split(model_rows(spark, base_dir))
    stack = fit_condition_stack(train)
    scored = stage(stack.predict_proba(test, [*KEY, COND, *FEATURES]), "condition-scores")
    return stack, _report(scored)


def predict_condition(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every model row, training and test alike, with the stack fitted on training rows."""
    rows = model_rows(spark, base_dir)
    train, _ = _split(rows)
    stack = fit_condition_stack(train)
    scored = stack.predict_proba(rows.drop("is_test"), [*KEY, *FEATURES]).select(
        *KEY, F.col("prediction").alias("predicted_condition")
    )
    path = out_path or new_scratch_dir(spark, "condition-predictions")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def balanced_training_rows(train: DataFrame) -> DataFrame:
    """Training rows with every smaller class grown to the largest by SMOTE (5 neighbours)."""
    grown = smote(train.select(*KEY, *FEATURES, COND), KEY, FEATURES, COND, k=5, seed=presets.SEED)
    return stage(grown, "balanced-training")


def smote_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows after SMOTE: originals (synthetic_no 0) plus synthetic rows."""
    train, _ = _split(model_rows(spark, base_dir))
    return balanced_training_rows(train)


def train_balanced_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split, oversample the training rows, standardize with training statistics, stack, report."""
    model, scaler, report = balanced_model_job(spark, base_dir)
    return report


def balanced_model_job(spark: SparkSession, base_dir: str):
    """The fitted stack, the fitted scaler and the held-out report of the balanced job."""
    train, test = _split(model_rows(spark, base_dir))
    grown = balanced_training_rows(train)
    scaler = Standardizer(FEATURES).fit(grown)
    grown = scaler.transform(grown)
    n = grown.count()
    grown = grown.repartition(training_partitions(n), *KEY)
    # Synthetic rows have their parent's key; with their number it is unique, so folds are repeatable.
    key = [*KEY, "synthetic_no"]
    stack = fit_condition_stack(grown.select(*key, *FEATURES, COND), mlp_iter=2000, meta_iter=2000, key=key)
    scored = stage(stack.predict_proba(scaler.transform(test), [*KEY, COND, *FEATURES]), "balanced-scores")
    return stack, scaler, _report(scored)


def train_balanced_tree(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Oversampled training rows, one decision tree; report, and the confusion matrix written."""
    train, test = _split(model_rows(spark, base_dir, upper=None))
    grown = balanced_training_rows(train)
    tree = models.fit_decision_tree(grown, FEATURES, COND, max_depth=30, seed=presets.SEED)
    scored = stage(tree.predict_proba(test.select(*KEY, COND, *FEATURES)), "balanced-tree-scores")
    path = out_path or new_scratch_dir(spark, "balanced-tree")
    metrics.confusion_matrix(scored, COND, "prediction", CLASSES).write.parquet(f"{path}/confusion_matrix")
    return _report(scored)


# -- hyper-parameter searches -------------------------------------------------------------


def tuning_rows(spark: SparkSession, base_dir: str, upper: float | None) -> DataFrame:
    """Training rows with their three stratified folds; features repaired up to `upper`."""
    train, _ = _split(model_rows(spark, base_dir, upper))
    folded = stratified_folds(train.select(*KEY, *FEATURES, COND), KEY, COND, k=3, seed=presets.SEED)
    return stage(folded, "tuning-folds")


def tune_forest(spark: SparkSession, base_dir: str, grid=presets.FOREST_GRID) -> DataFrame:
    """Three-fold search over forest settings: mean accuracy per setting and the best."""
    return tuning.tune_forest(tuning_rows(spark, base_dir, None), FEATURES, COND, grid, seed=presets.SEED)


def tune_boosted_trees(spark: SparkSession, base_dir: str, grid=presets.BOOSTING_GRID) -> DataFrame:
    """Three-fold search over boosting settings: mean accuracy per setting and the best."""
    rows = tuning_rows(spark, base_dir, presets.EXTREME_LIMIT)
    return tuning.tune_boosted_trees(rows, FEATURES, COND, grid, seed=presets.SEED)


def tune_mlp(spark: SparkSession, base_dir: str, grid=presets.MLP_GRID) -> DataFrame:
    """Three-fold search over network settings: mean accuracy per setting and the best."""
    return tuning.tune_mlp(tuning_rows(spark, base_dir, None), FEATURES, COND, grid, seed=presets.SEED)
