"""Many model fits side by side: every fit is a task of one Spark job.

Fits learn from a sample of the labelled rows whose size is bounded by a parameter, so the
sample can be sent to every task. Scores are worked out on the executors for all rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.storage import stage

#: Labelled rows that one fit learns from, drawn at random where there are more.
LABELLED_ROWS = 20_000
#: Fitted models that are sent to the tasks at a time.
MODEL_BYTES = 128 << 20
#: Rows that a task puts through all models at a time.
JUDGED_ROWS = 200_000


class Sample(NamedTuple):
    """Features, class numbers and, where asked for, folds of some rows."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray | None = None

    def without(self, fold: int) -> tuple[np.ndarray, np.ndarray]:
        """Features and classes of the rows outside a fold."""
        return self.x[self.fold != fold], self.y[self.fold != fold]


def class_number(label: str, labels: Sequence[str]) -> Any:
    """Place of the row's label in `labels` (null if it is none of them)."""
    return F.nullif(F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label)), F.lit(0)) - 1


def labelled_sample(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    labels: Sequence[str],
    limit: int = LABELLED_ROWS,
    seed: int = 42,
    fold: str | None = None,
) -> Sample:
    """About `limit` labelled rows, or all of them where there are fewer."""
    number = class_number(label, labels).cast("int").alias("number")
    known = rows.select(*[F.col(c).cast("double") for c in features], number, *([fold] if fold else []))
    known = known.where("number IS NOT NULL")
    count = known.count()
    if count > limit:
        known = known.sample(limit / count, seed)
    found = known.toArrow()
    if not found.num_rows:
        raise ValueError("no labelled rows to learn from")
    columns = [c.to_numpy() for c in found.columns]
    return Sample(np.stack(columns[: len(features)], axis=1), columns[len(features)], columns[-1] if fold else None)


def run_fits(spark: SparkSession, fits: Sequence[Callable[[], Any]]) -> DataFrame:
    """Run each fit in a task of its own: columns fit (its place in `fits`) and model (pickled)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                model = pa.array([pickle.dumps(fits[number]())], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([number]), model], names=["fit", "model"])

    return spark.range(0, len(fits), 1, len(fits)).mapInArrow(run, "fit long, model binary")


def loaded(models: DataFrame) -> list[Any]:
    """The models of `run_fits`, in order."""
    return [pickle.loads(model) for _, model in sorted(models.collect())]


def with_shares(
    rows: DataFrame, features: Sequence[str], name: str, shares: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add an array column with the class shares that a model gives each row."""
    sent = rows.sparkSession.sparkContext.broadcast(shares)

    @F.arrow_udf("array<double>")
    def scored(*columns: pa.Array) -> pa.Array:
        x = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)
        found = sent.value(x).astype(np.float64)
        found /= found.sum(axis=1, keepdims=True)
        offsets = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))

    return rows.withColumn(name, scored(*[F.col(c).cast("double") for c in features]))


class Trial(NamedTuple):
    """Fits that together score some settings on one fold.

    `read` takes the fitted models and features, and gives settings with their class shares.
    """

    fold: int
    fits: list[Callable[[], Any]]
    read: Callable[[list[Any], np.ndarray], Iterator[tuple[int, np.ndarray]]]


def cross_validated(
    rows: DataFrame, features: Sequence[str], label: str, labels: Sequence[str], fold: str, trials: Sequence[Trial]
) -> dict[int, float]:
    """Mean accuracy of every setting over its folds, each judged on all rows of the fold."""
    spark = rows.sparkSession
    owner = [i for i, trial in enumerate(trials) for _ in trial.fits]
    models = stage(run_fits(spark, [fit for trial in trials for fit in trial.fits]), "trial-models")
    sizes = np.zeros(len(trials))
    for number, size in models.select("fit", F.octet_length("model")).collect():
        sizes[owner[number]] += size
    part = (np.cumsum(sizes) // MODEL_BYTES).astype(int)
    known = rows.select(*[F.col(c).cast("double") for c in features], class_number(label, labels).alias("number"), fold)
    known = stage(known.where("number IS NOT NULL").repartition(spark.sparkContext.defaultParallelism), "trial-rows")
    right: dict[tuple[int, int], int] = {}
    for at in np.unique(part):
        chosen = [i for i, own in enumerate(owner) if part[own] == at]
        fitted: dict[int, list[Any]] = {}
        for number, model in zip(chosen, loaded(models.where(F.col("fit").between(chosen[0], chosen[-1])))):
            fitted.setdefault(owner[number], []).append(model)
        sent = spark.sparkContext.broadcast([(trials[i].fold, trials[i].read, found) for i, found in fitted.items()])
        hits = known.mapInArrow(_hits(sent, len(features)), "setting long, fold long, hits long")
        for setting, held_out, count in hits.groupBy("setting", "fold").agg(F.sum("hits")).collect():
            right[setting, held_out] = count
        sent.destroy()
    held = dict(known.groupBy(F.col(fold).cast("long")).count().collect())
    scores: dict[int, list[float]] = {}
    for (setting, held_out), count in sorted(right.items()):
        scores.setdefault(setting, []).append(count / held[held_out])
    return {setting: sum(found) / len(found) for setting, found in scores.items()}


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches, joined until they hold at least so many rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _hits(sent: Broadcast, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many rows of its fold each setting gets right."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, JUDGED_ROWS):
            columns = [c.to_numpy() for c in table.columns]
            x, y, own = np.stack(columns[:width], axis=1), columns[width], columns[width + 1]
            for fold, read, models in sent.value:
                at = np.flatnonzero(own == fold)
                found = [(s, fold, int((p.argmax(axis=1) == y[at]).sum())) for s, p in read(models, x[at])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["setting", "fold", "hits"])

    return count
