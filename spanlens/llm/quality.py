"""Text quality from document statistics with histogram gradient-boosted trees.

Statistics of a whole text (sizes, character classes, repetition of words, lines and
punctuation) are binned; trees of fixed depth are grown on gradient histograms in numpy.
A fitted model is a few flat arrays, so a batch of documents descends all levels of a tree
with array indexing.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.carried import result_schema
from spanlens.llm.labelled_sample import sample_per_label

#: Labelled documents that the fit may use.
FIT_ROWS = 12_000
#: Texts handled at a time.
SLICE_ROWS = 512

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t",
    "line": b"\n",
    "stop": b".,;:?'-",
    "mark": b"!*#$%&|@^~<>{}[]\\/_=+",
}
_MEMBERS = np.stack([np.isin(np.arange(256), list(chars)) for chars in _CLASSES.values()]).astype(np.float64)


def text_statistics(text: str) -> list[float]:
    """Statistics of one whole text; all zero for an empty one."""
    data = text.encode()
    if not data:
        return [0.0] * 18
    size = len(data)
    shares = _MEMBERS @ np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) / size
    words = data.split()
    seen = Counter(words)
    n = max(1, len(words))
    same = sum(map(bytes.__eq__, words, words[1:]))
    ends = Counter([w[-3:] for w in words])
    lines = [x for x in data.split(b"\n") if x.strip()]
    copies = Counter(lines)
    return [
        *shares.tolist(),
        1.0 - float(shares.sum()),
        float(np.log(size)),
        size / n,
        len(seen) / n,
        len(seen) / n**0.8,
        max(seen.values(), default=0) / n,
        same / n,
        max(ends.values(), default=0) / n,
        len(lines) / n,
        1.0 - len(copies) / max(1, len(lines)),
        max(copies.values(), default=0) / n,
    ]


class BoostedTrees:
    """Binary classifier: complete trees of one depth, stored level by level in flat arrays."""

    def __init__(self, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, least: int = 20):
        self.trees, self.depth, self.bins, self.rate, self.least = trees, depth, bins, rate, least
        self.start = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Grow the trees on logistic-loss gradients summed per bin."""
        inner, leaves = 2**self.depth - 1, 2**self.depth
        self.cuts = np.quantile(rows, np.linspace(0, 1, self.bins + 1)[1:-1], axis=0).T
        binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(self.cuts, rows.T)], axis=1)
        self.feature = np.zeros((self.trees, inner), dtype=np.int64)
        self.threshold = np.full((self.trees, inner), np.inf)
        self.value = np.zeros((self.trees, leaves))
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        total = np.full(len(rows), self.start)
        columns = rows.shape[1]
        for tree in range(self.trees):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), dtype=np.int64)
            for level in range(self.depth):
                first, width = 2**level - 1, 2**level
                cell = ((node - first)[:, None] * columns + np.arange(columns)) * self.bins + binned
                shape, cells = (width, columns, self.bins), width * columns * self.bins
                sums = [
                    np.bincount(cell.ravel(), np.repeat(x, columns), cells).reshape(shape).cumsum(axis=2)
                    for x in (slope, bend, np.ones(len(rows)))
                ]
                g, h, n = (s[:, :, :-1] for s in sums)
                g_all, h_all, n_all = (s[:, :, -1:] for s in sums)
                gain = g * g / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all * g_all / (h_all + 1)
                gain[(n < self.least) | (n_all - n < self.least)] = 0
                best = gain.reshape(width, -1).argmax(axis=1)
                useful = gain.reshape(width, -1)[np.arange(width), best] > 1e-9
                feature, cut = best // (self.bins - 1), best % (self.bins - 1)
                self.feature[tree, first : first + width] = feature
                self.threshold[tree, first : first + width] = np.where(useful, self.cuts[feature, cut], np.inf)
                node = self._descend(tree, node, rows)
            leaf = node - inner
            g, h = np.bincount(leaf, slope, leaves), np.bincount(leaf, bend, leaves)
            self.value[tree] = self.rate * g / (h + 1)
            total += self.value[tree][leaf]
        return self

    def _descend(self, tree: int, node: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """One level down: left where the statistic is at most the threshold."""
        right = rows[np.arange(len(rows)), self.feature[tree][node]] > self.threshold[tree][node]
        return 2 * node + 1 + right

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 of every row."""
        total = np.full(len(rows), self.start)
        for tree in range(self.trees):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = self._descend(tree, node, rows)
            total += self.value[tree][node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def _statistics(batch: pa.Array) -> np.ndarray:
    return np.array([text_statistics(t) for t in batch.to_pylist()], dtype=np.float64).reshape(len(batch), -1)


def fit_quality(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    key: str = "doc_id",
    fit_rows: int = FIT_ROWS,
) -> BoostedTrees:
    """Fit trees on at most about `fit_rows` labelled texts, with labels as frequent as they are.

    Only the statistics of the chosen rows reach the driver. Rows with a null label are not
    used; a null text counts as empty. Without any labels, every text scores one half.
    """
    usable = labelled.select(key, text, label).where(F.col(label).isNotNull()).withColumn("group", F.lit("all"))
    chosen = sample_per_label(usable, "group", key, fit_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _statistics(batch.column(1))
            lists = pa.array(list(rows), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["label", "row"])

    source = chosen.select(F.col(label).cast("double").alias("label"), F.coalesce(text, F.lit("")).alias("text"))
    found = source.mapInArrow(run, "label double, row array<double>").collect()
    if not found:
        return BoostedTrees(trees=0)
    found.sort()
    return BoostedTrees().fit(np.array([r["row"] for r in found]), np.array([r["label"] for r in found]))


def score_quality(docs: DataFrame, model: BoostedTrees, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Quality of every row: columns `key`, `score` from 0 to 1.

    A null text counts as empty; empty texts are scored too. Rows are returned one for one;
    null or repeated keys stay as they are.
    """
    packed = pickle.dumps(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = pickle.loads(packed)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                scores = pa.array(trees.predict(_statistics(rows.column(1))))
                yield pa.RecordBatch.from_arrays([rows.column(0), scores], names=[key, "score"])

    source = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.mapInArrow(run, result_schema(docs, key, "score double"))
