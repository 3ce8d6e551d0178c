"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Every vector is stored with its length and its angles to a few reference directions. By the
triangle inequality on the sphere, two vectors are at least as far apart as their angles to
any reference differ, and at most as far as these angles add up to. That bounds their inner
product before it is worked out, and only pairs whose bounds reach a wanted range of scores
are scored, in whole numbers.

Anchors come in blocks of bounded size. A block goes to every task, which scans its rows
once for the block's positives and once for their negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlens.storage import stage

#: Anchors compared with all rows at a time.
ANCHOR_BLOCK = 8192
#: Reference directions, and the rows from which they are chosen; both only affect speed.
REFERENCES, REFERENCE_SAMPLE = 8, 2048
#: Vectors from this length on take no part, as their products need not fit into 64 bits.
LONGEST = float(1 << 31)
#: Angles are known to about 1e-8; this covers the errors of two of them.
_SLACK = 1e-7

_STORED = "id long, label long, v array<long>, length double, angles array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch by number of components."""
    sizes = np.diff(batch.column("v").offsets.to_numpy())
    for dims in np.unique(sizes):
        yield int(dims), batch.take(pa.array(np.flatnonzero(sizes == dims)))


def _directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors far from each other, each the one whose nearest chosen direction is farthest."""
    lengths = np.linalg.norm(sample, axis=1)
    unit = sample[lengths > 0] / lengths[lengths > 0, None]
    if not len(unit):
        return np.eye(sample.shape[1])[:REFERENCES]
    mean = unit.mean(axis=0)
    nearest = unit @ mean
    chosen = []
    for _ in range(min(REFERENCES, len(unit))):
        chosen.append(unit[np.argmin(nearest)])
        nearest = np.maximum(nearest if len(chosen) > 1 else -1, unit @ chosen[-1])
    return np.array(chosen)


def _bounds(angles: np.ndarray, lengths: np.ndarray, angle: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible inner product of each row with one anchor, rounded outwards."""
    near = np.abs(angles - angle).max(axis=1, initial=0.0) - _SLACK
    far = angles + angle
    far = np.minimum(far, 2 * np.pi - far).min(axis=1, initial=np.pi) + _SLACK
    scale = lengths * length
    margin = scale * 1e-9 + 1e-3
    return scale * np.cos(np.minimum(far, np.pi)) - margin, scale * np.cos(np.maximum(near, 0)) + margin


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id; an id counts once per score."""
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    return scores[new][:k], ids[new][:k]


class _Rows:
    """Rows of one batch and size, ready to be scored against anchors."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids, self.labels = (batch.column(c).to_numpy() for c in ("id", "label"))
        self.vectors, self.angles = _matrix(batch.column("v")), _matrix(batch.column("angles"))
        self.lengths = batch.column("length").to_numpy()
        self.alike = {int(x): np.flatnonzero(self.labels == x) for x in np.unique(self.labels)}

    def scores(self, anchor: dict, same_label: bool, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the rows whose score can lie between low and high."""
        alike = self.alike.get(anchor["label"], np.empty(0, dtype=np.int64))
        at = alike if same_label else np.delete(np.arange(len(self.ids)), alike)
        least, most = _bounds(self.angles[at], self.lengths[at], anchor["angles"], anchor["length"])
        at = at[(most >= low) & (least <= high) & (self.ids[at] != anchor["id"])]
        return self.vectors[at] @ anchor["v"], self.ids[at]


def _in_blocks(anchors: DataFrame) -> Iterator[dict[int, list[dict]]]:
    """Anchors by number of components, a bounded number of them at a time."""
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    for block in range(blocks):
        found: dict[int, list[dict]] = {}
        for row in anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            anchor = row.asDict() | {"v": np.array(row["v"], dtype=np.int64), "angles": np.array(row["angles"])}
            found.setdefault(len(row["v"]), []).append(anchor)
        yield found


def _united(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _positives(rows: DataFrame, anchors: dict[int, list[dict]], k: int) -> DataFrame:
    """Candidates for the first k rows of each anchor's label; every task finds its own k."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for dims, part in _by_size(batch):
                found = _Rows(part)
                for i, anchor in enumerate(anchors.get(dims, [])):
                    old = best.get((dims, i))
                    low = old[0][-1] if old and len(old[0]) == k else -np.inf
                    new = found.scores(anchor, True, low, np.inf)
                    if len(new[0]):
                        pair = zip(old, new) if old else ((x,) for x in new)
                        best[dims, i] = _first(*(np.concatenate(x) for x in pair), k)
        for (dims, i), (scores, ids) in best.items():
            asked = pa.array(np.full(len(ids), anchors[dims][i]["id"]))
            yield pa.RecordBatch.from_arrays([asked, pa.array(ids), pa.array(scores)], names=["anchor", "id", "score"])

    return rows.mapInArrow(scan, "anchor long, id long, score long")


def _negatives(rows: DataFrame, anchors: dict[int, list[dict]], k: int, percent: int) -> DataFrame:
    """Candidates for the first k negatives of each anchor and positive; every task finds its own k."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for dims, part in _by_size(batch):
                found = _Rows(part)
                for i, anchor in enumerate(anchors.get(dims, [])):
                    wanted = [x["score"] for x in anchor["positives"] if x["score"] >= 0]
                    if not wanted:
                        continue
                    scores, ids = found.scores(anchor, False, percent * min(wanted) / 100, max(wanted))
                    for j, positive in enumerate(anchor["positives"]):
                        # 100 x score fits: lengths are bounded, and larger scores are compared divided.
                        top = positive["score"]
                        fits = (scores <= top) & (scores >= -(-percent * top // 100))
                        if fits.any():
                            old = best.get((dims, i, j), (scores[:0], ids[:0]))
                            new = (np.concatenate(x) for x in zip(old, (scores[fits], ids[fits])))
                            best[dims, i, j] = _first(*new, k)
        for (dims, i, j), (scores, ids) in best.items():
            anchor = anchors[dims][i]
            positive = anchor["positives"][j]
            same = (pa.array(np.full(len(ids), x)) for x in (anchor["id"], positive["id"], positive["score"]))
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(ids), pa.array(scores)], names=["anchor", "positive", "positive_score", "id", "score"]
            )

    return rows.mapInArrow(scan, "anchor long, positive long, positive_score long, id long, score long")


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    vector: str = "embedding",
    key: str = "vec_id",
    label: str = "label",
    scale: int = 256,
) -> DataFrame:
    """For each of `anchors` and its best rows of the same label, the best rows of other labels near them.

    Components become floor(scale * x), and a score is the inner product of these whole
    numbers. A positive is one of an anchor's first `positives` other rows of its label; its
    negatives are the first `negatives` rows of other labels that score no more than it, but
    at least `percent` percent of it. Higher scores come first, ties go to the smaller key.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null key, label or vector, with a null or non-finite component or of a scaled
    length of 2^31 or more take no part. Vectors are compared with those of the same number
    of components. Rows that repeat a key count once per score, and never for their own key.
    """

    def clean(table: DataFrame) -> DataFrame:
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST))
        table = table.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
        whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
        table = table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("v"))
        length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
        return table.withColumn("length", length).where(F.col("length") < LONGEST)

    cleaned = clean(rows)
    sample: dict[int, list] = {}
    for row in cleaned.orderBy(F.xxhash64("id"), "id").limit(REFERENCE_SAMPLE).select("v").collect():
        sample.setdefault(len(row[0]), []).append(row[0])
    references = {dims: _directions(np.array(v, dtype=float).reshape(len(v), dims)) for dims, v in sample.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, part in _by_size(batch):
                vectors, lengths = _matrix(part.column("v")).astype(float), part.column("length").to_numpy()
                directions = references.get(dims, np.eye(dims)[:REFERENCES])
                cosines = vectors @ directions.T / np.where(lengths > 0, lengths, 1)[:, None]
                angles = np.arccos(np.clip(cosines, -1, 1))
                offsets = np.arange(len(vectors) + 1, dtype=np.int32) * angles.shape[1]
                stored = pa.ListArray.from_arrays(pa.array(offsets), pa.array(angles.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, stored], names=[*part.schema.names, "angles"])

    stored = stage(cleaned.mapInArrow(measure, _STORED), "vector-angles")
    asked = stage(clean(anchors).dropDuplicates(["id"]).mapInArrow(measure, _STORED), "anchor-angles")
    by_anchor = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = _united([_positives(stored, block, positives) for block in _in_blocks(asked)])
    found = found.distinct().withColumn("rank", F.row_number().over(by_anchor)).where(F.col("rank") <= positives)
    found = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = stage(asked.join(found, "id"), "anchor-positives")
    found = _united([_negatives(stored, block, negatives, percent) for block in _in_blocks(asked)])
    by_positive = Window.partitionBy("anchor", "positive", "positive_score").orderBy(F.desc("score"), "id")
    found = found.distinct().withColumn("rank", F.row_number().over(by_positive)).where(F.col("rank") <= negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
