"""Approximate nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors are scaled into the unit ball and get one more component that lifts them onto the
sphere, so the largest inner product becomes the smallest distance. A table cuts a few
random projections into steps; the steps of a vector are its cell. A query visits the cells
of each table in order of the distance from its own projections, which is the order of
estimated success, until it has seen a set share of all rows. What the tables find is merged
and ranked by the exact inner product of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlens.storage import stage

#: Tables, projections of each, and the width of a step.
TABLES, PROJECTIONS, STEP_WIDTH = 3, 4, 1.5
#: A query visits cells of a table until they hold this share of all rows, and this many rows
#: for each neighbour it asks for.
SHARE, ROWS_PER_NEIGHBOUR = 0.35, 100
#: Rows of a cell, and queries that visit it, that one task compares; larger cells are split.
CELL_ROWS, CELL_QUERIES = 4000, 4000

_CELL = "dims int, table int, cell long"


def usable(vector: str) -> Column:
    """Vectors that are not null or zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _positions(dims: int, lifted: np.ndarray) -> list[np.ndarray]:
    """Positions on the projections of every table, in steps."""
    rng = np.random.default_rng([dims, 3])
    out = []
    for _ in range(TABLES):
        lines, shift = rng.normal(size=(dims + 1, PROJECTIONS)), rng.uniform(0, STEP_WIDTH, PROJECTIONS)
        out.append((lifted @ lines + shift) / STEP_WIDTH)
    return out


def _cells(positions: np.ndarray) -> np.ndarray:
    """The steps of all projections as one number, 16 bits each."""
    steps = np.floor(positions).astype(np.int64) + (1 << 15)
    return (steps << (16 * np.arange(PROJECTIONS))).sum(axis=1)


def _steps(cells: np.ndarray) -> np.ndarray:
    return ((cells[:, None] >> (16 * np.arange(PROJECTIONS))) & 0xFFFF) - (1 << 15)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, by number of components."""
    ids, vectors = batch.column(0).to_numpy(), batch.column(1)
    sizes = np.diff(vectors.offsets.to_numpy())
    for dims in np.unique(sizes):
        rows = np.flatnonzero(sizes == dims)
        yield int(dims), ids[rows], vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), dims)


def _lists(vectors: np.ndarray) -> pa.Array:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(vectors.ravel()))


def _rank(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k best scores of every row, best first; ties go to the earlier column."""
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """The k nearest other rows of `vectors` for every row of `queries`.

    Columns: query_id, rank (from 1), `key`, score (inner product in double precision), ties
    to the smaller key. Vectors that are null, zero or not finite take no part, nor do rows
    with a null key; vectors are compared with those of the same length. Rows that repeat a
    key count once. Empty tables give an empty result.
    """

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.where(usable(vector) & F.col(key).isNotNull())
        return rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))

    rows, asked = clean(vectors), clean(queries)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    longest = dict(rows.groupBy(F.size("v")).agg(F.max(length)).collect())

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, ids, found in _by_size(batch):
                scaled = found / longest[dims]
                rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1, keepdims=True)))
                for table, positions in enumerate(_positions(dims, np.hstack([scaled, rest]))):
                    place = [pa.array(np.full(len(ids), x, dtype=np.int32)) for x in (dims, table)]
                    columns = [*place, pa.array(_cells(positions)), pa.array(ids), _lists(found)]
                    yield pa.RecordBatch.from_arrays(columns, names=["dims", "table", "cell", "id", "v"])

    index = stage(rows.mapInArrow(put, f"{_CELL}, id long, v array<double>"), "vector-cells")
    # Projections of the unit ball have a bounded range, so there is a bounded number of cells.
    cells = index.groupBy("dims", "table", "cell").count()
    cells = cells.withColumn("parts", F.ceil(F.col("count") / CELL_ROWS).cast("int"))
    directory: dict[tuple[int, int], list] = {}
    for dims, table, *cell in sorted(cells.collect()):
        directory.setdefault((dims, table), []).append(cell)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, ids, found in _by_size(batch):
                if (dims, 0) not in directory:
                    continue
                unit = found / np.linalg.norm(found, axis=1, keepdims=True)
                for table, positions in enumerate(_positions(dims, np.hstack([unit, np.zeros((len(ids), 1))]))):
                    cell, count, parts = np.array(directory[dims, table]).T
                    steps = _steps(cell)
                    outside = np.maximum(steps - positions[:, None], positions[:, None] - steps - 1)
                    order = np.argsort((np.maximum(outside, 0) ** 2).sum(axis=2), axis=1, kind="stable")
                    before = np.cumsum(count[order], axis=1) - count[order]
                    row, at = np.nonzero(before < max(SHARE * count.sum(), ROWS_PER_NEIGHBOUR * k))
                    visited = order[row, at]
                    row, visited = np.repeat(row, parts[visited]), np.repeat(visited, parts[visited])
                    opens = np.flatnonzero(np.diff(row * len(cell) + visited, prepend=-1))
                    part = np.arange(len(row)) - np.repeat(opens, np.diff(opens, append=len(row)))
                    place = [pa.array(np.full(len(row), x, dtype=np.int32)) for x in (dims, table)]
                    columns = [*place, pa.array(cell[visited]), pa.array(part.astype(np.int32))]
                    columns += [pa.array(ids[row]), _lists(found[row])]
                    yield pa.RecordBatch.from_arrays(columns, names=["dims", "table", "cell", "part", "id", "v"])

    def compare(members: pa.Table, probes: pa.Table) -> pa.Table:
        out = [np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)]
        if members.num_rows and probes.num_rows:
            members, probes = (t.combine_chunks() for t in (members.sort_by("id"), probes))
            ids, asking = members["id"].to_numpy(), probes["id"].to_numpy()
            data, wanted = (
                t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (members, probes)
            )
            found = []
            for at in range(0, len(asking), 256):
                # Summed in one order for every pair, so that equal vectors get equal scores.
                scores = np.zeros((len(asking[at : at + 256]), len(ids)))
                for a, b in zip(wanted[at : at + 256].T, data.T):
                    scores += a[:, None] * b
                scores[asking[at : at + 256, None] == ids] = -np.inf
                best = _rank(scores, k)
                found.append((ids[best], np.take_along_axis(scores, best, axis=1)))
            near, scores = (np.concatenate(x) for x in zip(*found))
            keep = np.isfinite(scores)
            out = [np.repeat(asking, keep.sum(axis=1)), near[keep], scores[keep]]
        return pa.table([pa.array(x) for x in out], names=["query_id", "id", "score"])

    place = ["dims", "table", "cell", "part", "portion"]
    # No cell is visited by more than all queries, so their number bounds the portions.
    portions = max(1, -(-asked.count() // CELL_QUERIES))
    members = index.join(cells.drop("count"), ["dims", "table", "cell"])
    members = members.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    members = members.withColumn("portion", F.explode(F.sequence(F.lit(0), F.lit(portions - 1))))
    probes = asked.mapInArrow(probe, f"{_CELL}, part int, id long, v array<double>")
    probes = probes.withColumn("portion", F.pmod(F.xxhash64("id", F.lit("portion")), F.lit(portions)).cast("int"))
    pairs = members.select(*place, "id", "v").groupBy(*place).cogroup(probes.groupBy(*place))
    merged = pairs.applyInArrow(compare, "query_id long, id long, score double").dropDuplicates(["query_id", "id"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
