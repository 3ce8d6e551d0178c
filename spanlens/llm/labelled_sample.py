"""Repeatable bounded samples of labelled rows for fitting classifiers, and hold-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds (null key: 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0)).cast("int")


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About `per_label` rows of every label, or all of them where there are fewer.

    A row is taken when the hash of its key falls under the share its label needs, so the
    choice does not depend on partitioning and no group is gathered in one task.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.where(F.lit(False))
    shares = F.create_map(
        *[F.lit(x) for name, n in sorted(counts.items()) for x in (name, int(min(1.0, per_label / n) * _STEPS))]
    )
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("fit")), F.lit(_STEPS))
    return rows.where(F.col(label).isNotNull() & (draw < shares[F.col(label)]))
