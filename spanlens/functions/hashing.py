"""Portable, seeded row hashes for repeatable splits, folds and resampling draws."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def key_text(seed: int, key: Sequence[str | Column]) -> Column:
    """'seed:k1:k2...' with integers written in decimal and text as stored."""
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in key
    ]
    return F.concat_ws(":", *parts)


def unit_hash(seed: int, key: Sequence[str | Column]) -> Column:
    """First 8 hex digits of md5('seed:key...') as an unsigned integer over 2^32, in [0, 1).

    It depends only on the key, so splits and folds are identical under any partitioning.
    """
    hex8 = F.substring(F.md5(key_text(seed, key)), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint").cast("double") / F.lit(TWO_32)
