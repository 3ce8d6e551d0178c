"""Keep a row's own columns beside what an operator works out for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def result_schema(docs: DataFrame, key: str, rest: str) -> StructType:
    """The key as it is in `docs`, followed by the columns in `rest`."""
    return StructType([docs.schema[key], *StructType.fromDDL(rest).fields])


def packed(docs: DataFrame) -> Column:
    """All columns as one, called `row`, so that no name can clash with an operator's own."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def restored(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of `docs` from `row`, with some of them replaced."""
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
