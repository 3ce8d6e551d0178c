"""Profiles of a table: shape, schema and missing values per column.

Each profile is one aggregate over the table followed by an `inline` of literals, so
it stays lazy and scans the data once whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.operators.cleaning import missing_expr


def _long(pairs: list[Column]) -> Column:
    return F.inline(F.array(*pairs))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: its name, Spark's short type name, the row and column counts."""
    cols = df.dtypes
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    rows = [
        F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type")) for name, dtype in cols
    ]
    return counted.select(_long(rows), "n_rows", F.lit(len(cols)).cast("int").alias("n_columns"))


def missing_counts(
    df: DataFrame, columns: Sequence[str] | None = None, nan: bool = True
) -> DataFrame:
    """Rows per column whose value is NULL, or NaN in a floating column when `nan` is set."""
    cols = list(columns or df.columns)
    agg = df.agg(*[F.count_if(missing_expr(df, c, nan)).alias(f"m{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("n_missing"))
        for i, c in enumerate(cols)
    ]
    return agg.select(_long(rows))


def missing_percent(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, missing rows and their percentage (0-100) for every column."""
    cols = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(missing_expr(df, c)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__n").alias("n_rows"),
            F.col(f"m{i}").cast("bigint").alias("n_missing"),
            F.try_divide(F.col(f"m{i}") * F.lit(100.0), F.col("__n")).alias("pct_missing"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(_long(rows))


def incomplete_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Only the columns with at least one missing value, with their counts."""
    return missing_counts(df, columns).where(F.col("n_missing") > 0)


def missing_percent_by_group(
    df: DataFrame, group: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Missing counts and percentages per group value and column (NULL is a group).

    Partial aggregation keeps the shuffle to one small row per group and partition,
    however skewed the groups are.
    """
    cols = [c for c in (columns or df.columns) if c != group]
    agg = df.groupBy(F.col(group)).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(missing_expr(df, c)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__n").alias("n_rows"),
            F.col(f"m{i}").cast("bigint").alias("n_missing"),
            F.try_divide(F.col(f"m{i}") * F.lit(100.0), F.col("__n")).alias("pct_missing"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(F.col(group), _long(rows))
