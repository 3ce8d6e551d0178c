"""Cleaning operators: sparse-column drops, fills, domain checks, repairs and rounding.

Each fill computes all of its statistics in a single aggregate, so one scan serves
every column; only one row of statistics reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlens.functions.text import clean_text, is_finite


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def missing_expr(df: DataFrame, name: str, nan: bool = True) -> Column:
    """NULL, or NaN in a floating column when `nan` is set."""
    v = _c(name)
    if nan and _is_fractional(df, name):
        return v.isNull() | F.isnan(v)
    return v.isNull()


def sparse_columns(
    df: DataFrame, max_pct: float, columns: Sequence[str] | None = None, nan: bool = True
) -> list[str]:
    """Columns whose missing share is strictly above `max_pct` (0-100)."""
    cols = [c for c in (columns or df.columns) if c in df.columns]
    if not cols:
        return []
    row = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(missing_expr(df, c, nan)).alias(f"m{i}") for i, c in enumerate(cols)],
    ).first()
    n = row["__n"]
    if not n:
        return []
    return [c for i, c in enumerate(cols) if 100.0 * row[f"m{i}"] / n > max_pct]


def drop_sparse_columns(
    df: DataFrame, max_pct: float = 30.0, columns: Sequence[str] | None = None
) -> tuple[DataFrame, list[str]]:
    """Drop the columns strictly more than `max_pct` percent NULL or NaN; return the dropped names."""
    dropped = sparse_columns(df, max_pct, columns)
    return df.drop(*dropped), dropped


def drop_missing_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every one of `cols` is present (not NULL, not NaN)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~missing_expr(df, c)
    return df.where(cond)


def _finite_or_null(name: str) -> Column:
    v = _c(name).try_cast("double")
    return F.when(is_finite(v), v)


def median_values(
    df: DataFrame, cols: Sequence[str], rel_error: float = 0.1
) -> dict[str, float | None]:
    """Approximate medians of the non-missing values (as doubles), in one aggregate.

    With `rel_error` > 0 the answer is an observed value whose rank is within
    rel_error * n of the middle (a quantile sketch, merged across partitions). With
    `rel_error` = 0 it is the exact lower median.
    """
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        v = _c(c).try_cast("double")
        v = F.when(~F.isnan(v), v)
        if rel_error > 0:
            aggs.append(F.percentile_approx(v, 0.5, max(1, int(round(1.0 / rel_error)))).alias(f"v{i}"))
        else:
            aggs.append(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY v{i}_in)").alias(f"v{i}"))
    if rel_error > 0:
        row = df.agg(*aggs).first()
    else:
        staged = df.select(*[F.when(~F.isnan(_c(c).try_cast("double")), _c(c).try_cast("double")).alias(f"v{i}_in") for i, c in enumerate(cols)])
        row = staged.agg(*aggs).first()
    return {c: row[f"v{i}"] for i, c in enumerate(cols)}


def mean_values(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Means over the finite values of each column, in one aggregate."""
    if not cols:
        return {}
    row = df.agg(*[F.avg(_finite_or_null(c)).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"v{i}"] for i, c in enumerate(cols)}


def mode_values(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-NULL value of each column; ties go to the smallest value."""
    if not cols:
        return {}
    row = df.agg(*[F.mode(_c(c), deterministic=True).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"v{i}"] for i, c in enumerate(cols)}


def fill_values(df: DataFrame, values: Mapping[str, object], as_double: bool = False) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with the given literal per column."""
    updates = {}
    for c, value in values.items():
        if c not in df.columns:
            continue
        v = _c(c).try_cast("double") if as_double else _c(c)
        missing = v.isNull() | F.isnan(v) if (as_double or _is_fractional(df, c)) else v.isNull()
        fill = F.lit(value).cast("double") if as_double else F.lit(value).cast(df.schema[c].dataType)
        updates[c] = F.when(missing, fill).otherwise(v)
    return df.withColumns(updates) if updates else df


def impute_median(df: DataFrame, cols: Sequence[str], rel_error: float = 0.1) -> DataFrame:
    """Fill NULL or NaN with an approximate median; the columns become doubles."""
    cols = [c for c in cols if c in df.columns]
    return fill_values(df, median_values(df, cols, rel_error), as_double=True)


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL or NaN with the mean of the finite values; the columns become doubles."""
    cols = [c for c in cols if c in df.columns]
    return fill_values(df, mean_values(df, cols), as_double=True)


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL with the most frequent value (ties to the smallest)."""
    cols = [c for c in cols if c in df.columns]
    return fill_values(df, mode_values(df, cols))


def restrict_domain(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Set values outside `allowed` to NULL (case-sensitive); rows are kept."""
    return df.withColumn(col, F.when(_c(col).isin(list(allowed)), _c(col)))


def replace_extremes(
    df: DataFrame, cols: Sequence[str], upper: float | None = 1e6
) -> DataFrame:
    """Replace NULL, NaN, +/-infinity and values above `upper` with the column's finite mean.

    The mean includes finite values above the limit, so the fill may itself exceed it.
    With `upper=None` every finite value stays. Columns become doubles. A column with
    no finite value gets NULL replacements.
    """
    means = mean_values(df, cols)
    updates = {}
    for c in cols:
        v = _c(c).try_cast("double")
        bad = ~F.coalesce(is_finite(v), F.lit(False))
        if upper is not None:
            bad = bad | (v > F.lit(upper))
        updates[c] = F.when(bad, F.lit(means[c]).cast("double")).otherwise(v)
    return df.withColumns(updates)


def repair_non_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULL, NaN and +/-infinity with the finite mean; no upper limit."""
    return replace_extremes(df, cols, upper=None)


def clean_strings(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Trim and strip single quotes from string columns (all of them by default)."""
    targets = [
        c for c in (cols or df.columns) if isinstance(df.schema[c].dataType, T.StringType)
    ]
    return df.withColumns({c: clean_text(_c(c)) for c in targets}) if targets else df


def round_floats(df: DataFrame, scale: int = 2, exclude: Sequence[str] = ()) -> DataFrame:
    """Round every float and double column (except `exclude`) half-up to `scale` decimals."""
    targets = [c for c in df.columns if _is_fractional(df, c) and c not in exclude]
    return df.withColumns({c: F.round(_c(c), scale) for c in targets}) if targets else df


def statistics_exprs(
    df: DataFrame,
    missing_cols: Sequence[str] = (),
    median_cols: Sequence[str] = (),
    mean_cols: Sequence[str] = (),
    mode_cols: Sequence[str] = (),
    mode_domains: Mapping[str, Sequence[str]] | None = None,
    rel_error: float = 0.1,
) -> list[Column]:
    """Aggregate expressions for row count, missing counts, medians, finite means and modes."""
    mode_domains = mode_domains or {}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(missing_cols):
        aggs.append(F.count_if(missing_expr(df, c)).alias(f"miss{i}"))
    accuracy = max(1, int(round(1.0 / rel_error))) if rel_error > 0 else 1_000_000
    for i, c in enumerate(median_cols):
        v = _c(c).try_cast("double")
        aggs.append(F.percentile_approx(F.when(~F.isnan(v), v), 0.5, accuracy).alias(f"med{i}"))
    for i, c in enumerate(mean_cols):
        aggs.append(F.avg(_finite_or_null(c)).alias(f"mean{i}"))
    for i, c in enumerate(mode_cols):
        v = _c(c)
        if c in mode_domains:
            v = F.when(v.isin(list(mode_domains[c])), v)
        aggs.append(F.mode(v, deterministic=True).alias(f"mode{i}"))
    return aggs


def unpack_statistics(
    row: Mapping,
    missing_cols: Sequence[str] = (),
    median_cols: Sequence[str] = (),
    mean_cols: Sequence[str] = (),
    mode_cols: Sequence[str] = (),
) -> dict:
    return {
        "n": row["n"],
        "missing": {c: row[f"miss{i}"] for i, c in enumerate(missing_cols)},
        "median": {c: row[f"med{i}"] for i, c in enumerate(median_cols)},
        "mean": {c: row[f"mean{i}"] for i, c in enumerate(mean_cols)},
        "mode": {c: row[f"mode{i}"] for i, c in enumerate(mode_cols)},
    }


def column_statistics(
    df: DataFrame,
    missing_cols: Sequence[str] = (),
    median_cols: Sequence[str] = (),
    mean_cols: Sequence[str] = (),
    mode_cols: Sequence[str] = (),
    mode_domains: Mapping[str, Sequence[str]] | None = None,
    rel_error: float = 0.1,
) -> dict:
    """Row count, missing counts, medians, finite means and modes in a single aggregate.

    This is the one pass a cleaning plan needs: the result is bounded by the number of
    columns, and every fill then becomes a literal in one projection.
    """
    aggs = statistics_exprs(df, missing_cols, median_cols, mean_cols, mode_cols, mode_domains, rel_error)
    row = df.agg(*aggs).first()
    return unpack_statistics(row.asDict(), missing_cols, median_cols, mean_cols, mode_cols)
