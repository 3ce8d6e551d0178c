"""Seeded splits, stratified folds and minority oversampling, all independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlens.functions.hashing import unit_hash
from spanlens.operators.neighbours import nearest_neighbours


def with_split_hash(df: DataFrame, key: Sequence[str], seed: int = 42, name: str = "__h") -> DataFrame:
    return df.withColumn(name, unit_hash(seed, key))


def train_test_split(
    df: DataFrame, key: Sequence[str], test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add `is_test`: true where the seeded key hash falls below `test_size`.

    The hash depends only on the key, so the split is repeatable under any partitioning
    and the test share is about, not exactly, `test_size`.
    """
    return df.withColumn("is_test", unit_hash(seed, key) < F.lit(test_size))


def rank_within(
    df: DataFrame,
    label: str,
    order: Sequence[str],
    bucket_col: str,
    buckets: int,
    name: str = "__rank",
) -> DataFrame:
    """1-based row number within each `label`, in `order`, without a window per label.

    `bucket_col` must be a value in [0, 1) that is the leading term of `order`. Rows are
    ranked inside (label, bucket) windows, which spread a large class over many tasks,
    then shifted by the sizes of the earlier buckets of the same label (a table of
    labels x buckets, small enough for the planner to broadcast).
    """
    b = F.least(F.floor(F.col(bucket_col) * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    df = df.withColumn("__bucket", b)
    sizes = df.groupBy(label, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0))).drop("__size")
    w = Window.partitionBy(label, "__bucket").orderBy(*[F.col(o) for o in order])
    ranked = df.withColumn("__local", F.row_number().over(w))
    ranked = ranked.join(offsets, [label, "__bucket"])
    return ranked.withColumn(name, F.col("__local") + F.col("__offset")).drop("__local", "__offset", "__bucket")


def stratified_folds(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    k: int = 3,
    seed: int = 42,
    buckets: int = 4096,
    fold_col: str = "fold",
) -> DataFrame:
    """Fold ids 0..k-1 that keep class proportions: rows of each class are numbered in
    order of (key hash, key) and dealt round-robin, so fold sizes differ by at most one."""
    hashed = with_split_hash(df, key, seed)
    ranked = rank_within(hashed, label, ["__h", *key], "__h", buckets)
    return ranked.withColumn(fold_col, ((F.col("__rank") - 1) % k).cast("int")).drop("__rank", "__h")


def smote(
    rows: DataFrame,
    key: Sequence[str],
    cols: Sequence[str],
    label: str,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Grow every smaller class to the size of the largest with synthetic rows.

    A class of n rows short of M by D gets D synthetic rows spread over its rows as
    parents (counts differ by at most one, the extra ones to the lowest hash ranks).
    Each synthetic row lies at p + u (q - p) between its parent p and one of p's k
    nearest same-class rows q; the neighbour and u come from a seeded hash of the
    parent key and the copy number. Originals keep synthetic_no 0 and are unchanged.
    """
    key = list(key)
    cols = list(cols)
    rows = rows.select(*key, *[F.col(c).cast("double").alias(c) for c in cols], label)
    sizes = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    biggest = max(sizes.values())
    deficits = {c: biggest - n for c, n in sizes.items() if n < biggest}
    originals = rows.withColumn("synthetic_no", F.lit(0)).withColumn("is_synthetic", F.lit(False))
    originals = originals.select(*key, "synthetic_no", *cols, label, "is_synthetic")
    if not deficits:
        return originals
    spark = rows.sparkSession
    plan = spark.createDataFrame(
        [(c, int(sizes[c]), int(d)) for c, d in deficits.items()], f"{label} string, __n bigint, __d bigint"
    )
    minority = rows.join(plan.select(label), label, "left_semi")
    hashed = with_split_hash(minority, key, seed).join(plan, label)
    ranked = rank_within(hashed, label, ["__h", *key], "__h", 1024)
    copies = (F.floor(F.col("__d") / F.col("__n")) + F.when(F.col("__rank") <= F.col("__d") % F.col("__n"), 1).otherwise(0)).cast("int")
    parents = ranked.withColumn("__copies", copies).where(F.col("__copies") > 0)
    nbrs = nearest_neighbours(minority, key, cols, label, k)
    nbr_arrays = nbrs.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("nbr_rank", *[F.col(f"nbr_{c}") for c in cols]))).alias("__nbrs")
    )
    expanded = parents.join(nbr_arrays, key).withColumn(
        "synthetic_no", F.explode(F.sequence(F.lit(1), F.col("__copies")))
    )
    pick = F.floor(unit_hash(seed, [*key, "synthetic_no", F.lit("neighbour")]) * F.size("__nbrs")).cast("int")
    u = unit_hash(seed, [*key, "synthetic_no", F.lit("gap")])
    chosen = F.element_at(F.col("__nbrs"), pick + 1)
    synthetic = expanded.select(
        *key,
        F.col("synthetic_no").cast("int").alias("synthetic_no"),
        *[(F.col(c) + u * (chosen.getField(f"nbr_{c}") - F.col(c))).alias(c) for c in cols],
        label,
        F.lit(True).alias("is_synthetic"),
    )
    return originals.unionByName(synthetic)
