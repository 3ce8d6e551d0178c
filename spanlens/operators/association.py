"""What goes with a category: chi-square tests, standardized shares and permutation importance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlens.functions.distributions import chi_square_upper_p
from spanlens.functions.hashing import unit_hash
from spanlens.operators.models import FittedClassifier
from spanlens.operators.sampling import rank_within
from spanlens.storage import stage

CHI_SQUARE_SCHEMA = "factor string, n bigint, chi_square double, dof bigint, p_value double, cramers_v double"


def melted(df: DataFrame, columns: Sequence[str], name: str, value: str, keep: Sequence[str]) -> DataFrame:
    """One row per row and column: `keep`, the column's name and its value; NULL values are left out."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns])
    return df.select(*keep, F.inline(pairs)).where(F.col(value).isNotNull())


def chi_square_tests(df: DataFrame, factors: Sequence[str], outcome: str) -> DataFrame:
    """Pearson's test of independence between each factor and the outcome, and Cramér's V.

    Rows with a NULL on either side are left out. Where one side has fewer than two values,
    the statistics are NULL. Only one row of sums per factor reaches the driver.
    """
    counts = melted(df.where(F.col(outcome).isNotNull()), factors, "factor", "value", [outcome])
    counts = counts.groupBy("factor", "value", outcome).agg(F.count("*").alias("o"))
    size = F.col("o").cast("decimal(20,0)")
    sums = counts.select(
        "*",
        F.sum(size).over(Window.partitionBy("factor")).alias("n"),
        F.sum(size).over(Window.partitionBy("factor", "value")).alias("in_value"),
        F.sum(size).over(Window.partitionBy("factor", outcome)).alias("in_outcome"),
    )
    product = F.col("in_value").cast("decimal(19,0)") * F.col("in_outcome").cast("decimal(19,0)")
    expected = F.col("in_value").cast("double") * F.col("in_outcome").cast("double") / F.col("n").cast("double")
    found = sums.groupBy("factor").agg(
        F.max("n").cast("long").alias("n"),
        F.count_distinct("value").alias("r"),
        F.count_distinct(outcome).alias("c"),
        F.sum((F.col("o") - expected) ** 2 / expected).alias("seen"),
        F.sum(product).alias("covered"),
    )
    rows = {r["factor"]: r for r in found.collect()}
    out = []
    for factor in factors:
        r = rows.get(factor)
        dof = (r["r"] - 1) * (r["c"] - 1) if r else 0
        if not dof:
            out.append((factor, r["n"] if r else 0, None, 0, None, None))
            continue
        # Pairs that never occur add their expected count; the difference of whole numbers is exact.
        chi = r["seen"] + (r["n"] ** 2 - int(r["covered"])) / r["n"]
        strength = (chi / (r["n"] * min(r["r"] - 1, r["c"] - 1))) ** 0.5
        out.append((factor, r["n"], chi, dof, chi_square_upper_p(chi, dof), strength))
    return df.sparkSession.createDataFrame(out, CHI_SQUARE_SCHEMA)


def with_smaller(df: DataFrame, group: str, value: str, size: str, name: str, cells: int = 256) -> DataFrame:
    """Add how many rows of the group have a smaller value; `size` says for how many rows each row stands.

    Values are cut into cells at approximate quantiles. Sums run within cells and are then
    shifted by the cells before, so no group is sorted in one task.
    """
    cuts = df.groupBy(group).agg(F.percentile_approx(value, [i / cells for i in range(1, cells)]).alias("__cuts"))
    placed = df.join(cuts, group).withColumn("__cell", F.size(F.filter("__cuts", lambda c: c < F.col(value)))).drop("__cuts")
    totals = placed.groupBy(group, "__cell").agg(F.sum(size).alias("__total"))
    earlier = Window.partitionBy(group).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, "__cell", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"))
    up_to = Window.partitionBy(group, "__cell").orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ties = Window.partitionBy(group, "__cell", value)
    within = F.sum(size).over(up_to) - F.sum(size).over(ties)
    return placed.join(before, [group, "__cell"]).withColumn(name, F.col("__before") + within).drop("__cell", "__before")


def standardized_shares(df: DataFrame, measures: Sequence[str], hit: Column, band: Column, parts: int = 5) -> DataFrame:
    """Share of hits in each fifth of each measure, as it is and with the bands weighted alike.

    Equal values share a part: part 1 + floor(parts * smaller / all). The adjusted share is
    the mean of the part's shares by band, weighted with how common each band is overall;
    bands that a part lacks are left out. Columns: measure, part, n, pct, adjusted_pct.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in measures], hit.cast("int").alias("hit"), band.alias("band"))
    rows = melted(rows, measures, "measure", "value", ["hit", "band"])
    rows = rows.where(~F.isnan("value") & (F.abs("value") < float("inf")))
    counts = rows.groupBy("measure", "value", "band").agg(F.count("*").alias("n"), F.sum("hit").alias("hits"))
    counts = with_smaller(stage(counts, "measure-values"), "measure", "value", "n", "smaller")
    sizes = counts.groupBy("measure").agg(F.sum("n").alias("all"))
    part = F.call_function("div", F.col("smaller") * parts, F.col("all")) + 1
    cells = counts.join(sizes, "measure").groupBy("measure", part.cast("int").alias("part"), "band")
    cells = cells.agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    weight = F.sum("n").over(Window.partitionBy("measure", "band"))
    cells = cells.withColumn("weight", weight)
    adjusted = F.sum(F.col("weight") * 100.0 * F.col("hits") / F.col("n")) / F.sum("weight")
    return cells.groupBy("measure", "part").agg(
        F.sum("n").alias("n"), (100.0 * F.sum("hits") / F.sum("n")).alias("pct"), adjusted.alias("adjusted_pct")
    )


def permutation_importance(
    model: FittedClassifier, rows: DataFrame, key: Sequence[str], label: str, shuffles: int = 5, seed: int = 42
) -> DataFrame:
    """How much accuracy a fitted model loses when one feature is shuffled among the rows.

    Columns: feature, baseline_accuracy, accuracy_drop (mean over the shuffles), rank. Rows are
    numbered in the order of their key's hash and, for each shuffle, in another order; rows
    with equal numbers trade values, so no task holds all rows.
    """
    features = list(model.features)
    rows = stage(rows.select(*key, *features, label), "importance-rows")
    drawn = rows.withColumn("__h", unit_hash(seed, key)).withColumn("__shuffle", F.lit(0))
    numbered = rank_within(drawn, "__shuffle", ["__h", *key], "__h", 1024, "__number")
    again = rows.withColumn("__shuffle", F.explode(F.sequence(F.lit(1), F.lit(shuffles))))
    again = again.withColumn("__h", unit_hash(seed, [*key, F.col("__shuffle"), F.lit("shuffle")]))
    givers = rank_within(again, "__shuffle", ["__h", *key], "__h", 1024, "__number")
    givers = givers.select("__number", "__shuffle", F.struct(*features).alias("__other"))
    pairs = numbered.select("__number", label, *features).join(givers, "__number")
    swapped = F.array(*[
        F.struct(F.lit(f).alias("feature"), *[(F.col(f"__other.{c}") if c == f else F.col(c)).alias(c) for c in features])
        for f in features
    ])
    shuffled = pairs.select(F.col(label).alias("__label"), F.inline(swapped))
    right = F.count_if(F.col("prediction") == F.col("__label"))
    hits = model.predict_proba(shuffled).groupBy("feature").agg(right.alias("hits"))
    base = model.predict_proba(rows.withColumnRenamed(label, "__label")).agg(right, F.count("*")).first()
    baseline = F.lit(base[0] / base[1] if base[1] else None).cast("double").alias("baseline_accuracy")
    drop = (F.lit(shuffles * base[0]) - F.col("hits")) / F.lit(shuffles * base[1])
    out = hits.select("feature", baseline, drop.alias("accuracy_drop"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("accuracy_drop"), "feature")  # one row per feature
    return out.withColumn("rank", F.row_number().over(order))


def drift_by_period(records: DataFrame, period: str, features: Sequence[str]) -> DataFrame:
    """How far each feature's values in a period lie from those of all earlier periods.

    drift is the largest difference between the two cumulative shares, over all values. NULL,
    NaN and infinite values are missing. Columns: period, feature, n (values used),
    pct_missing, n_before, drift (NULL where either side has no values).
    """
    used = {c: F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")) for c in features}
    values = records.select(F.col(period).alias("period"), *[v.alias(c) for c, v in used.items()])
    counts = values.groupBy("period").agg(F.count("*").alias("all"), *[F.count(c).alias(c) for c in features])
    earlier = Window.partitionBy("feature").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    counts = melted(counts, features, "feature", "n", ["period", "all"])
    counts = stage(counts.withColumn("n_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "period-counts")
    seen = melted(values, features, "feature", "value", ["period"]).groupBy("feature", "value", "period").agg(F.count("*").alias("c"))
    judged = counts.where("n > 0 AND n_before > 0").select("feature", F.col("period").alias("judged"), "n", "n_before")
    # Whole numbers: shares times both sizes. Values of the judged period add, earlier ones take away.
    weight = F.col("c").cast("decimal(19,0)") * F.when(F.col("period") == F.col("judged"), F.col("n_before")).otherwise(-F.col("n"))
    weighed = seen.join(judged, "feature").where("period <= judged").withColumn("series", F.struct("feature", "judged"))
    weighed = weighed.groupBy("series", "value").agg(F.sum(weight).alias("weight"))
    below = with_smaller(stage(weighed, "period-values"), "series", "value", "weight", "below", cells=16)
    gaps = below.groupBy("series").agg(F.max(F.abs("below")).cast("double").alias("gap"))
    gaps = gaps.select(F.col("series.feature").alias("feature"), F.col("series.judged").alias("period"), "gap")
    return counts.join(gaps, ["feature", "period"], "left").select(
        "period", "feature", "n", (100.0 * (F.col("all") - F.col("n")) / F.col("all")).alias("pct_missing"), "n_before",
        (F.col("gap") / (F.col("n").cast("double") * F.col("n_before"))).alias("drift"),
    )
