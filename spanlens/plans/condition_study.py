"""The condition study: how condition, age, material, climate and region relate.

Every job reads the feed under `base_dir`, builds the cleaned analysis table and
answers one question with grouped aggregates that stay on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens import presets
from spanlens.operators import summaries
from spanlens.plans.assets import prepared_from_feed

LT = presets.LOCATION_TYPE
COND = presets.CONDITION


def assets(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The cleaned analysis table, one row per current structure; with `columns`, only these and the key."""
    return prepared_from_feed(spark, base_dir, columns).table


def coastal_inland_condition_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percentage of each condition within coastal and inland structures."""
    out = summaries.group_share(assets(spark, base_dir, [LT, COND]), LT, COND)
    return out.select(LT, COND, "n", "Percentage")


def condition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structures per condition."""
    return summaries.group_count(assets(spark, base_dir, [COND]), [COND])


def age_by_condition_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean age of the structures in each condition."""
    return summaries.group_means(assets(spark, base_dir, [COND, "Bridge_Age_yr"]), [COND], {"avg_age": "Bridge_Age_yr"})


def climate_means_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean age and climate exposure of coastal and inland structures (NaN skipped)."""
    measures = {
        "avg_age": "Bridge_Age_yr",
        "avg_temperature": "Average_Temperature",
        "avg_precipitation": "Total_Precipitation",
        "avg_days_below_0c": "Number_of_Days_with_Temperature_Below_0C",
        "avg_wind_speed": "Mean_Wind_Speed",
    }
    return summaries.group_means(assets(spark, base_dir, [LT, *measures.values()]), [LT], measures, skip_nan=True)


def location_condition_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good, Fair and Poor percentages side by side for each location type."""
    return summaries.share_pivot(assets(spark, base_dir, [LT, COND]), LT, COND, presets.CONDITION_CLASSES)


def location_condition_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ordinal condition (Poor 0, Fair 1, Good 2) per location type."""
    return summaries.ordinal_score(assets(spark, base_dir, [LT, COND]), LT, COND, presets.CONDITION_ORDER)


def material_condition_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage of each condition within each main span material (NULL material dropped)."""
    out = summaries.group_share(assets(spark, base_dir, ["Main_Span_Material", COND]), "Main_Span_Material", COND)
    return out.select("Main_Span_Material", COND, "n", "Percentage")


def material_frequency_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main span materials ranked by how many structures use them."""
    return summaries.frequency_rank(assets(spark, base_dir, ["Main_Span_Material"]), "Main_Span_Material")


# -- model features and labels ------------------------------------------------------

KEY = list(presets.STRUCTURE_KEY)
FEATURES = list(presets.MODEL_FEATURES)


def feature_rows(assets_df: DataFrame) -> DataFrame:
    """Key, the four model features as doubles, condition and location type."""
    return assets_df.select(
        *KEY, *[F.col(c).cast("double").alias(c) for c in FEATURES], COND, LT
    )


def drop_missing_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structures whose four model features are all present (infinities kept)."""
    from spanlens.operators.cleaning import drop_missing_rows

    return drop_missing_rows(feature_rows(assets(spark, base_dir, [*FEATURES, COND, LT])), FEATURES)


def replace_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features with missing, non-finite and over-limit values set to the finite mean."""
    from spanlens.operators.cleaning import replace_extremes as replace

    rows = feature_rows(assets(spark, base_dir, [*FEATURES, COND, LT])).select(*KEY, *FEATURES)
    return replace(rows, FEATURES, upper=presets.EXTREME_LIMIT)


def repair_non_finite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features with missing and infinite values set to the finite mean; no upper limit."""
    from spanlens.operators.cleaning import repair_non_finite as repair

    return repair(feature_rows(assets(spark, base_dir, [*FEATURES, COND, LT])).select(*KEY, *FEATURES), FEATURES)


def ordinal_condition_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition coded Poor 0, Fair 1, Good 2."""
    from spanlens.functions.labels import ordinal_code

    a = assets(spark, base_dir, [COND])
    return a.select(*KEY, COND, ordinal_code(COND).alias("Condition_Code"))


def risk_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintenance risk of every structure by the ordered rules."""
    from spanlens.functions.labels import risk_label as risk

    return assets(spark, base_dir, FEATURES).select(*KEY, risk().alias("Risk_Label"))


def first_row_per_risk_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """One example structure (the smallest key) for each risk label."""
    from spanlens.functions.labels import risk_label as risk

    labelled = feature_rows(assets(spark, base_dir, [*FEATURES, COND, LT])).withColumn("Risk_Label", risk())
    return summaries.first_per_key(labelled, ["Risk_Label"], KEY, [*KEY, *FEATURES])


def risk_label_counts_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structures per risk label within each location type."""
    from spanlens.functions.labels import risk_label as risk

    labelled = assets(spark, base_dir, [LT, *FEATURES]).withColumn("Risk_Label", risk())
    return summaries.group_count(labelled, [LT, "Risk_Label"])


# -- statistics ---------------------------------------------------------------------

CORRELATION_COLUMNS = (
    "Average_Relative_Humidity",
    "Average_Temperature",
    "Number_of_Days_with_Measurable_Precipitation",
    "Number_of_Days_with_Temperature_Below_0C",
    "Total_Precipitation",
    "Average_Daily_Traffic",
    "Bridge_Age_yr",
)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations among climate, traffic and age, with pairwise deletion."""
    from spanlens.operators.stats import correlation_matrix as corr

    return corr(assets(spark, base_dir, CORRELATION_COLUMNS), CORRELATION_COLUMNS)


def welch_age_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do coastal (a) and inland (b) structures differ in mean age? Welch's t-test."""
    from spanlens.operators.stats import welch_t_test

    return welch_t_test(assets(spark, base_dir, [LT, "Bridge_Age_yr"]), "Bridge_Age_yr", LT, "Coastal", "Inland")


def age_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of age per location type."""
    from spanlens.operators.stats import box_stats

    out = box_stats(assets(spark, base_dir, [LT, "Bridge_Age_yr"]), "Bridge_Age_yr", LT)
    return out.select(LT, "n", "q1", "median", "q3", "low", "high", "n_outliers")


def approx_age_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate age quartiles per location type from mergeable sketches."""
    from spanlens.operators.stats import approx_quartiles

    return approx_quartiles(assets(spark, base_dir, [LT, "Bridge_Age_yr"]), "Bridge_Age_yr", LT)


def complete_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis rows whose four model features are all finite."""
    from spanlens.operators.features import finite_rows

    return finite_rows(feature_rows(assets(spark, base_dir, [*FEATURES, COND, LT])), FEATURES)


def describe_features_by_traffic_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of the standardized features within each traffic band."""
    from spanlens.functions.labels import traffic_band
    from spanlens.operators.features import standardize
    from spanlens.operators.stats import describe_by_group

    rows = complete_feature_rows(spark, base_dir)
    z_names = [f"z_{c}" for c in FEATURES]
    _, scaled = standardize(rows, FEATURES, z_names)
    banded = scaled.withColumn("band", traffic_band("Average_Daily_Traffic"))
    return describe_by_group(banded, "band", z_names, FEATURES)


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population z-scores of the four model features over the complete rows."""
    from spanlens.operators.features import standardize

    outs = ["z_age", "z_traffic", "z_temperature", "z_precipitation"]
    _, scaled = standardize(complete_feature_rows(spark, base_dir), FEATURES, outs)
    return scaled.select(*KEY, *outs)


# -- jurisdictions and regions ----------------------------------------------------------


def state_condition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per jurisdiction: name, region, structures, Poor share, mean age and traffic.

    Structures are reduced to one row per jurisdiction before meeting the lookup.
    """
    from spanlens.sources.feed import read_jurisdictions

    per_state = assets(spark, base_dir, [COND, "Bridge_Age_yr", "Average_Daily_Traffic"]).groupBy("State_Code").agg(
        F.count(F.lit(1)).alias("n_structures"),
        (F.lit(100.0) * F.count_if(F.col(COND) == "Poor") / F.count(F.lit(1))).alias("pct_poor"),
        F.avg(F.col("Bridge_Age_yr").cast("double")).alias("avg_age"),
        F.avg(F.col("Average_Daily_Traffic").cast("double")).alias("avg_daily_traffic"),
    )
    lookup = read_jurisdictions(spark, base_dir).select(
        F.col("state_code").alias("State_Code"), "state_name", "region"
    )
    out = per_state.join(lookup, "State_Code", "left")
    return out.select("State_Code", "state_name", "region", "n_structures", "pct_poor", "avg_age", "avg_daily_traffic")


def approx_cost_medians_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median project and bridge improvement cost per jurisdiction (10% rank error)."""
    from spanlens.functions.text import is_finite
    from spanlens.plans.assets import current_from_feed

    current = current_from_feed(spark, base_dir, ["Total_Project_Cost", "Bridge_Improvement_Cost"])
    accuracy = int(round(1 / presets.MEDIAN_REL_ERROR))
    proj = F.when(is_finite(F.col("Total_Project_Cost")), F.col("Total_Project_Cost"))
    bridge = F.when(is_finite(F.col("Bridge_Improvement_Cost")), F.col("Bridge_Improvement_Cost"))
    return current.groupBy("State_Code").agg(
        F.count(proj).alias("n_project"),
        F.percentile_approx(proj, 0.5, accuracy).alias("median_project_cost"),
        F.count(bridge).alias("n_bridge"),
        F.percentile_approx(bridge, 0.5, accuracy).alias("median_bridge_cost"),
    )


def region_climate_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean climate exposure per region: finite sums and counts per jurisdiction, then per region."""
    from spanlens.functions.text import is_finite
    from spanlens.sources.feed import read_jurisdictions

    measures = {
        "avg_temperature": "Average_Temperature",
        "avg_precipitation": "Total_Precipitation",
        "avg_freeze_thaw": "Number_of_Freeze_Thaw_Cycles",
        "avg_snowfall_days": "Number_of_Snowfall_Days",
    }
    aggs = [F.count(F.lit(1)).alias("n")]
    for out, c in measures.items():
        v = F.col(c).cast("double")
        fv = F.when(is_finite(v), v)
        aggs += [F.sum(fv).alias(f"s_{out}"), F.count(fv).alias(f"c_{out}")]
    per_state = assets(spark, base_dir, list(measures.values())).groupBy("State_Code").agg(*aggs)
    lookup = read_jurisdictions(spark, base_dir).select(F.col("state_code").alias("State_Code"), "region")
    joined = per_state.join(lookup, "State_Code", "left")
    final = [F.sum("n").alias("n")]
    for out in measures:
        final.append(F.try_divide(F.sum(f"s_{out}"), F.sum(f"c_{out}")).alias(out))
    return joined.groupBy("region").agg(*final)


# -- training-set preparation ---------------------------------------------------------


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alphabetical class codes learned by a StringIndexer, with the rows per class."""
    from spanlens.operators.models import fit_label_encoder

    a = assets(spark, base_dir, [COND])
    encoder = fit_label_encoder(a, COND)
    counts = summaries.group_count(a.where(F.col(COND).isNotNull()), [COND])
    coded = encoder.transform(counts).withColumn("label_index", F.col("label_index").cast("int"))
    return coded.select(COND, "label_index", "n")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 80/20 split of structures by key hash."""
    from spanlens.operators.sampling import train_test_split as split

    return split(assets(spark, base_dir, []).select(*KEY), KEY, presets.TEST_FRACTION, presets.SEED)


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three class-preserving folds over the training rows."""
    from spanlens.operators.sampling import stratified_folds as folds
    from spanlens.operators.sampling import train_test_split as split

    rows = split(assets(spark, base_dir, [COND]).select(*KEY, COND), KEY, presets.TEST_FRACTION, presets.SEED)
    train = rows.where(~F.col("is_test")).drop("is_test")
    return folds(train, KEY, COND, k=3, seed=presets.SEED).select(*KEY, COND, "fold")


def condition_shares_by_age_band(spark: SparkSession, base_dir: str, width: int = 10) -> DataFrame:
    """Share of each condition within each age band (0-9, 10-19, ... years; NULL age dropped).

    Shows how condition falls with age, the driver the study's risk rules rely on.
    """
    a = assets(spark, base_dir, [COND, "Bridge_Age_yr"]).where(F.col("Bridge_Age_yr").isNotNull())
    banded = a.withColumn("age_band", (F.floor(F.col("Bridge_Age_yr") / F.lit(width)) * F.lit(width)).cast("int"))
    out = summaries.group_share(banded, "age_band", COND)
    return out.select("age_band", COND, "n", "Percentage")
