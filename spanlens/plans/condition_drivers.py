"""What goes with a structure's condition: attributes, climate, and what forecasts rely on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens import presets
from spanlens.functions.labels import band
from spanlens.operators import association, cleaning, models
from spanlens.operators.features import standardize
from spanlens.operators.odds import fit_odds
from spanlens.plans.assets import current_from_feed
from spanlens.plans.condition_models import FEATURES, KEY, model_rows
from spanlens.plans.condition_study import assets
from spanlens.sources.feed import read_feed, rename_inventory, type_inventory
from spanlens.storage import stage

COND = presets.CONDITION
#: Categories whose link with condition is tested.
FACTORS = (
    presets.LOCATION_TYPE,
    "Owner_Agency",
    "Main_Span_Material",
    "Main_Span_Design",
    "Prevailing_Wind_Direction",
    "Time_of_Wetness",
)
#: Measures of a harsh climate, and the ages that part the bands compared with each other.
CLIMATE = ("Average_Temperature", "Total_Precipitation", "Number_of_Freeze_Thaw_Cycles", "Number_of_Snowfall_Days")
AGE_CUTS = (25, 50, 75)


def condition_association_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which categories of structures go with their condition, and how strongly."""
    table = assets(spark, base_dir, [*FACTORS, COND])
    return association.chi_square_tests(table, [c for c in FACTORS if c in table.columns], COND)


def climate_effect_on_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of Poor structures by fifths of climate measures, with differences in age taken out."""
    current = current_from_feed(spark, base_dir, [*CLIMATE, "Bridge_Age_yr", COND])
    known = current.where(F.col(COND).isin(*presets.CONDITION_CLASSES) & F.col("Bridge_Age_yr").isNotNull())
    shares = association.standardized_shares(known, CLIMATE, F.col(COND) == "Poor", band("Bridge_Age_yr", AGE_CUTS))
    names = {"part": "fifth", "pct": "pct_poor", "adjusted_pct": "adjusted_pct_poor"}
    return shares.withColumnsRenamed(names)


def condition_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the forest's forecast of held-out structures relies on each feature."""
    rows = model_rows(spark, base_dir)
    model = models.fit_random_forest(rows.where("NOT is_test"), FEATURES, COND, trees=100, seed=presets.SEED)
    return association.permutation_importance(model, rows.where("is_test"), KEY, COND, seed=presets.SEED)


def odds_of(structures: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Odds ratios of being Poor per standard deviation of each feature and for a coastal location.

    Terms without a value, or with only one, are left out of the model and hold NULLs. So do
    all terms when there is no unique finite maximum.
    """
    rows = structures.select(
        *[F.col(c).cast("double").alias(c) for c in features],
        F.coalesce(F.col(presets.LOCATION_TYPE) == "Coastal", F.lit(False)).cast("double").alias("Coastal"),
        F.lit(1.0).alias("intercept"),
        F.coalesce(F.col(COND) == "Poor", F.lit(False)).alias("poor"),
    )
    rows = stage(cleaning.replace_extremes(rows, features, upper=presets.EXTREME_LIMIT), "odds-rows")
    limits = rows.agg(*[F.struct(F.min(c), F.max(c)).alias(c) for c in [*features, "Coastal"]]).first()
    used = [c for c in [*features, "Coastal"] if limits[c][0] is not None and limits[c][0] < limits[c][1]]
    _, scaled = standardize(rows, [c for c in used if c != "Coastal"], [f"z_{c}" for c in used if c != "Coastal"])
    columns = [*[f"z_{c}" if c != "Coastal" else c for c in used], "intercept"]
    found = fit_odds(stage(scaled.select(*columns, "poor"), "odds-terms"), columns, "poor")
    out = {}
    if found:
        for term, b, error in zip([*used, "intercept"], *found):
            out[term] = tuple(math.exp(b + z * error) for z in (0, -1.96, 1.96))
    rows = [(term, *out.get(term, (None, None, None))) for term in [*features, "Coastal", "intercept"]]
    return structures.sparkSession.createDataFrame(rows, "term string, odds_ratio double, ci_low double, ci_high double")


def poor_condition_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much age, traffic, climate and a coastal location change the odds of being Poor."""
    return odds_of(assets(spark, base_dir, [*FEATURES, presets.LOCATION_TYPE, COND]))


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the records of each month lie from all earlier ones, to see when a model needs refitting."""
    named = rename_inventory(read_feed(spark, base_dir))
    records = type_inventory(named.select("record_id", "received_at", *FEATURES).dropDuplicates(["record_id"]))
    records = records.withColumn("month", F.date_trunc("month", "received_at"))
    return association.drift_by_period(records, "month", FEATURES).withColumnRenamed("period", "month")
