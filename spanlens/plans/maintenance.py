"""Work lists for maintenance: which structures come first, and where their traffic can go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlens import presets
from spanlens.functions.labels import risk_label
from spanlens.operators.bundles import group_places
from spanlens.operators.places import nearest_place, valid_position
from spanlens.plans.assets import current_from_feed
from spanlens.plans.condition_study import assets
from spanlens.plans.inventory import write_table
from spanlens.storage import new_scratch_dir, stage

KEY = list(presets.STRUCTURE_KEY)
COND = presets.CONDITION
TRAFFIC = "Average_Daily_Traffic"
COST = "Total_Project_Cost"
HIGH_RISK = "High Risk - Immediate Maintenance"
#: Structures at most this far apart can share a repair contract.
BUNDLE_KM = 5.0


def worklist(structures: DataFrame) -> DataFrame:
    """Poor structures at high risk, busiest first within each jurisdiction, each with its detour.

    The detour is the nearest structure in Good or Fair condition, in whatever jurisdiction.
    Traffic above the credible limit counts as none. Structures without valid coordinates are
    listed without a detour and are none themselves.
    """
    urgent = structures.where((F.col(COND) == "Poor") & (F.col("Risk_Label") == HIGH_RISK))
    sound = structures.where(F.col(COND).isin("Good", "Fair") & valid_position())
    detours = nearest_place(urgent.where(valid_position()), sound, KEY)
    detours = detours.select("lat", "lon", *[F.col(k).alias(f"detour_{k}") for k in KEY], F.col("km").alias("detour_km"))
    credible = F.when(F.col(TRAFFIC) <= presets.EXTREME_LIMIT, F.col(TRAFFIC)).otherwise(0)
    order = Window.partitionBy("State_Code").orderBy(F.desc(credible), "Structure_Number")
    at = [F.when(valid_position(), F.col(c).cast("double")).alias(a) for c, a in (("Latitude", "lat"), ("Longitude", "lon"))]
    ranked = urgent.select(*KEY, F.row_number().over(order).alias("priority"), F.col(TRAFFIC).cast("int").alias(TRAFFIC), *at)
    return ranked.join(detours, ["lat", "lon"], "left").drop("lat", "lon")


def maintenance_worklist(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write each jurisdiction's list of urgent structures with the nearest sound structure for their traffic."""
    inputs = ["Bridge_Age_yr", TRAFFIC, "Total_Precipitation", "Average_Temperature"]
    table = assets(spark, base_dir, [*inputs, COND, "Latitude", "Longitude"])
    table = table.withColumns({c: F.lit(None).cast("double") for c in ("Latitude", "Longitude") if c not in table.columns})
    table = stage(table.withColumn("Risk_Label", risk_label()), "rated-structures")
    return write_table(worklist(table), out_path or new_scratch_dir(spark, "maintenance-worklist"))


def bundles(structures: DataFrame, within_km: float = BUNDLE_KM) -> DataFrame:
    """Poor structures of each jurisdiction in groups that are joined by steps of at most `within_km`.

    A group is named after its smallest structure number. `total_cost` adds up its finite project
    costs and is null without any. Structures without valid coordinates stand alone.
    """
    cost = F.when(F.abs(COST) < float("inf"), F.col(COST)).alias("cost")
    at = [F.col(c).cast("double").alias(a) for c, a in (("Latitude", "lat"), ("Longitude", "lon"))]
    poor = structures.where(F.col(COND) == "Poor")
    poor = poor.select(F.col("State_Code").alias("area"), "Structure_Number", cost, *at, valid_position().alias("placed"))
    poor = stage(poor, "poor-structures")
    grouped = stage(group_places(poor.where("placed"), within_km), "grouped-structures")
    totals = grouped.groupBy("place_group").agg(
        F.min("Structure_Number").alias("bundle_id"), F.count("*").alias("n_structures"), F.sum("cost").alias("total_cost")
    )
    columns = [F.col("area").alias("State_Code"), "Structure_Number", "bundle_id", "n_structures", "total_cost"]
    alone = poor.where("NOT placed").withColumns(
        {"bundle_id": F.col("Structure_Number"), "n_structures": F.lit(1).cast("long"), "total_cost": F.col("cost")}
    )
    return grouped.join(totals, "place_group").select(*columns).unionByName(alone.select(*columns))


def repair_bundles(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write which Poor structures lie close enough together to be repaired under one contract."""
    current = current_from_feed(spark, base_dir, [COND, COST, "Latitude", "Longitude"])
    return write_table(bundles(current), out_path or new_scratch_dir(spark, "repair-bundles"))
