"""Inventory jobs: ingest the feed, validate files and records, keep current structures,
apply corrections and produce the cleaned analysis table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens import presets
from spanlens.functions.text import clean_text, parse_typed
from spanlens.operators import profiling
from spanlens.plans.assets import (
    current_from_feed,
    keyed_feed,
    value_types,
    latest_per_key,
    prepare_assets as prepare_table,
    typed_feed,
)
from spanlens.plans.current_table import CurrentTable
from spanlens.sources import validation
from spanlens.sources.feed import (
    read_batches,
    read_feed,
    read_fixes,
    rename_inventory,
)
from spanlens.storage import new_scratch_dir, stage


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as parquet at a new `path` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_raw_records(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Read the feed with its declared schema, name and type it, keep each record once and
    write the typed record table (to `out_path`, or a fresh folder under the checkpoint dir)."""
    return write_table(typed_feed(spark, base_dir), out_path or new_scratch_dir(spark, "typed-records"))


def validate_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each arrived file against its declared row count: arrived, repeated, matching."""
    return validation.batch_counts(read_batches(spark, base_dir), read_feed(spark, base_dir))


def quarantine_invalid_records(
    spark: SparkSession, base_dir: str, out_path: str | None = None
) -> DataFrame:
    """Every record breaking a validation rule, once per rule, written apart from the typed table."""
    cleaned = validation.cleaned_text_records(read_feed(spark, base_dir))
    bad = validation.rule_violations(cleaned)
    return write_table(bad, out_path or new_scratch_dir(spark, "quarantine"))


def submitted_structures(feed: DataFrame) -> DataFrame:
    """Distinct (state_code, structure_number) of the feed, cleaned and typed."""
    named = rename_inventory(feed)
    return named.select(
        parse_typed(clean_text("State_Code"), "int").alias("state_code"),
        clean_text("Structure_Number").alias("structure_number"),
    ).distinct()


def orphan_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrections naming a structure that was never submitted."""
    fixes = read_fixes(spark, base_dir)
    known = submitted_structures(read_feed(spark, base_dir))
    keyed = fixes.withColumn("__sn", F.btrim("structure_number"))
    orphans = keyed.join(
        known.withColumnRenamed("structure_number", "__sn"), ["state_code", "__sn"], "left_anti"
    )
    return orphans.select("fix_id", "state_code", "structure_number", "field_name", "action", "fixed_at")


FIX_FIELDS = (
    "Bridge_Condition",
    "Average_Daily_Traffic",
    "Year_Built",
    "Latitude",
    "Longitude",
    "Main_Span_Material",
    "Total_Project_Cost",
    "Owner_Agency",
)


def apply_fixes(current: DataFrame, fixes: DataFrame, fields=FIX_FIELDS) -> DataFrame:
    """Apply logged corrections and retirements to current structures.

    Only corrections made after the structure's winning submission count. Per structure
    and field the latest counting `set` wins (ties to the larger fix_id); a counting
    `retire` at or after every winning `set` removes the structure. The correction log is
    reduced to one row per structure before it meets the (much larger) current table.
    """
    key = list(presets.STRUCTURE_KEY)
    fx = fixes.select(
        F.col("state_code").alias("State_Code"),
        F.btrim("structure_number").alias("Structure_Number"),
        "fix_id",
        "field_name",
        "new_value",
        "action",
        "fixed_at",
    )
    received = current.select(*key, "received_at")
    counting = fx.join(received, key, "inner").where(F.col("fixed_at") > F.col("received_at"))
    sets = counting.where(F.col("action") == "set")
    winners = sets.groupBy(*key, "field_name").agg(
        F.max_by(F.struct("new_value", "fixed_at"), F.struct("fixed_at", "fix_id")).alias("w")
    )
    per_structure = winners.groupBy(*key).agg(
        F.map_from_entries(F.collect_list(F.struct("field_name", "w"))).alias("fixes"),
        F.max("w.fixed_at").alias("last_set_at"),
    )
    retires = counting.where(F.col("action") == "retire").groupBy(*key).agg(
        F.max("fixed_at").alias("retired_at")
    )
    summary = per_structure.join(retires, key, "full_outer")
    joined = current.join(summary, key, "left")
    retired = F.col("retired_at").isNotNull() & (
        F.col("last_set_at").isNull() | (F.col("retired_at") >= F.col("last_set_at"))
    )
    kept = joined.where(~retired)
    out = [F.col(k) for k in key]
    for f in fields:
        w = F.col("fixes").getItem(f)
        fixed = parse_typed(clean_text(w.getField("new_value")), presets.INVENTORY_TYPES[f])
        out.append(F.when(w.isNotNull(), fixed).otherwise(F.col(f)).alias(f))
    out.append(F.coalesce(F.col("last_set_at"), F.col("received_at")).alias("last_change_at"))
    return kept.select(*out)


def apply_record_fixes(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the corrected current table: fixes applied, retired structures removed."""
    # Staged, because the corrections look at it twice.
    current = stage(current_from_feed(spark, base_dir, FIX_FIELDS), "current-structures")
    fixed = apply_fixes(current, read_fixes(spark, base_dir))
    return write_table(fixed, out_path or new_scratch_dir(spark, "corrected-current"))


def upsert_current_assets(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge arrived files into the current table, a year of arrivals at a time.

    Files are merged in order of arrival; the result does not depend on how the files
    are grouped, and re-running resumes from the last committed version.
    """
    table = CurrentTable(spark, table_path or new_scratch_dir(spark, "current-assets"), types=value_types())
    feed = keyed_feed(spark, base_dir)
    batches = read_batches(spark, base_dir)
    years = [
        r["y"] for r in batches.select(F.year("arrived_at").alias("y")).distinct().orderBy("y").collect()
    ]
    for y in years[1:]:
        table.merge_pending(feed, batches, arrived_before=datetime(y, 1, 1, tzinfo=timezone.utc))
    table.merge_pending(feed, batches)
    return table.read()


def prepare_assets(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned analysis table and a report of the sparse columns it dropped."""
    prepared = prepare_table(current_from_feed(spark, base_dir))
    path = out_path or new_scratch_dir(spark, "assets")
    spark.createDataFrame(
        [(c,) for c in prepared.dropped_columns], "dropped_column string"
    ).write.parquet(f"{path}/_dropped_columns")
    return write_table(prepared.table, f"{path}/table")


# -- profiles of the typed record table -------------------------------------------------


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and schema of the raw feed."""
    return profiling.table_shape(read_feed(spark, base_dir))


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the typed record table."""
    return profiling.missing_counts(typed_feed(spark, base_dir))


def missing_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of missing values per column of the typed record table."""
    return profiling.missing_percent(typed_feed(spark, base_dir))


def incomplete_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the typed record table with at least one missing value."""
    return profiling.incomplete_columns(typed_feed(spark, base_dir))


def missing_percent_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per submitting jurisdiction and column."""
    return profiling.missing_percent_by_group(typed_feed(spark, base_dir), "State_Code")


def distinct_condition_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submitted condition values with their counts and whether they are in the domain."""
    typed = typed_feed(spark, base_dir)
    counts = typed.groupBy(presets.CONDITION).agg(F.count(F.lit(1)).alias("n"))
    in_domain = F.coalesce(F.col(presets.CONDITION).isin(list(presets.CONDITION_CLASSES)), F.lit(False))
    return counts.withColumn("in_domain", in_domain)


def submission_lateness_by_state(spark: SparkSession, base_dir: str, late_after_days: int = 90) -> DataFrame:
    """Per submitting jurisdiction: records, records without an inspection time, records that
    arrived more than `late_after_days` after their inspection, and the late share of the
    records that have one. Finds senders whose data arrive stale."""
    typed = typed_feed(spark, base_dir)
    lag = F.unix_micros("received_at") - F.unix_micros("inspected_at")
    late = lag > F.lit(late_after_days * 86_400_000_000)
    out = typed.groupBy("State_Code").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("inspected_at").isNull()).alias("n_without_inspection"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
    )
    dated = F.col("n_records") - F.col("n_without_inspection")
    return out.withColumn("pct_late", F.try_divide(F.lit(100.0) * F.col("n_late"), dated))
