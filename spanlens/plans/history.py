"""The inventory over time: dated versions of every structure, monthly condition counts and
how condition changes between inspections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlens import presets
from spanlens.functions.text import clean_text, parse_typed
from spanlens.operators import models
from spanlens.operators.fits import class_number
from spanlens.operators.sampling import train_test_split
from spanlens.plans.assets import keyed_feed, value_types
from spanlens.plans.inventory import FIX_FIELDS, write_table
from spanlens.sources.feed import read_feed, read_fixes, type_inventory
from spanlens.storage import new_scratch_dir, stage

KEY = list(presets.STRUCTURE_KEY)
COND = presets.CONDITION
CLASSES = list(presets.CONDITION_CLASSES)
FEATURES = list(presets.MODEL_FEATURES)

# Order of events at one instant: corrections, retirements, submissions.
_SET, _RETIRE, _SUBMIT = 0, 1, 2


def _submissions(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Typed submissions of keyed structures; repeated rows stay, as they change nothing."""
    rows = keyed_feed(spark, base_dir).select(*KEY, *columns).dropna(subset=KEY)
    return type_inventory(rows, {c: presets.INVENTORY_TYPES[c] for c in columns if c in presets.INVENTORY_TYPES})


def _set_to(value: Column) -> Column:
    """A value that an event gives a field; unlike the value itself it is never NULL."""
    return F.struct(value.alias("to"))


def structure_events(submissions: DataFrame, fixes: DataFrame, fields: tuple[str, ...] = FIX_FIELDS) -> DataFrame:
    """Submissions and corrections as one table of events.

    Columns: key, at, kind, number (order within an instant) and, for each field, the value
    that the event gives it, wrapped so that NULL means the field is left as it was.
    """
    submitted = submissions.select(
        *KEY,
        F.col("received_at").alias("at"),
        F.lit(_SUBMIT).alias("kind"),
        F.col("record_id").alias("number"),
        *[_set_to(F.col(f)).alias(f) for f in fields],
    )
    known = F.col("action").isin("retire") | ((F.col("action") == "set") & F.col("field_name").isin(*fields))

    def corrected(field: str) -> Column:
        value = parse_typed(clean_text("new_value"), presets.INVENTORY_TYPES[field])
        return F.when((F.col("action") == "set") & (F.col("field_name") == field), _set_to(value))

    changes = fixes.where(known).select(
        F.col("state_code").alias(KEY[0]),
        F.btrim("structure_number").alias(KEY[1]),
        F.col("fixed_at").alias("at"),
        F.when(F.col("action") == "set", _SET).otherwise(_RETIRE).alias("kind"),
        F.col("fix_id").alias("number"),
        *[corrected(f).alias(f) for f in fields],
    )
    return submitted.unionByName(changes)


def versions(events: DataFrame, fields: tuple[str, ...] = FIX_FIELDS) -> DataFrame:
    """Replay the events of each structure into dated versions.

    A version is a period without a change of value in which the structure is not retired.
    Only the state after the last event of an instant counts. Events before the first
    submission do nothing.
    """
    in_order = Window.partitionBy(*KEY).orderBy("at", "kind", "number")
    started = F.max(F.col("kind") == _SUBMIT).over(in_order)
    replayed = events.withColumn("started", started).where("started")
    replayed = replayed.select(
        *KEY,
        "at",
        (F.lead("at").over(in_order).eqNullSafe(F.col("at"))).alias("passing"),
        F.when(F.col("kind") != _RETIRE, F.struct(*[F.last(f, ignorenulls=True).over(in_order)["to"].alias(f) for f in fields]))
        .alias("state"),
    )
    by_time = Window.partitionBy(*KEY).orderBy("at")
    settled = replayed.where(~F.col("passing")).withColumn("before", F.lag("state").over(by_time))
    changed = settled.where(~F.col("state").eqNullSafe(F.col("before")))
    changed = changed.withColumn("valid_to", F.lead("at").over(by_time)).where("state IS NOT NULL")
    return changed.select(
        *KEY,
        F.row_number().over(by_time).alias("version"),
        F.col("at").alias("valid_from"),
        "valid_to",
        "state.*",
    )


def build_structure_history(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the dated history of every structure from submissions, corrections and retirements."""
    submissions = _submissions(spark, base_dir, ["received_at", "record_id", *FIX_FIELDS])
    history = versions(structure_events(submissions, read_fixes(spark, base_dir)))
    return write_table(history, out_path or new_scratch_dir(spark, "structure-history"))


def counts_by_month(history: DataFrame, first: object, last: object) -> DataFrame:
    """Structures in force at the end of every month from `first` to `last`, by condition.

    A version adds one in the month it starts and takes one away in the month it ends, and
    running sums give the counts, so no row is made per structure and month.
    """
    kinds = {"n_structures": F.lit(True), **{f"n_{c.lower()}": F.col(COND) == c for c in ("Good", "Fair", "Poor")}}
    steps = F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("step")),
    )
    changes = history.select("State_Code", COND, F.inline(steps)).where("at IS NOT NULL")
    changes = changes.groupBy("State_Code", F.date_trunc("month", "at").alias("month")).agg(
        *[F.sum(F.when(holds, F.col("step")).otherwise(0)).alias(name) for name, holds in kinds.items()]
    )
    changes = stage(changes, "monthly-changes")
    months = F.sequence(F.date_trunc("month", F.lit(first)), F.date_trunc("month", F.lit(last)), F.expr("INTERVAL 1 MONTH"))
    calendar = changes.select("State_Code").distinct().withColumn("month", F.explode(months))
    so_far = Window.partitionBy("State_Code").orderBy("month")
    panel = calendar.join(changes, ["State_Code", "month"], "left").select(
        "month", "State_Code", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in kinds]
    )
    rated = F.col("n_good") + F.col("n_fair") + F.col("n_poor")
    share = F.when(rated > 0, 100.0 * F.col("n_poor") / rated)
    return panel.where("n_structures > 0").withColumn("pct_poor", share)


def monthly_condition_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many structures each jurisdiction had in each condition at the end of every month."""
    first, last = read_feed(spark, base_dir).agg(F.min("received_at"), F.max("received_at")).first()
    return counts_by_month(build_structure_history(spark, base_dir), first, last)


def inspections_in_order(records: DataFrame, *values: str) -> DataFrame:
    """One row per inspection with a known condition, and the condition and time of the next one.

    Of records with the same inspection time, the one with the largest id counts.
    """
    known = records.where(F.col("inspected_at").isNotNull() & F.col(COND).isin(*CLASSES))
    kept = F.max_by(F.struct(COND, *values), "record_id").alias("kept")
    once = known.groupBy(*KEY, "inspected_at").agg(kept).select(*KEY, "inspected_at", "kept.*")
    by_time = Window.partitionBy(*KEY).orderBy("inspected_at")
    return once.withColumns({"next_condition": F.lead(COND).over(by_time), "next_at": F.lead("inspected_at").over(by_time)})


def transitions(inspections: DataFrame) -> DataFrame:
    """Changes of condition from each inspection of a structure to its next.

    One row per ordered pair of conditions, also where none occurred.
    """
    pairs = inspections_in_order(inspections).where("next_at IS NOT NULL")
    pairs = pairs.withColumnsRenamed({COND: "from_condition", "next_condition": "to_condition"})
    days = (F.unix_micros("next_at") - F.unix_micros("inspected_at")) / F.lit(86_400e6)
    counts = pairs.groupBy("from_condition", "to_condition").agg(F.count("*").alias("n"), F.avg(days).alias("mean_days"))
    grid = inspections.sparkSession.createDataFrame(
        [(a, b) for a in CLASSES for b in CLASSES], "from_condition string, to_condition string"
    )
    counts = grid.join(counts, ["from_condition", "to_condition"], "left").fillna(0, subset=["n"])
    total = F.sum("n").over(Window.partitionBy("from_condition"))
    share = F.when(total > 0, 100.0 * F.col("n") / total)
    return counts.select("from_condition", "to_condition", "n", share.alias("pct"), "mean_days")


def condition_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often condition changed between consecutive inspections, and after how many days."""
    return transitions(_submissions(spark, base_dir, ["record_id", "inspected_at", COND]))


def forecasts(inspections: DataFrame, is_test: str = "is_test") -> DataFrame:
    """Add the forecast of the next condition and its probabilities to rows of `inspections_in_order`.

    Boosted trees on the inspection's own condition, age, traffic, temperature and
    precipitation, fitted where the next condition is known and the row is not for testing.
    Missing and incredible values become -1, below all credible ones.
    """
    names = [f"__{f}" for f in FEATURES]
    credible = {n: F.col(f).cast("double") for n, f in zip(names, FEATURES)}
    credible = {n: F.when(F.abs(v) <= presets.EXTREME_LIMIT, v).otherwise(-1.0) for n, v in credible.items()}
    rows = inspections.withColumns({**credible, "__own": class_number(COND, CLASSES).cast("double")})
    learned = rows.where(~F.col(is_test) & F.col("next_condition").isNotNull())
    if learned.isEmpty():
        unknown = {models.prob_col(c): F.lit(None).cast("double") for c in CLASSES}
        out = rows.withColumns({**unknown, "prediction": F.lit(None).cast("string")})
    else:
        fitted = models.fit_boosted_trees(
            learned, [*names, "__own"], "next_condition", CLASSES, rounds=50, max_depth=3, step=0.1, seed=presets.SEED
        )
        out = fitted.predict_proba(rows)
    return out.drop(*names, "__own").withColumnRenamed("prediction", "forecast")


def forecast_next_condition(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the forecast of each structure's condition at its next inspection."""
    records = _submissions(spark, base_dir, ["record_id", "inspected_at", COND, *FEATURES])
    rows = train_test_split(inspections_in_order(records, *FEATURES), KEY, presets.TEST_FRACTION, presets.SEED)
    scored = forecasts(stage(rows, "inspections")).select(
        *KEY, "inspected_at", COND, "next_condition", "is_test", "forecast", *[models.prob_col(c) for c in CLASSES]
    )
    return write_table(scored, out_path or new_scratch_dir(spark, "condition-forecasts"))


def changed_values(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row per record and column whose value differs from the structure's previous record.

    `records` holds cleaned text with a typed key. Values are compared as their declared
    types and reported as text. A record that was loaded twice is not compared with itself.
    """
    in_order = Window.partitionBy(*KEY).orderBy("received_at", "record_id")
    rows = records.withColumn("before", F.lag(F.struct("record_id", *types)).over(in_order))
    rows = rows.where(F.col("before.record_id") != F.col("record_id"))

    def entry(column: str, kind: str) -> Column:
        old, new = F.col(f"before.{column}"), F.col(column)
        same = parse_typed(old, kind).eqNullSafe(parse_typed(new, kind))
        changed = F.struct(F.lit(column).alias("column_name"), old.alias("old_value"), new.alias("new_value"))
        return F.when(~same, changed)

    entries = F.array_compact(F.array(*[entry(c, t) for c, t in types.items()]))
    out = rows.select("record_id", "batch_id", *KEY, F.col("before.record_id").alias("previous_record_id"), F.inline(entries))
    return out.select("record_id", "column_name", "batch_id", *KEY, "previous_record_id", "old_value", "new_value")


def resubmission_change_log(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every value that a resubmission changed since the structure's previous submission."""
    types = value_types()
    feed = keyed_feed(spark, base_dir).dropna(subset=KEY)
    cleaned = feed.select("record_id", "batch_id", "received_at", *KEY, *[clean_text(c).alias(c) for c in types])
    return write_table(changed_values(cleaned, types), out_path or new_scratch_dir(spark, "change-log"))
