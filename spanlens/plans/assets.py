"""From the raw feed to the current structures and the cleaned analysis table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from spanlens import presets
from spanlens.functions.labels import location_type
from spanlens.operators.cleaning import statistics_exprs, unpack_statistics
from spanlens.storage import stage


def latest_per_key(
    df: DataFrame,
    key: Sequence[str] = presets.STRUCTURE_KEY,
    order: Sequence[str] = ("received_at", "record_id"),
    count_distinct: str | None = None,
    first_of: str | None = None,
) -> DataFrame:
    """One row per key: the row with the largest `order` tuple (ties cannot remain on a unique id).

    Rows with a NULL key part are dropped. Rows are sorted and cut to the first of each key,
    before the shuffle as well as after it, so wide rows never pass through an aggregate's
    buffer. Optionally adds the smallest `first_of` and the number of distinct
    `count_distinct` values per key.
    """
    for k in key:
        df = df.where(F.col(k).isNotNull())
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*[F.desc(o) for o in order]))
    latest = df.withColumn("__place", place).where("__place = 1").drop("__place")
    aggs = []
    if first_of:
        aggs.append(F.min(first_of).alias(f"first_{first_of}"))
    if count_distinct:
        aggs.append(F.count_distinct(count_distinct).alias("n_distinct"))
    if not aggs:
        return latest
    found = df.groupBy(*key).agg(*aggs)
    return latest.join(found, list(key)).select(*df.columns, *found.columns[len(key) :])


def current_structures(typed: DataFrame) -> DataFrame:
    """Per (State_Code, Structure_Number) the typed row with the latest received_at,
    ties to the larger record_id; rows with a NULL key part are dropped."""
    return latest_per_key(typed)


@dataclass
class PreparedAssets:
    """The cleaned analysis table and what the cleaning decided."""

    table: DataFrame
    dropped_columns: list[str] = field(default_factory=list)
    fills: dict = field(default_factory=dict)


def prepare_assets(
    current: DataFrame,
    sparse_pct: float = presets.SPARSE_COLUMN_PCT,
    median_cols: Sequence[str] = presets.MEDIAN_FILL_COLUMNS,
    mean_cols: Sequence[str] = presets.MEAN_FILL_COLUMNS,
    mode_cols: Sequence[str] = presets.MODE_FILL_COLUMNS,
    rel_error: float = presets.MEDIAN_REL_ERROR,
    inventory: Sequence[str] = presets.INVENTORY_COLUMNS,
    stage_input: bool = True,
) -> PreparedAssets:
    """Turn current structures into the cleaned analysis table.

    Drops inventory columns strictly more than `sparse_pct` percent NULL or NaN,
    restricts the condition to Good, Fair and Poor, fills medians (approximate, with
    `rel_error` rank error), finite means and modes, rounds doubles other than the
    coordinates to two decimals and adds Location_Type. Fill columns that were dropped
    are skipped. All statistics come from one aggregate over the staged input.
    """
    cond = presets.CONDITION
    inv = [c for c in inventory if c in current.columns]
    lists = dict(
        missing_cols=inv,
        median_cols=[c for c in median_cols if c in current.columns],
        mean_cols=[c for c in mean_cols if c in current.columns],
        mode_cols=[c for c in mode_cols if c in current.columns],
    )
    exprs = statistics_exprs(
        current, **lists, mode_domains={cond: presets.CONDITION_CLASSES}, rel_error=rel_error
    )
    if stage_input:
        # The statistics are observed while the staged copy is written: one pass, not two.
        observation = Observation("cleaning-statistics")
        current = stage(current.observe(observation, *exprs), "current-structures")
        stats = unpack_statistics(observation.get, **lists)
    else:
        stats = unpack_statistics(current.agg(*exprs).first().asDict(), **lists)
    n = stats["n"]
    dropped = [c for c in inv if n and 100.0 * stats["missing"][c] / n > sparse_pct]
    kept = [c for c in current.columns if c not in dropped]

    exprs = {}
    for c in kept:
        v = F.col(c)
        if c == cond:
            v = F.when(v.isin(list(presets.CONDITION_CLASSES)), v)
        if c in stats["median"] or c in stats["mean"]:
            fill = stats["median"].get(c, stats["mean"].get(c))
            d = v.try_cast("double")
            v = F.when(d.isNull() | F.isnan(d), F.lit(fill).cast("double")).otherwise(d)
        if c in stats["mode"]:
            v = F.coalesce(v, F.lit(stats["mode"][c]).cast("string"))
        exprs[c] = v
    # A longitude too sparse to keep still tells where the structures that have one stand.
    place = [location_type("Longitude").alias(presets.LOCATION_TYPE)] if "Longitude" in dropped else []
    out = current.select(*[exprs[c].alias(c) for c in kept], *place)
    rounded = {
        c: F.round(F.col(c), presets.ROUND_SCALE)
        for c, t in out.dtypes
        if t == "double" and c not in presets.UNROUNDED_COLUMNS
    }
    out = out.withColumns(rounded)
    if "Longitude" in out.columns:
        out = out.withColumn(presets.LOCATION_TYPE, location_type("Longitude"))
    return PreparedAssets(out, dropped, stats)


def typed_feed(spark, base_dir: str) -> DataFrame:
    """The typed record table built from the feed under `base_dir`."""
    from spanlens.sources.feed import read_feed, typed_records

    return typed_records(read_feed(spark, base_dir))


def keyed_feed(spark, base_dir: str) -> DataFrame:
    """The renamed feed with only the structure key cleaned and typed; other values stay text."""
    from spanlens.functions.text import clean_text, parse_typed
    from spanlens.sources.feed import read_feed, rename_inventory

    named = rename_inventory(read_feed(spark, base_dir))
    return named.withColumns(
        {k: parse_typed(clean_text(F.col(k)), presets.INVENTORY_TYPES[k]) for k in presets.STRUCTURE_KEY}
    )


def value_types() -> dict:
    """Declared types of the inventory columns other than the structure key."""
    return {c: t for c, t in presets.INVENTORY_TYPES.items() if c not in presets.STRUCTURE_KEY}


def current_from_feed(spark, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current structures straight from the raw feed.

    Copies of a record are identical, so picking the latest row per structure needs no
    separate pass over record_id. Only the key is typed before the aggregate on the
    structure key; the other values are cleaned and typed once, on the winning rows.
    With `columns`, only those values ride through the aggregate (the scan is pruned to
    them, since fields inside the winner's struct cannot be pruned afterwards).
    """
    from spanlens.sources.feed import type_inventory

    keyed = keyed_feed(spark, base_dir)
    if columns is not None:
        wanted = set(columns) | {"received_at", "record_id"}
        keep = list(presets.STRUCTURE_KEY) + [
            c for c in keyed.columns if c in wanted and c not in presets.STRUCTURE_KEY
        ]
        keyed = keyed.select(*keep)
    return type_inventory(current_structures(keyed), value_types())


def prepared_from_feed(spark, base_dir: str, columns: Sequence[str] | None = None) -> PreparedAssets:
    """The cleaned analysis table built from the feed under `base_dir`.

    With `columns`, only these and the structure key are read, moved and cleaned; their
    values are the same as in the full table.
    """
    if columns is not None:
        columns = ["Longitude" if c == presets.LOCATION_TYPE else c for c in columns]
    return prepare_assets(current_from_feed(spark, base_dir, columns))
