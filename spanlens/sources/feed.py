"""The raw submission feed: reading it, naming its columns and typing its values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlens import presets
from spanlens.functions.text import clean_text, parse_typed

# Declared schema of the feed: bookkeeping columns, then every inventory value as text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("inspected_at", T.TimestampType()),
    ]
    + [T.StructField(c.lower(), T.StringType()) for c in presets.INVENTORY_COLUMNS]
)

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("state_code", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

FIX_SCHEMA = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("state_code", T.IntegerType()),
        T.StructField("structure_number", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("new_value", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("fixed_at", T.TimestampType()),
    ]
)

JURISDICTION_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.IntegerType()),
        T.StructField("state_abbr", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw submission feed with its declared schema; no type inference."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(base_dir, "bridge_records"))


def read_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(BATCH_SCHEMA).parquet(table_path(base_dir, "ingest_batches"))


def read_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(FIX_SCHEMA).parquet(table_path(base_dir, "record_fixes"))


def read_jurisdictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(JURISDICTION_SCHEMA).parquet(table_path(base_dir, "jurisdictions"))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header row; every column stays text (no inference).

    Headers may contain spaces, dots and parentheses; select them by name with
    backticks, or rename them with :func:`rename_columns` first.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns present in `mapping`; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def rename_inventory(
    df: DataFrame,
    names: Sequence[str] = presets.INVENTORY_COLUMNS,
    n_leading: int = len(presets.FEED_META_COLUMNS),
) -> DataFrame:
    """Give the n-th inventory column (after `n_leading` bookkeeping columns) the n-th name."""
    inventory = df.columns[n_leading : n_leading + len(names)]
    if len(inventory) != len(names):
        raise ValueError(f"feed has {len(inventory)} inventory columns, expected {len(names)}")
    return df.withColumnsRenamed(dict(zip(inventory, names)))


def type_inventory(
    df: DataFrame, types: Mapping[str, str] = presets.INVENTORY_TYPES
) -> DataFrame:
    """Clean every named text column, then parse it to its declared type.

    Parsing looks at a value several times, so the cleaned text is a column of its own first.
    """
    present = [c for c in df.columns if c in types]
    cleaned = df.withColumns({c: clean_text(F.col(f"`{c}`")) for c in present})
    return cleaned.withColumns({c: parse_typed(F.col(f"`{c}`"), types[c]) for c in present if types[c] != "string"})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns with `try_cast`, so values that do not convert become NULL."""
    present = {c: t for c, t in types.items() if c in df.columns}
    return df.withColumns({c: F.col(f"`{c}`").try_cast(t) for c, t in present.items()})


def typed_records(feed: DataFrame) -> DataFrame:
    """One typed row per record_id: inventory headers renamed, values cleaned and typed.

    Repeated rows are whole copies of one record, so any copy may stand for it; the
    de-duplication is a hash aggregate on record_id with map-side combining.
    """
    once = feed.dropDuplicates(["record_id"])
    return type_inventory(rename_inventory(once))
