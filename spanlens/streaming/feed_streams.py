"""Structured Streaming jobs over the submission feed.

Each job reads the feed folder as a file stream, keeps its progress in a checkpoint
folder and writes its result so that a restart from the checkpoint, at any point,
neither loses nor repeats a record:

* the typed record table goes to a parquet file sink, whose commit log makes every
  micro-batch land exactly once;
* running counts are complete-mode aggregates; each micro-batch writes the full result
  to a fresh folder named by its epoch, and readers take the latest epoch;
* the current-structures table merges each micro-batch through :class:`CurrentTable`,
  which records the epochs it has merged and skips a replayed one.

Record de-duplication is stateful (`dropDuplicates` on record_id) and keeps no
watermark, because late rows must still count; at scale, run the session with the
RocksDB state store provider so that state lives off-heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlens import presets
from spanlens.functions.labels import location_type, restrict_to
from spanlens.functions.text import clean_text, parse_double, parse_typed
from spanlens.plans.assets import value_types
from spanlens.plans.current_table import CurrentTable
from spanlens.sources.feed import FEED_SCHEMA, rename_inventory, type_inventory
from spanlens.storage import new_scratch_dir

FEED_FILES = "bridge_records*.parquet"
LATE_AFTER_DAYS = 90


def read_feed_stream(
    spark: SparkSession, feed_dir: str, file_glob: str = FEED_FILES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed files, or folders of part files, under `feed_dir` as a stream, with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{feed_dir}/{file_glob}")


def distinct_records(stream: DataFrame) -> DataFrame:
    """Each record_id once across all micro-batches (state keyed by record_id)."""
    return stream.dropDuplicates(["record_id"])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- typed record table ----------------------------------------------------------------


def start_ingest(
    spark: SparkSession,
    feed_dir: str,
    table_path: str,
    checkpoint: str,
    file_glob: str = FEED_FILES,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each new record, typed, to the parquet table at `table_path`."""
    typed = type_inventory(rename_inventory(distinct_records(read_feed_stream(spark, feed_dir, file_glob, max_files_per_trigger))))
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def stream_ingest_records(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the feed as a stream into the typed record table; return the table."""
    work = work_dir or new_scratch_dir(spark, "stream-ingest")
    run_until_caught_up(start_ingest(spark, base_dir, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table")


# -- complete-mode running aggregates ---------------------------------------------------


def write_epoch(df: DataFrame, epoch: int, path: str) -> None:
    """Write one complete result under its epoch, in a folder no other attempt uses."""
    df.write.parquet(f"{path}/epoch={epoch:012d}/attempt={uuid.uuid4().hex}")


def read_latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    """The complete result of the latest epoch (one attempt of it)."""
    table = spark.read.parquet(path)
    latest = table.agg(F.max("epoch").alias("e")).first()["e"]
    chosen = table.where(F.col("epoch") == latest)
    attempt = chosen.agg(F.min("attempt").alias("a")).first()["a"]
    return chosen.where(F.col("attempt") == attempt).drop("epoch", "attempt")


def start_complete_aggregate(
    aggregate: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: write_epoch(df, epoch, result_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def condition_counts_stream(stream: DataFrame) -> DataFrame:
    """Records per location type and condition ('Invalid' for anything outside the domain)."""
    named = rename_inventory(distinct_records(stream))
    lon = parse_double(clean_text(F.col("Longitude")))
    lon = F.when(~F.isnan(lon) & (F.abs(lon) != F.lit(float("inf"))), lon)
    cond = F.coalesce(restrict_to(clean_text(F.col(presets.CONDITION)), presets.CONDITION_CLASSES), F.lit("Invalid"))
    return named.groupBy(location_type(lon).alias(presets.LOCATION_TYPE), cond.alias(presets.CONDITION)).agg(
        F.count(F.lit(1)).alias("n")
    )


def stream_condition_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running counts by location type and condition while the feed streams in."""
    work = work_dir or new_scratch_dir(spark, "stream-condition-counts")
    agg = condition_counts_stream(read_feed_stream(spark, base_dir))
    run_until_caught_up(start_complete_aggregate(agg, f"{work}/result", f"{work}/checkpoint"))
    return read_latest_epoch(spark, f"{work}/result")


def month_start_utc(ts: Column) -> Column:
    """First instant (UTC) of the calendar month of `ts`, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    first = F.trunc(day, "month")
    return F.timestamp_micros(F.unix_date(first).cast("bigint") * F.lit(86_400_000_000))


def monthly_inspections_stream(stream: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Inspections per month of inspection: on time, late (arrived more than
    `late_after_days` after inspection) and Poor; late rows count in their own month."""
    rows = distinct_records(stream).where(F.col("inspected_at").isNotNull())
    lag = F.unix_micros("received_at") - F.unix_micros("inspected_at")
    late = lag > F.lit(late_after_days * 86_400_000_000)
    poor = clean_text(F.col(presets.CONDITION.lower())) == "Poor"
    return rows.groupBy(month_start_utc(F.col("inspected_at")).alias("month")).agg(
        F.count_if(~late).alias("n_on_time"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.coalesce(poor, F.lit(False))).alias("n_poor"),
    )


def stream_monthly_inspections(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streamed inspections per calendar month, late arrivals kept in their own month."""
    work = work_dir or new_scratch_dir(spark, "stream-monthly-inspections")
    agg = monthly_inspections_stream(read_feed_stream(spark, base_dir))
    run_until_caught_up(start_complete_aggregate(agg, f"{work}/result", f"{work}/checkpoint"))
    return read_latest_epoch(spark, f"{work}/result")


# -- current structures -------------------------------------------------------------------


def merge_micro_batch(table: CurrentTable, batch: DataFrame, epoch: int) -> None:
    """Merge one micro-batch unless the table already holds that epoch (a replay)."""
    if epoch <= table.last_epoch():
        return
    table.merge(batch, batch.select("batch_id").distinct(), epoch=epoch)


def start_upsert(
    spark: SparkSession,
    feed_dir: str,
    table: CurrentTable,
    checkpoint: str,
    file_glob: str = FEED_FILES,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    stream = rename_inventory(read_feed_stream(spark, feed_dir, file_glob, max_files_per_trigger))
    keyed = stream.withColumns(
        {k: parse_typed(clean_text(F.col(k)), presets.INVENTORY_TYPES[k]) for k in presets.STRUCTURE_KEY}
    )
    writer = keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: merge_micro_batch(table, df, epoch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_upsert_current_assets(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep one row per structure up to date from the feed read as a stream."""
    work = work_dir or new_scratch_dir(spark, "stream-current-assets")
    table = CurrentTable(spark, f"{work}/table", types=value_types())
    run_until_caught_up(start_upsert(spark, base_dir, table, f"{work}/checkpoint"))
    return table.read().drop("first_received_at")
