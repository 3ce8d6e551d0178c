"""A table of one current row per structure, merged file by file, idempotent and restartable.

Layout under the table folder:

* ``data/<version>-<token>/`` holds each merged version as parquet;
* ``log/`` is a parquet log with one row per committed version: its number, data path
  and the batch ids it merged.

A merge writes a new data version first and appends its log row last, so a stop at
any point leaves the last committed version intact; the next run resumes from it and
skips files already merged. Merging a file twice changes nothing, because every
structure keeps the set of record ids it has seen and the winner rule is commutative.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlens import presets
from spanlens.sources.feed import type_inventory

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("batch_ids", T.ArrayType(T.LongType())),
        T.StructField("stream_epoch", T.LongType()),
    ]
)


class CurrentTable:
    """One row per structure: latest received_at wins, ties to the larger record_id."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = presets.STRUCTURE_KEY,
        types: Mapping[str, str] | None = None,
    ):
        """`types` names text columns of merged rows to clean and type after the winner
        is chosen (so the per-structure aggregate moves raw text, not parsed values)."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.types = dict(types or {})

    # -- log -----------------------------------------------------------------
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except Exception as exc:  # the log folder does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def head(self) -> tuple[int, str | None]:
        """The last committed version and its data path (0, None before the first merge)."""
        log = self._log()
        if log is None:
            return 0, None
        row = log.agg(F.max_by("data_path", "version").alias("p"), F.max("version").alias("v")).first()
        return (row["v"] or 0), row["p"]

    def last_epoch(self) -> int:
        """The last stream micro-batch merged, or -1."""
        log = self._log()
        if log is None:
            return -1
        v = log.agg(F.max("stream_epoch")).first()[0]
        return -1 if v is None else v

    def merged_batches(self) -> DataFrame:
        """batch_id of every file merged so far."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], "batch_id bigint")
        return log.select(F.explode("batch_ids").alias("batch_id")).distinct()

    # -- data ----------------------------------------------------------------
    def stored(self) -> DataFrame | None:
        _, data = self.head()
        return None if data is None else self.spark.read.parquet(data)

    def read(self) -> DataFrame:
        """The current rows with first_received_at and n_submissions."""
        stored = self.stored()
        if stored is None:
            raise ValueError(f"nothing merged into {self.path} yet")
        return stored.withColumn("n_submissions", F.size("record_ids").cast("bigint")).drop("record_ids")

    def _summarize(self, rows: DataFrame) -> DataFrame:
        """Per structure: the winning row, earliest arrival and the set of record ids."""
        value_cols = [c for c in rows.columns if c not in self.key]
        not_null = F.lit(True)
        for k in self.key:
            not_null = not_null & F.col(k).isNotNull()
        agg = rows.where(not_null).groupBy(*self.key).agg(
            F.max_by(F.struct(*value_cols), F.struct("received_at", "record_id")).alias("__row"),
            F.min("received_at").alias("first_received_at"),
            F.collect_set("record_id").alias("record_ids"),
        )
        out = agg.select(
            *[F.col(c) if c in self.key else F.col(f"__row.{c}").alias(c) for c in rows.columns],
            "first_received_at",
            "record_ids",
        )
        return type_inventory(out, self.types) if self.types else out

    def merge(self, rows: DataFrame, batch_ids: DataFrame, epoch: int | None = None) -> int:
        """Merge `rows` of the files in `batch_ids` (or of stream micro-batch `epoch`);
        return the new version number."""
        version, _ = self.head()
        incoming = self._summarize(rows)
        existing = self.stored()
        if existing is None:
            merged = incoming
        else:
            merged = self._combine(existing, incoming, rows.columns)
        data_path = f"{self.path}/data/{version + 1:08d}-{uuid.uuid4().hex[:8]}"
        merged.write.parquet(data_path)
        ids = batch_ids.agg(F.collect_set(F.col("batch_id").cast("bigint")).alias("batch_ids"))
        entry = ids.select(
            F.lit(version + 1).cast("bigint").alias("version"),
            F.lit(data_path).alias("data_path"),
            "batch_ids",
            F.lit(epoch).cast("bigint").alias("stream_epoch"),
        )
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return version + 1

    def _combine(self, existing: DataFrame, incoming: DataFrame, columns: list[str]) -> DataFrame:
        values = [c for c in columns if c not in self.key]
        kept = [*values, "first_received_at", "record_ids"]
        new = incoming.select(*self.key, *[F.col(c).alias(f"new_{c}") for c in kept], F.lit(True).alias("arrived"))
        old = existing.select(*self.key, *kept, F.lit(True).alias("stored"))
        rank, new_rank = (F.struct(f"{p}received_at", f"{p}record_id") for p in ("", "new_"))
        newer = F.col("stored").isNull() | (F.col("arrived").isNotNull() & (new_rank > rank))
        met = old.join(new, self.key, "full_outer").withColumn("newer", newer)
        none = F.array().cast("array<bigint>")
        return met.select(
            *[F.col(c) if c in self.key else F.when(F.col("newer"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in columns],
            F.least("first_received_at", "new_first_received_at").alias("first_received_at"),
            F.array_union(F.coalesce("record_ids", none), F.coalesce("new_record_ids", none)).alias("record_ids"),
        )

    def merge_pending(self, feed_typed: DataFrame, batches: DataFrame, arrived_before=None) -> int | None:
        """Merge every file not merged yet (optionally only those arrived before a time).

        Returns the new version, or None when nothing was pending.
        """
        pending = batches
        if arrived_before is not None:
            pending = pending.where(F.col("arrived_at") < F.lit(arrived_before))
        pending = pending.select("batch_id").join(self.merged_batches(), "batch_id", "left_anti")
        if pending.isEmpty():
            return None
        rows = feed_typed.join(pending, "batch_id", "left_semi").select(*feed_typed.columns)
        return self.merge(rows, pending)
