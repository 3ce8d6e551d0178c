"""Where jobs keep intermediate tables and streaming checkpoints.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder so concurrent or
repeated runs never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or an error if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs write intermediate tables and streaming checkpoints there"
        )
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{scratch_root(spark)}/spanlens/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as parquet under the checkpoint folder and read it back.

    This cuts the lineage: later passes read the compact columnar copy instead of
    recomputing the shuffles behind it, and a lost executor only costs a re-read.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
