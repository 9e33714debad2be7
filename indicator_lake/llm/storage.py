"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_lake.workspace import fresh_dir

MAX_BROADCAST_KEYS = 2_000_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = "250"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet to shared storage and read back.

    It cuts the lineage: a lost executor costs a reread, not a recomputation, and columns made
    by tasks, such as packet numbers, stay the same for every later reader. Python workers get
    small batches meanwhile, because a row may hold a long text.
    """
    spark = df.sparkSession
    path, rows = fresh_dir(spark, purpose), spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, TEXTS_PER_BATCH)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(BATCH_ROWS, rows)
    return spark.read.schema(df.schema).parquet(path)


def keep_keys(df: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``column`` is in the stored table ``keys``; with ``left_anti``, the others.

    Up to MAX_BROADCAST_KEYS keys are broadcast, so that wide rows stay where they are; more are
    joined by a shuffle.
    """
    small = keys.count() <= MAX_BROADCAST_KEYS
    return df.join(F.broadcast(keys) if small else keys, column, how)
