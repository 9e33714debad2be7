"""Continuous ingest of landing extract files, and running counts per extract folder.

The ingest appends every data line to a Parquet table through Spark's file sink, whose commit
log makes each micro-batch visible exactly once; with the checkpoint folder kept, a restart
resumes after the last committed file.

The counts keep two small tables updated per micro-batch: rows per landed file (the running
state) and rows and files per folder (the published view). A file is read whole within one
micro-batch, and each table records the batch that last changed it, so a replayed batch
counts nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from indicator_lake.config import FOLDER_COLUMNS
from indicator_lake.streaming.commits import committed, current, publish_batch, read
from indicator_lake.streaming.sources import raw_file_stream


def start_raw_ingest(
    spark: SparkSession, root: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append the rows of every file landing under ``root`` to the Parquet folder ``sink``."""
    return (
        raw_file_stream(spark, root, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("raw_ingest")
        .start()
    )


FILE_COUNTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FOLDER_COLUMNS]
    + [T.StructField("file_path", T.StringType()), T.StructField("row_count", T.LongType())]
)


@dataclass(frozen=True)
class CountTables:
    """Catalog names and base folders of the per-file state and the per-folder counts."""

    file_table: str
    file_base: str
    folder_table: str
    folder_base: str


def merge_file_counts(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows per file after adding a batch of data lines (with ``file_path``) to ``previous``."""
    added = batch.groupBy(*FOLDER_COLUMNS, "file_path").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        previous.unionByName(added)
        .groupBy(*FOLDER_COLUMNS, "file_path")
        .agg(F.sum("row_count").cast("long").alias("row_count"))
    )


def folder_counts(file_counts: DataFrame) -> DataFrame:
    """Rows and files per extract folder from the per-file counts."""
    return file_counts.groupBy(*FOLDER_COLUMNS).agg(
        F.sum("row_count").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("file_count"),
    )


def start_extract_counts(
    spark: SparkSession, root: str, tables: CountTables, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``tables.folder_table`` at the rows and files per folder landed so far."""

    def update(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, tables.file_table)[0] < batch_id:
            previous = current(spark, tables.file_table, FILE_COUNTS_SCHEMA)
            merged = merge_file_counts(previous, batch)
            publish_batch(merged, tables.file_table, tables.file_base, batch_id)
        if committed(spark, tables.folder_table)[0] < batch_id:
            counts = folder_counts(read(spark, tables.file_table))
            publish_batch(counts, tables.folder_table, tables.folder_base, batch_id)

    return (
        raw_file_stream(spark, root, max_files_per_trigger, with_file=True)
        .select(*FOLDER_COLUMNS, "file_path")
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .queryName("extract_counts")
        .start()
    )
