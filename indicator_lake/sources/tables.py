"""Reading the landed tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:

- ``indicator_observations``: raw extract lines, ten text fields, folder values and lineage
  (``source_file``, ``line_no``);
- ``landed_files``: the listing of the raw landing folder, data files and ready markers;
- ``area_region_map``: the area-to-region lookup;
- ``area_population``: population estimates per area and year.

Only a projection of the needed columns is read; Spark pushes it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indicator_lake.schemas import (
    LINEAGE_COLUMNS,
    LOOKUP_SCHEMA,
    RAW_COLUMNS,
)

OBSERVATIONS = "indicator_observations"
LANDED_FILES = "landed_files"
LOOKUP = "area_region_map"
POPULATION = "area_population"


def table_path(table_dir: str, table: str) -> str:
    return f"{table_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    """One landed table as stored."""
    return spark.read.parquet(table_path(table_dir, table))


def raw_observations(spark: SparkSession, table_dir: str, lineage: bool = False) -> DataFrame:
    """The raw extract lines: the thirteen raw columns, plus lineage when asked for."""
    cols = list(RAW_COLUMNS) + (list(LINEAGE_COLUMNS) if lineage else [])
    return read_table(spark, table_dir, OBSERVATIONS).select(*cols)


def region_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """The area-to-region lookup, rows as delivered (no trimming or deduplication)."""
    return read_table(spark, table_dir, LOOKUP).select(*LOOKUP_SCHEMA.fieldNames())


def landed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The listing of every landed file, data files and ready markers alike."""
    return read_table(spark, table_dir, LANDED_FILES)


def area_population(spark: SparkSession, table_dir: str) -> DataFrame:
    """Population estimates by area, year and vintage."""
    return read_table(spark, table_dir, POPULATION)
