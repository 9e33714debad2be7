"""Fixed schemas of the raw, lookup, curated and dashboard tables.

Inputs are text files read by position, so their schema is declared here and never inferred.
Folder values are declared as strings so that a month spelled ``09`` keeps its spelling.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The ten text fields of an extract line, in file order.
RAW_FILE_COLUMNS: tuple[str, ...] = (
    "geographic_area",
    "topic_area",
    "indicator_title",
    "year_type",
    "data_year_title",
    "numerator",
    "measurement",
    "rate_percent",
    "data_source",
    "data_notes",
)

# The three folder values of an extract path.
FOLDER_COLUMNS: tuple[str, ...] = ("extract_year", "extract_month", "version")

# The thirteen raw columns: file fields, then folder values.
RAW_COLUMNS: tuple[str, ...] = RAW_FILE_COLUMNS + FOLDER_COLUMNS

# Where a raw line came from, carried by the landed observation table.
LINEAGE_COLUMNS: tuple[str, ...] = ("source_file", "line_no")

RAW_FILE_SCHEMA = T.StructType([T.StructField(c, S, True) for c in RAW_FILE_COLUMNS])

RAW_SCHEMA = T.StructType([T.StructField(c, S, True) for c in RAW_COLUMNS])

RAW_WITH_LINEAGE_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [T.StructField("source_file", S, True), T.StructField("line_no", T.LongType(), True)]
)

LOOKUP_SCHEMA = T.StructType(
    [T.StructField("geographic_area", S, True), T.StructField("dsrip_region", S, True)]
)

# Columns the curate step appends to the raw columns.
CURATED_EXTRA_FIELDS = [
    T.StructField("dsrip_region", S, True),
    T.StructField("rate_percent_num", T.DoubleType(), True),
    T.StructField("data_year_num", T.IntegerType(), True),
    T.StructField("data_year_span", T.IntegerType(), True),
    T.StructField("data_year_period_type", S, True),
]

CURATED_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + CURATED_EXTRA_FIELDS)
CURATED_COLUMNS: tuple[str, ...] = tuple(f.name for f in CURATED_SCHEMA.fields)

DASHBOARD_SCHEMA = T.StructType(
    [
        T.StructField("topic_area", S, True),
        T.StructField("indicator_title", S, True),
        T.StructField("geographic_area", S, True),
        T.StructField("dsrip_region", S, True),
        T.StructField("year_type", S, True),
        T.StructField("data_year_title", S, True),
        T.StructField("measurement", S, True),
        T.StructField("rate_percent", S, True),
        T.StructField("rate_percent_num", T.DoubleType(), True),
        T.StructField("data_year_num", T.IntegerType(), True),
        T.StructField("data_year_span", T.IntegerType(), True),
        T.StructField("data_year_period_type", S, True),
        T.StructField("data_source", S, True),
        T.StructField("data_notes", S, True),
        T.StructField("extract_year", S, True),
        T.StructField("extract_month", S, True),
        T.StructField("geography_row_type", S, True),
    ]
)
DASHBOARD_COLUMNS: tuple[str, ...] = tuple(f.name for f in DASHBOARD_SCHEMA.fields)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", S, True),
        T.StructField("extract_year", S, True),
        T.StructField("extract_month", S, True),
        T.StructField("version", S, True),
        T.StructField("file_name", S, True),
        T.StructField("byte_size", T.LongType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)
