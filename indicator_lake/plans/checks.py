"""Validation queries run after a refresh.

They show that source, region and comparison rows were all built, that only the newest extract
survived curation, which geographies a viewer can pick, and that the comparison row exists.
Sorting is ascending in binary order with NULLs last; ``10`` sorts before ``9`` because folder
values are text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_lake.config import DEFAULT_LABELS, Labels


def grouped_count(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per distinct value of ``keys``, ordered by ``keys`` with NULLs last."""
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(*[F.asc_nulls_last(k) for k in keys])
    )


def rows_per_folder(raw: DataFrame) -> DataFrame:
    """Rows per landed extract folder (year, month and version as text)."""
    return raw.groupBy("extract_year", "extract_month", "version").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def check_row_types(dash: DataFrame) -> DataFrame:
    """Rows per geography_row_type."""
    return grouped_count(dash, ["geography_row_type"])


def check_latest_extract(curated: DataFrame) -> DataFrame:
    """Curated rows per extract year and month (as text)."""
    return grouped_count(curated, ["extract_year", "extract_month"])


def check_geographies(dash: DataFrame) -> DataFrame:
    """Distinct selectable geographies with their row type."""
    return (
        dash.select("geographic_area", "geography_row_type")
        .distinct()
        .orderBy(F.asc_nulls_last("geography_row_type"), F.asc_nulls_last("geographic_area"))
    )


def check_comparison_row(dash: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """The comparison geography and its row type, when present."""
    return (
        dash.where(F.col("geographic_area") == F.lit(labels.comparison_geography))
        .select("geographic_area", "geography_row_type")
        .distinct()
    )
