"""Comparison rows of the dashboard: region averages and the statewide comparison.

Two levels of plain means:

1. A region row per ``KEYS`` and region: the unweighted mean of the values of every curated row
   in the region, the state total excluded. Each row counts once, repeats too.
2. A comparison row per ``KEYS``: the unweighted mean of the region means, leaving one region
   out. Every region weighs the same whatever its size, so this is a mean of means and differs
   from a mean over areas.

Both levels are hash aggregations with map-side partial aggregation, so a hot key (the state
total holds a tenth of all rows) is combined before the shuffle. The comparison is computed
from the very same region aggregate; the excluded region is dropped inside the second
aggregation rather than by a filter, so that Catalyst cannot push the filter below the first
aggregate and both branches share one exchange in the physical plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_lake.config import DEFAULT_LABELS, KEYS, Labels
from indicator_lake.schemas import DASHBOARD_COLUMNS


def rollup_eligible(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Curated rows that enter region averages: a region, and an area other than the total."""
    return curated.where(
        F.col("dsrip_region").isNotNull() & (F.col("geographic_area") != F.lit(labels.state_total))
    )


def _dashboard_shape(
    df: DataFrame, geography: Column, region: Column, source: str, notes: str, row_type: str
) -> DataFrame:
    cols = {
        "geographic_area": geography,
        "dsrip_region": region,
        "rate_percent": F.lit(None).cast("string"),
        "data_source": F.lit(source),
        "data_notes": F.lit(notes),
        "geography_row_type": F.lit(row_type),
    }
    return df.select(
        *[cols[c].alias(c) if c in cols else F.col(c) for c in DASHBOARD_COLUMNS]
    )


def region_means(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """``KEYS``, ``dsrip_region`` and the mean value of each region group."""
    return (
        rollup_eligible(curated, labels)
        .groupBy(*KEYS, "dsrip_region")
        .agg(F.avg("rate_percent_num").alias("rate_percent_num"))
    )


def region_average(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Region rows in the dashboard's seventeen columns."""
    return region_rows(region_means(curated, labels), labels)


def region_rows(means: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    return _dashboard_shape(
        means,
        F.col("dsrip_region"),
        F.col("dsrip_region"),
        labels.region_source,
        labels.region_notes,
        labels.region_row_type,
    )


def comparison_means(means: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """``KEYS`` and the mean of region means outside the excluded region.

    A group whose only regions are the excluded one yields no row.
    """
    kept = F.col("dsrip_region") != F.lit(labels.excluded_region)
    return (
        means.groupBy(*KEYS)
        .agg(
            F.avg(F.when(kept, F.col("rate_percent_num"))).alias("rate_percent_num"),
            F.count(F.when(kept, F.lit(1))).alias("_regions"),
        )
        .where(F.col("_regions") > 0)
        .drop("_regions")
    )


def comparison_rows(means: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    label = F.lit(labels.comparison_geography)
    return _dashboard_shape(
        comparison_means(means, labels),
        label,
        label,
        labels.comparison_source,
        labels.comparison_notes,
        labels.comparison_row_type,
    )


def state_comparison_average(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Comparison rows in the dashboard's seventeen columns."""
    return comparison_rows(region_means(curated, labels), labels)


def source_rows(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Every curated row in the dashboard's columns (numerator and version left out)."""
    return curated.select(
        *[
            F.lit(labels.source_row_type).alias(c) if c == "geography_row_type" else F.col(c)
            for c in DASHBOARD_COLUMNS
        ]
    )


def dashboard(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Source rows, region rows and comparison rows in one seventeen-column table."""
    means = region_means(curated, labels)
    return (
        source_rows(curated, labels)
        .unionByName(region_rows(means, labels))
        .unionByName(comparison_rows(means, labels))
    )
