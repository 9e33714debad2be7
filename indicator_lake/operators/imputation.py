"""Estimates for suppressed or missing area values, always marked as estimates.

A curated row of the newest extract whose value is not a number (suppressed ``s``, ``<5``,
empty, ``NA``...) gets an estimate from the first source in this order that has one:

1. ``area_interpolation`` / ``area_carry``: the same area's own series (indicator, unit and
   period type). Between two known periods the value is interpolated linearly by year; past the
   first or last known period the nearest known value is carried.
2. ``region_peers_scaled``: the population-weighted mean of the known values of the other areas
   in its region for the same figure, times the area's level on related indicators: the ratio of
   the area's known values to its region means over the other indicators of the same topic and
   unit (only when at least ``MIN_FACTOR_CELLS`` such cells exist).
3. ``region_peers``: that weighted region mean unscaled.
4. ``state_peers``: the mean of known values of every area statewide for the figure.

Rows no source covers keep a NULL estimate and method. Source values are never overwritten;
the output lists the estimated rows only, with the delivered text beside the estimate.

All steps are aggregations joined back to rows, plus one window per area series. A series holds
one row per reporting period of one area, so that window stays small at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_lake.config import DEFAULT_LABELS, KEYS, Labels
from indicator_lake.operators.analytics import population_weights
from indicator_lake.operators.joins import null_safe_join
from indicator_lake.sources.dimensions import bounded_broadcast

SERIES = ("indicator_title", "measurement", "data_year_period_type", "geographic_area")
REGION_GROUP = (*KEYS, "dsrip_region")
FACTOR_GROUP = ("geographic_area", "topic_area", "measurement")
# Fewest known (area, figure) cells of a topic and unit before the area's level is trusted.
MIN_FACTOR_CELLS = 3


def _known(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _series_estimate(rows: DataFrame) -> DataFrame:
    """Interpolated or carried value from the area's own known periods.

    Several known values of one year count as their mean, and stand before that year's gaps.
    """
    year = F.col("data_year_num")
    year_mean = F.avg("value").over(Window.partitionBy(*SERIES, year))
    rows = rows.withColumn("_year_value", year_mean)
    known_v = F.when(F.col("_known"), F.col("_year_value"))
    known_y = F.when(F.col("_known"), year)
    w = Window.partitionBy(*SERIES).orderBy(year, F.desc("_known"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    with_sides = rows.withColumns(
        {
            "_prev_v": F.last(known_v, ignorenulls=True).over(before),
            "_prev_y": F.last(known_y, ignorenulls=True).over(before),
            "_next_v": F.first(known_v, ignorenulls=True).over(after),
            "_next_y": F.first(known_y, ignorenulls=True).over(after),
        }
    )
    pv, py, nv, ny = (F.col(c) for c in ("_prev_v", "_prev_y", "_next_v", "_next_y"))
    # A row without a year or area has no place in a series; NULL years sort first and carry nothing.
    dated = year.isNotNull() & F.col("geographic_area").isNotNull()
    both = dated & pv.isNotNull() & nv.isNotNull() & (ny > py)
    interpolated = pv + F.try_divide((nv - pv) * (year - py).cast("double"), (ny - py).cast("double"))
    carried = dated & (pv.isNotNull() | nv.isNotNull())
    return with_sides.withColumns(
        {
            "_series_value": F.when(both, interpolated)
            .when(carried, F.coalesce(pv, nv)),
            "_series_method": F.when(both, F.lit("area_interpolation")).when(
                carried, F.lit("area_carry")
            ),
        }
    ).drop("_year_value", "_prev_v", "_prev_y", "_next_v", "_next_y")


def suppressed_value_imputation(
    curated: DataFrame, population: DataFrame, labels: Labels = DEFAULT_LABELS
) -> DataFrame:
    """One row per curated row without a numeric value, with its estimate and method.

    A row without an area has no series and no region; only the mean over all areas can stand for it.
    """
    v = F.col("rate_percent_num")
    rows = (
        curated.select(
            *KEYS,
            "geographic_area",
            "dsrip_region",
            "rate_percent",
            F.when(_known(v), v).alias("value"),
        )
        .withColumn("_known", F.col("value").isNotNull())
    )
    is_peer = F.col("dsrip_region").isNotNull() & (
        F.col("geographic_area") != F.lit(labels.state_total)
    )

    weights = bounded_broadcast(population_weights(population))
    peers = rows.where(is_peer & F.col("_known"))
    weighted = peers.join(
        weights,
        (peers["geographic_area"] == weights["_w_area"])
        & (peers["data_year_num"] == weights["_w_year"]),
        "left",
    )
    w = F.col("weight")
    region = weighted.groupBy(*REGION_GROUP).agg(
        F.try_divide(F.sum(w * F.col("value")), F.sum(w)).alias("_weighted_mean"),
        F.count(w).alias("_weighted_n"),
        F.count(F.lit(1)).alias("_region_n"),
        F.avg("value").alias("_plain_mean"),
    )
    # Weighted when every known peer has a population, otherwise the plain mean.
    region = region.select(
        *REGION_GROUP,
        F.when(F.col("_weighted_n") == F.col("_region_n"), F.col("_weighted_mean"))
        .otherwise(F.col("_plain_mean"))
        .alias("region_mean"),
    )
    state = peers.groupBy(*KEYS).agg(F.avg("value").alias("state_mean"))

    # The area's level: its known values against their (weighted) region means, per topic and
    # unit, as a ratio of sums so that one near-zero mean cannot dominate.
    levels = (
        null_safe_join(peers, region, REGION_GROUP)
        .where(F.col("region_mean") > F.lit(0.0))
        .groupBy(*FACTOR_GROUP)
        .agg(
            F.count(F.lit(1)).alias("_cells"),
            F.try_divide(F.sum("value"), F.sum("region_mean")).alias("area_level"),
        )
        .where(F.col("_cells") >= F.lit(MIN_FACTOR_CELLS))
        .drop("_cells")
    )

    missing = _series_estimate(rows).where(~F.col("_known"))
    est = null_safe_join(missing, region, REGION_GROUP, "left")
    est = null_safe_join(est, state, KEYS, "left")
    est = null_safe_join(est, levels, FACTOR_GROUP, "left")
    region_mean = F.when(is_peer, F.col("region_mean"))
    scaled = region_mean * F.col("area_level")
    state_mean = F.when(is_peer | F.col("geographic_area").isNull(), F.col("state_mean"))
    value = F.coalesce(F.col("_series_value"), scaled, region_mean, state_mean)
    method = (
        F.when(F.col("_series_method").isNotNull(), F.col("_series_method"))
        .when(scaled.isNotNull(), F.lit("region_peers_scaled"))
        .when(region_mean.isNotNull(), F.lit("region_peers"))
        .when(state_mean.isNotNull(), F.lit("state_peers"))
    )
    return est.select(
        *KEYS,
        "geographic_area",
        "dsrip_region",
        "rate_percent",
        value.alias("estimated_value"),
        method.alias("estimate_method"),
        F.lit(True).alias("is_estimate"),
    )
