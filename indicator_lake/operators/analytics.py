"""Comparisons built on the curated rows: gaps, spreads, rankings and weighted rates.

All of them start from the rows that enter region averages (``rollup_eligible``) and aggregate
by ``KEYS`` with or without the region. Each first aggregates with Spark's partial (map-side)
aggregation, so a key holding a large share of the rows is combined before any shuffle, and only
the small aggregated rows are re-partitioned for window steps. A window is only ever taken over
aggregated rows whose partition size is bounded by the number of areas or regions, never over
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_lake.config import DEFAULT_LABELS, KEYS, Labels
from indicator_lake.operators.rollups import region_means, rollup_eligible
from indicator_lake.sources.dimensions import bounded_broadcast

REGION_GROUP = (*KEYS, "dsrip_region")


def _valid(value: str = "rate_percent_num"):
    """The value when it is a number (not NULL and not NaN), else NULL."""
    v = F.col(value)
    return F.when(v.isNotNull() & ~F.isnan(v), v)


def region_vs_comparison_gap(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Every region mean beside the comparison mean of its ``KEYS`` and their difference."""
    means = region_means(curated, labels)
    by_keys = Window.partitionBy(*KEYS)
    kept = F.col("dsrip_region") != F.lit(labels.excluded_region)
    comparison = F.avg(F.when(kept, F.col("rate_percent_num"))).over(by_keys)
    return means.select(
        *KEYS,
        "dsrip_region",
        F.col("rate_percent_num").alias("region_value"),
        comparison.alias("comparison_value"),
    ).withColumn("gap", F.col("region_value") - F.col("comparison_value"))


def region_gap_trend(gaps: DataFrame) -> DataFrame:
    """Per region and year, the mean gap to the statewide comparison, to show whether it grows.

    ``gaps`` is the result of ``region_vs_comparison_gap``. Periods of one type with the same
    midpoint year share a row; a gap of under a millionth is 0.
    """
    gap = F.col("region_value") - F.col("comparison_value")
    return (
        gaps.where(F.col("data_year_num").isNotNull() & F.col("gap").isNotNull())
        .groupBy("indicator_title", "measurement", "data_year_period_type", "dsrip_region", "data_year_num")
        .agg(F.avg("region_value").alias("region_value"), F.avg("comparison_value").alias("comparison_value"))
        .withColumn("gap", F.when(F.abs(gap) < 1e-6, 0.0).otherwise(gap))
    )


def county_vs_region_gap(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Each area's mean beside its region's mean per ``KEYS``, and their difference.

    The region mean is rebuilt from per-area sums and counts, so it equals the mean over the
    region's rows without joining the region aggregate back.
    """
    per_area = (
        rollup_eligible(curated, labels)
        .groupBy(*KEYS, "geographic_area", "dsrip_region")
        .agg(
            F.sum("rate_percent_num").alias("_sum"),
            F.count("rate_percent_num").alias("_n"),
        )
    )
    region = Window.partitionBy(*REGION_GROUP)
    region_n = F.sum("_n").over(region)
    return per_area.select(
        *KEYS,
        "geographic_area",
        "dsrip_region",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("area_value"),
        F.when(region_n > 0, F.sum("_sum").over(region) / region_n).alias("region_value"),
    ).withColumn("gap", F.col("area_value") - F.col("region_value"))


def region_county_spread(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Row and value counts, extremes and mean of each region group."""
    v = F.col("rate_percent_num")
    return (
        rollup_eligible(curated, labels)
        .groupBy(*REGION_GROUP)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(v).alias("value_count"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
            F.avg(v).alias("mean_value"),
        )
    )


def top_areas_by_value(
    curated: DataFrame, top_n: int = 3, labels: Labels = DEFAULT_LABELS
) -> DataFrame:
    """The ``top_n`` areas with the highest mean value per ``KEYS``; ties by area name."""
    per_area = (
        rollup_eligible(curated, labels)
        .groupBy(*KEYS, "geographic_area")
        .agg(F.avg("rate_percent_num").alias("area_value"))
        .where(F.col("area_value").isNotNull() & ~F.isnan("area_value"))
    )
    order = Window.partitionBy(*KEYS).orderBy(
        F.col("area_value").desc(), F.col("geographic_area").asc()
    )
    return (
        per_area.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_n)
        .select(*KEYS, F.col("rank").cast("int"), "geographic_area", "area_value")
    )


def state_vs_area_mean(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Per ``KEYS``: the delivered state total, a plain area mean and the mean of region means.

    Two aggregations and no join: the first groups by ``KEYS`` and region and keeps sums and
    counts of each kind of row, the second combines them per ``KEYS``.
    """
    v = F.col("rate_percent_num")
    eligible = F.col("dsrip_region").isNotNull() & (
        F.col("geographic_area") != F.lit(labels.state_total)
    )
    is_total = F.col("geographic_area") == F.lit(labels.state_total)
    per_region = curated.groupBy(*REGION_GROUP).agg(
        F.sum(F.when(is_total, v)).alias("_total_sum"),
        F.count(F.when(is_total, v)).alias("_total_n"),
        F.sum(F.when(eligible, v)).alias("_sum"),
        F.count(F.when(eligible, v)).alias("_n"),
        F.count(F.when(eligible, F.lit(1))).alias("_rows"),
    )
    outside = F.col("dsrip_region") != F.lit(labels.excluded_region)
    counted = (F.col("_rows") > 0) & outside
    region_mean = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
    total_n = F.sum("_total_n")
    area_n = F.sum(F.when(counted, F.col("_n")))
    return per_region.groupBy(*KEYS).agg(
        F.when(total_n > 0, F.sum("_total_sum") / total_n).alias("state_value"),
        F.when(area_n > 0, F.sum(F.when(counted, F.col("_sum"))) / area_n).alias("area_mean"),
        F.avg(F.when(counted, region_mean)).alias("comparison_value"),
    )


def population_weights(population: DataFrame) -> DataFrame:
    """One weight per area and year: the mean population of the latest vintage's rows.

    Rows with NULL population are ignored before the latest vintage is chosen.
    """
    known = population.where(F.col("population").isNotNull())
    per_vintage = known.groupBy("geographic_area", "data_year", "vintage").agg(
        F.avg(F.col("population").cast("double")).alias("weight")
    )
    latest = per_vintage.groupBy("geographic_area", "data_year").agg(
        F.max_by("weight", "vintage").alias("weight")
    )
    return latest.select(
        F.col("geographic_area").alias("_w_area"), F.col("data_year").alias("_w_year"), "weight"
    )


def _weighted_rows(
    curated: DataFrame, population: DataFrame, labels: Labels
) -> DataFrame:
    weights = bounded_broadcast(population_weights(population))
    rows = rollup_eligible(curated, labels)
    joined = rows.join(
        weights,
        (rows["geographic_area"] == weights["_w_area"]) & (rows["data_year_num"] == weights["_w_year"]),
        "left",
    )
    usable = F.col("rate_percent_num").isNotNull() & F.col("weight").isNotNull()
    return joined.withColumn("_w", F.when(usable, F.col("weight")))


def _weighted_agg(df: DataFrame, keys) -> DataFrame:
    w = F.col("_w")
    return df.groupBy(*keys).agg(
        F.try_divide(F.sum(w * F.col("rate_percent_num")), F.sum(w)).alias("weighted_value"),
        F.count(w).alias("weighted_rows"),
        F.sum(w).alias("population"),
    )


def weighted_region_rate(
    curated: DataFrame, population: DataFrame, labels: Labels = DEFAULT_LABELS
) -> DataFrame:
    """Population-weighted mean value per region group."""
    return _weighted_agg(_weighted_rows(curated, population, labels), REGION_GROUP)


def weighted_state_comparison(
    curated: DataFrame, population: DataFrame, labels: Labels = DEFAULT_LABELS
) -> DataFrame:
    """Population-weighted mean value per ``KEYS`` over areas outside the excluded region."""
    rows = _weighted_rows(curated, population, labels).where(
        F.col("dsrip_region") != F.lit(labels.excluded_region)
    )
    return _weighted_agg(rows, KEYS)


def approx_region_median(
    curated: DataFrame, accuracy: int = 10_000, labels: Labels = DEFAULT_LABELS
) -> DataFrame:
    """Approximate median of each region group's numeric values (sketch-based, mergeable)."""
    v = _valid()
    return (
        rollup_eligible(curated, labels)
        .groupBy(*REGION_GROUP)
        .agg(
            F.count(v).alias("value_count"),
            F.percentile_approx(v, 0.5, accuracy).alias("median_value"),
        )
    )


def approx_value_quantiles(
    curated: DataFrame, accuracy: int = 10_000, labels: Labels = DEFAULT_LABELS
) -> DataFrame:
    """Approximate quartiles of area values per indicator and period type."""
    v = F.col("rate_percent_num")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        rollup_eligible(curated, labels)
        .where(v.isNotNull() & ~F.isnan(v))
        .groupBy("indicator_title", "data_year_period_type")
        .agg(F.count(v).alias("value_count"), q.alias("_q"))
        .select(
            "indicator_title",
            "data_year_period_type",
            "value_count",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def approx_distinct_observations(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (area, period) pairs per indicator over the whole raw history.

    NULL is a value of its own, so each part is encoded with a NULL flag before hashing.
    """
    pair = F.struct(
        F.col("geographic_area").isNull(),
        F.coalesce(F.col("geographic_area"), F.lit("")),
        F.col("data_year_title").isNull(),
        F.coalesce(F.col("data_year_title"), F.lit("")),
    )
    return raw.groupBy("indicator_title").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("observations_estimate"),
    )


def trend_slope(points: DataFrame) -> DataFrame:
    """Least-squares line of value on year per indicator and series, from trend points."""
    v, y = F.col("value"), F.col("data_year_num")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))) & y.isNotNull()
    return (
        points.where(finite)
        .groupBy("indicator_title", "series_name")
        .agg(
            F.count(F.lit(1)).alias("point_count"),
            F.count_distinct(y).alias("_years"),
            F.min(y).alias("first_year"),
            F.max(y).alias("last_year"),
            F.regr_slope(v, y.cast("double")).alias("slope"),
            F.regr_intercept(v, y.cast("double")).alias("intercept"),
        )
        .where(F.col("_years") >= 2)
        .drop("_years")
    )
