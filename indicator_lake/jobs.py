"""Ready-to-run jobs over a table folder.

Each job takes a ``SparkSession`` and the folder holding the landed tables (see
``sources.tables``) and returns a DataFrame. Jobs that publish a table write it under the
session's shared checkpoint folder (see ``workspace``) and return the table as read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_lake import __version__
from indicator_lake.config import DEFAULT_LABELS
from indicator_lake.operators import (
    analytics,
    anomalies,
    denominators,
    dictionary,
    forecast,
    history,
    imputation,
    landing,
    profiles,
    quality,
    robust,
)
from indicator_lake.operators.curate import curate, latest_extract
from indicator_lake.operators.rollups import dashboard, region_average, state_comparison_average
from indicator_lake.plans import checks, release, views
from indicator_lake.plans.publish import publish_overwrite
from indicator_lake.sources import tables
from indicator_lake.workspace import fresh_dir, fresh_name, work_root

# Area of the report-card job and geographies of the dashboard-filter job: a county, the state
# total, the city row, the comparison row and a region.
REPORT_CARD_AREA = "Tessaly County"
FILTER_GEOGRAPHIES = (
    DEFAULT_LABELS.state_total,
    DEFAULT_LABELS.excluded_region,
    DEFAULT_LABELS.comparison_geography,
    "Lakeshore",
)


def _raw(spark: SparkSession, table_dir: str, lineage: bool = False) -> DataFrame:
    """The raw extract lines of the folder, with lineage columns when asked for."""
    return tables.raw_observations(spark, table_dir, lineage)


def _lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """The area-to-region lookup of the folder."""
    return tables.region_lookup(spark, table_dir)


def curated_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated rows as a lazy plan (nothing written)."""
    return curate(_raw(spark, table_dir), _lookup(spark, table_dir))


def curated_once(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated rows, computed once and checkpointed to the shared folder.

    For jobs that read the curated rows several times (the dashboard reads them for source,
    region and comparison rows; the estimate jobs join them with themselves): every read then
    scans the newest extract's curated rows instead of the whole raw table again, and a lost
    executor recomputes from the checkpoint rather than from the raw scan.
    """
    work_root(spark)
    return curated_rows(spark, table_dir).checkpoint()


def dashboard_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The dashboard rows, built over the curated rows computed once (see ``curated_once``)."""
    return dashboard(curated_once(spark, table_dir))


def released(spark: SparkSession, table_dir: str, table: str = "dashboard") -> DataFrame:
    """A table of the folder's dashboard release (see ``plans.release``).

    The release is made when there is none yet, or when the landed files have changed since. All
    views read from it, so that only the first one after a delivery reads raw rows.
    """
    name = f"dashboard_{hashlib.sha256(table_dir.rstrip('/').encode()).hexdigest()[:12]}"
    location = f"{work_root(spark)}/indicator_lake/{name}"
    paths = [tables.table_path(table_dir, t) for t in (tables.OBSERVATIONS, tables.LOOKUP)]
    state = f"{__version__} {release.files_state(spark, *paths)}"
    current = release.current_release(spark, location)
    if current is None or current.inputs != state:
        release.publish_release(dashboard_rows(spark, table_dir), name, location, [table_dir], state)
        current = release.current_release(spark, location)
    return current.table(spark, table)


def dashboard_release(spark: SparkSession, table_dir: str, table: str = "dashboard", location: str | None = None) -> DataFrame:
    """Release the dashboard and the viewer's tables as ``table`` and its siblings; one row per table.

    Without a location, the release goes to one under the session's shared folder that is always
    the same for a table name.
    """
    location = location or f"{work_root(spark)}/indicator_lake/releases/{table}"
    return release.publish_release(dashboard_rows(spark, table_dir), table, location, [table_dir])


# --- Curate and publish ---------------------------------------------------------------------


def curated_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Publish the curated table (Snappy Parquet) and return it as read back."""
    location = fresh_dir(spark, "curated")
    return publish_overwrite(
        curated_rows(spark, table_dir), fresh_name("curated"), location, [table_dir]
    )


def dashboard_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Publish the curated table, build the dashboard from it as published, publish that too."""
    curated = curated_metrics(spark, table_dir)
    location = fresh_dir(spark, "dashboard")
    return publish_overwrite(dashboard(curated), fresh_name("dashboard"), location, [table_dir])


def latest_extract_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw rows (with lineage) of the newest extract, chosen by numeric year and month."""
    return latest_extract(_raw(spark, table_dir, lineage=True))


def period_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed period fields of every raw row, derived exactly as the curate job derives them."""
    return quality.period_fields(_raw(spark, table_dir))


def region_average_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """One average row per region, indicator, period and extract, shaped like dashboard rows."""
    return region_average(curated_rows(spark, table_dir))


def state_comparison_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The statewide comparison rows: the mean of region means outside the city's region."""
    return state_comparison_average(curated_rows(spark, table_dir))


# --- Validation -----------------------------------------------------------------------------


def check_row_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dashboard rows per row type, showing that source, region and comparison rows exist."""
    return released(spark, table_dir, "row_types").orderBy(F.asc_nulls_last("geography_row_type"))


def check_latest_extract(spark: SparkSession, table_dir: str) -> DataFrame:
    """Curated rows per extract year and month, showing that only the newest extract survived."""
    return checks.check_latest_extract(curated_rows(spark, table_dir))


def check_geographies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct selectable geographies of the dashboard with the row type each comes from."""
    return released(spark, table_dir, "geographies").orderBy(
        F.asc_nulls_last("geography_row_type"), F.asc_nulls_last("geographic_area")
    )


def check_comparison_row(spark: SparkSession, table_dir: str) -> DataFrame:
    """The statewide comparison geography as found in the dashboard table."""
    return checks.check_comparison_row(released(spark, table_dir))


# --- Dashboard views ------------------------------------------------------------------------


def _filtered(spark: SparkSession, table_dir: str, geographies=FILTER_GEOGRAPHIES) -> DataFrame:
    """Released dashboard rows of the first indicator, limited to the given geographies when any.

    The indicator's title, found first, is a constant that the Parquet scan filters by.
    """
    rows = released(spark, table_dir)
    title = rows.agg(F.min("indicator_title")).first()[0]
    return views.dashboard_filter(rows, indicator=F.lit(title), geographies=geographies)


def dashboard_filter(spark: SparkSession, table_dir: str, geographies=FILTER_GEOGRAPHIES) -> DataFrame:
    """Rows of the first indicator for the given geographies."""
    return _filtered(spark, table_dir, geographies)


def trend_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """Line-chart points of the first indicator over all geographies."""
    return views.trend_series(_filtered(spark, table_dir, geographies=None))


def year_series_pivot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pivot of the first indicator: years as rows, its series as columns.

    The trend points of that indicator (one row per year and series, a few thousand at most)
    are computed once and checkpointed to the shared folder; the series names, which fix the
    pivot's columns, and the pivot itself are both read from them, so the dashboard plan runs
    once.
    """
    work_root(spark)
    points = views.trend_series(_filtered(spark, table_dir, geographies=None)).checkpoint()
    series = [
        r["series_name"]
        for r in points.where(F.col("series_name").isNotNull())
        .select("series_name")
        .distinct()
        .orderBy("series_name")
        .collect()
    ]
    return views.pivot_points(points, series)


def detail_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detail table of the first indicator: values, notes and metadata of the filtered rows."""
    return views.detail_rows(_filtered(spark, table_dir))


def series_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every indicator's drawable series with the years each covers."""
    return released(spark, table_dir, "series")


def control_options(spark: SparkSession, table_dir: str) -> DataFrame:
    """Choices of each dashboard control with the number of rows each selects."""
    return released(spark, table_dir, "control_options")


def trend_all_indicators(spark: SparkSession, table_dir: str) -> DataFrame:
    """Line-chart points of every indicator: mean value per indicator, year and series."""
    return released(spark, table_dir, "trend_points")


def series_latest_value(spark: SparkSession, table_dir: str) -> DataFrame:
    """Most recent year and its mean value for every indicator and series."""
    return views.series_latest_value(trend_all_indicators(spark, table_dir))


def year_over_year_change(spark: SparkSession, table_dir: str) -> DataFrame:
    """Change of every series' mean value from its previous reported year."""
    return views.year_over_year_change(trend_all_indicators(spark, table_dir))


def geography_report_card(spark: SparkSession, table_dir: str, area: str = REPORT_CARD_AREA) -> DataFrame:
    """One area's latest values beside its region, the comparison row and the state total."""
    return views.geography_report_card(released(spark, table_dir), area)


# --- Comparisons ----------------------------------------------------------------------------


def region_vs_comparison_gap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each region against the statewide comparison, newest extract."""
    return analytics.region_vs_comparison_gap(curated_rows(spark, table_dir))


def region_gap_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each region's yearly gap to the statewide comparison, newest extract."""
    return analytics.region_gap_trend(region_vs_comparison_gap(spark, table_dir))


def county_vs_region_gap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each area's value beside its region's average and the difference, newest extract."""
    return analytics.county_vs_region_gap(curated_rows(spark, table_dir))


def region_county_spread(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spread of each region's area values around its average, newest extract."""
    return analytics.region_county_spread(curated_rows(spark, table_dir))


def top_counties_by_value(spark: SparkSession, table_dir: str) -> DataFrame:
    """The three areas with the highest value per indicator and period, newest extract."""
    return analytics.top_areas_by_value(curated_rows(spark, table_dir), 3)


def state_vs_county_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delivered state total beside the plain area mean and the mean of region means."""
    return analytics.state_vs_area_mean(curated_rows(spark, table_dir))


def weighted_region_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Population-weighted region rates per indicator, period and extract."""
    return analytics.weighted_region_rate(
        curated_rows(spark, table_dir), tables.area_population(spark, table_dir)
    )


def weighted_state_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Population-weighted statewide rate outside the city's region."""
    return analytics.weighted_state_comparison(
        curated_rows(spark, table_dir), tables.area_population(spark, table_dir)
    )


def approx_region_median(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate median area value per region, indicator, period and extract."""
    return analytics.approx_region_median(curated_rows(spark, table_dir))


def approx_value_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate quartiles of area values per indicator and period type, newest extract."""
    return analytics.approx_value_quantiles(curated_rows(spark, table_dir))


def approx_distinct_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct area and period pairs ever delivered, per indicator."""
    return analytics.approx_distinct_observations(_raw(spark, table_dir))


def trend_slope(spark: SparkSession, table_dir: str) -> DataFrame:
    """Least-squares yearly slope of every indicator's mean-value series."""
    return analytics.trend_slope(trend_all_indicators(spark, table_dir))


def robust_region_average(spark: SparkSession, table_dir: str) -> DataFrame:
    """Region averages after iteratively trimming values far from the rest."""
    return robust.robust_region_average(curated_rows(spark, table_dir))


# --- Estimates, forecasts, flags and peer groups ---------------------------------------------


def value_anomaly_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every numeric value of the newest extract with its history, region and state z-scores."""
    return anomalies.value_anomaly_flags(curated_once(spark, table_dir))


def suppressed_value_imputation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimates, marked as such, for the newest extract's rows without a numeric value."""
    return imputation.suppressed_value_imputation(
        curated_once(spark, table_dir), tables.area_population(spark, table_dir)
    )


def rate_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Next-year forecast of every trend-chart series."""
    return forecast.rate_forecast(trend_all_indicators(spark, table_dir))


def county_profile_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Peer groups of areas with similar profiles over all figures of the newest extract."""
    return profiles.county_profile_clusters(curated_rows(spark, table_dir))


# --- Quality --------------------------------------------------------------------------------


def malformed_period_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Period titles of the newest extract whose derived year or span cannot be right."""
    return quality.malformed_period_titles(_raw(spark, table_dir))


def unparseable_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Value texts of the newest extract that do not read as numbers."""
    return quality.unparseable_values(_raw(spark, table_dir))


def prepublish_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the checks on the newest extract and write the report as a table."""
    report = quality.prepublish_quality_report(_raw(spark, table_dir), _lookup(spark, table_dir))
    location = fresh_dir(spark, "quality-report")
    return publish_overwrite(report, fresh_name("quality_report"), location, [table_dir])


def quarantine_invalid_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Publish the clean curated rows and the quarantine table; return the quarantined rows."""
    clean, quarantined = quality.split_quarantine(curated_rows(spark, table_dir))
    publish_overwrite(clean, fresh_name("curated_clean"), fresh_dir(spark, "curated-clean"), [table_dir])
    return publish_overwrite(
        quarantined, fresh_name("quarantine"), fresh_dir(spark, "quarantine"), [table_dir]
    )


def suppression_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of missing, suppressed or unreadable values per indicator and area."""
    return quality.suppression_rate(curated_rows(spark, table_dir))


def indicator_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Areas and periods with a usable value, per indicator of the newest extract."""
    return quality.indicator_coverage(curated_rows(spark, table_dir))


def curated_row_reconcile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest raw row count against curated row count, explained by lookup matches."""
    return quality.curated_row_reconcile(
        _raw(spark, table_dir), _lookup(spark, table_dir), curated_rows(spark, table_dir)
    )


def extract_row_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and files per extract folder, with its ordinal and whether it is the newest."""
    return quality.extract_row_counts(_raw(spark, table_dir, lineage=True))


def extract_version_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract months that arrived under more than one folder."""
    return quality.extract_version_conflicts(_raw(spark, table_dir))


def duplicate_mapping_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lookup keys listed more than once."""
    return quality.duplicate_mapping_keys(_lookup(spark, table_dir))


def unmapped_geographies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Areas of the newest extract that match no lookup key."""
    return quality.unmapped_geographies(_raw(spark, table_dir), _lookup(spark, table_dir))


def region_membership_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per lookup region: listed areas and how many report in the newest extract."""
    return quality.region_membership_summary(_raw(spark, table_dir), _lookup(spark, table_dir))


# --- Landing and history --------------------------------------------------------------------


def late_file_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Data files landed for an extract after files of a newer extract had landed."""
    return landing.late_file_report(tables.landed_files(spark, table_dir))


def extract_file_completeness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every landed extract folder: files, bytes, landing window and ready marker."""
    return landing.extract_file_completeness(tables.landed_files(spark, table_dir))


def latest_ready_extract_curate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Curated rows of the newest extract whose folder is marked ready."""
    return landing.latest_ready_extract_curate(
        _raw(spark, table_dir), _lookup(spark, table_dir), tables.landed_files(spark, table_dir)
    )


def all_extracts_curated(spark: SparkSession, table_dir: str) -> DataFrame:
    """Curate every landed extract and write the history table."""
    rows = history.all_extracts_curated(_raw(spark, table_dir, lineage=True), _lookup(spark, table_dir))
    return publish_overwrite(rows, fresh_name("curated_history"), fresh_dir(spark, "curated-history"), [table_dir])


def extract_revision_diff(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest extract against the one before: observations added, removed, changed or the same."""
    return history.extract_revision_diff(_raw(spark, table_dir))


def area_rank_change(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank of every area in the newest extract beside its rank in the one before."""
    return history.area_rank_change(_raw(spark, table_dir))


def value_revision_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per observation over all extracts: how long it was delivered, how often it changed."""
    return history.value_revision_history(_raw(spark, table_dir))


def observation_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge every landed delivery into a current-values table and return its rows.

    The table is written, then the newest extract is merged into it once more, which leaves it
    unchanged; the result is read back from the second write.
    """
    raw = _raw(spark, table_dir, lineage=True)
    delivered = history.deliveries(raw, tables.landed_files(spark, table_dir))
    name, location = fresh_name("current_values"), fresh_dir(spark, "current-values")
    current = publish_overwrite(history.merge_observations(None, delivered), name, location, [table_dir])
    newest = history.deliveries(latest_extract(raw), tables.landed_files(spark, table_dir))
    merged = history.merge_observations(current, newest)
    again = publish_overwrite(merged, fresh_name("current_values"), fresh_dir(spark, "current-values"), [table_dir, location])
    return again.select(*history.CURRENT_VALUE_COLUMNS)


def region_average_drivers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Change of every region average since the previous extract, split by its causes."""
    return history.region_average_drivers(_raw(spark, table_dir), _lookup(spark, table_dir))


def indicator_denominators(spark: SparkSession, table_dir: str) -> DataFrame:
    """The size of the group behind each delivered figure of the newest extract."""
    return denominators.indicator_denominators(_raw(spark, table_dir))


def published_data_dictionary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Describe the columns of the curated and the dashboard table, and write that as a table."""
    curated = curated_metrics(spark, table_dir)
    described = dictionary.data_dictionary(curated, "curated").unionByName(
        dictionary.data_dictionary(released(spark, table_dir), "dashboard")
    )
    return publish_overwrite(described, fresh_name("data_dictionary"), fresh_dir(spark, "data-dictionary"), [table_dir])
