"""The data behind the dashboard's controls, charts and tables.

The dashboard filters the published table with four controls, draws a line chart and a pivot of
mean values per year and series (a geography with its period type), and lists detail rows.
These functions produce exactly those data sets as DataFrames, so they can be precomputed or
served straight from the published table.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicator_lake.config import DEFAULT_LABELS, KEYS, Labels
from indicator_lake.functions import series_name

CONTROLS = ("topic_area", "indicator_title", "geographic_area", "data_year_period_type")

DETAIL_COLUMNS = (
    "indicator_title",
    "geographic_area",
    "data_year_title",
    "measurement",
    "rate_percent",
    "rate_percent_num",
    "data_source",
    "data_notes",
    "geography_row_type",
)


def _match(col: str, choice: Column | str | Iterable[str] | None) -> Column | None:
    if choice is None:
        return None
    if isinstance(choice, (Column, str)):
        return F.col(col) == choice
    return F.col(col).isin(list(choice))


def dashboard_filter(
    dash: DataFrame,
    topics: Iterable[str] | None = None,
    indicator: Column | str | None = None,
    geographies: Iterable[str] | None = None,
    period_types: Iterable[str] | None = None,
) -> DataFrame:
    """Dashboard rows matching every given control; an omitted control does not filter.

    Matching is exact; a NULL never matches a given choice.
    """
    conds = [
        c
        for c in (
            _match("topic_area", topics),
            _match("indicator_title", indicator),
            _match("geographic_area", geographies),
            _match("data_year_period_type", period_types),
        )
        if c is not None
    ]
    out = dash
    for c in conds:
        out = out.where(c)
    return out


def first_indicator(dash: DataFrame) -> Column:
    """The non-NULL indicator title that sorts first, as a scalar-subquery Column."""
    return dash.agg(F.min("indicator_title")).scalar()


def with_series(rows: DataFrame) -> DataFrame:
    return rows.withColumn("series_name", series_name())


def trend_series(rows: DataFrame) -> DataFrame:
    """Line-chart points of filtered rows: mean value per year and series."""
    return (
        with_series(rows)
        .groupBy("data_year_num", "series_name")
        .agg(F.avg("rate_percent_num").alias("value"))
    )


def year_series_pivot(rows: DataFrame, series: list[str]) -> DataFrame:
    """Years as rows, one column per given series, mean value in each cell.

    Passing the series list fixes the output schema and saves Spark a job to discover it.
    """
    return (
        with_series(rows)
        .groupBy("data_year_num")
        .pivot("series_name", series)
        .agg(F.avg("rate_percent_num"))
    )


def pivot_points(points: DataFrame, series: list[str]) -> DataFrame:
    """Trend points (one per year and series) pivoted to years as rows, one column per series.

    Each cell holds the single point of its year and series, so the result equals
    ``year_series_pivot`` of the rows the points were computed from. Each year's points are gathered
    and laid out as one row, because Spark's ``pivot`` plans several expressions per column and
    takes minutes to do so for tens of thousands of series.
    """
    columns = pa.schema([("data_year_num", pa.int32()), *((name, pa.float64()) for name in series)])

    def lay_out(batches):
        for batch in batches:
            years = [{p["series_name"]: p["value"] for p in year["points"]} | {"data_year_num": year["data_year_num"]} for year in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(years, columns)

    point = F.when(F.col("series_name").isNotNull(), F.struct("series_name", "value"))
    schema = T.StructType([points.schema["data_year_num"], *(T.StructField(name, T.DoubleType()) for name in series)])
    return points.groupBy("data_year_num").agg(F.collect_list(point).alias("points")).mapInArrow(lay_out, schema)


def detail_rows(rows: DataFrame) -> DataFrame:
    """Detail table: delivered text, value, source, notes and row type of each row."""
    return rows.select(*DETAIL_COLUMNS)


def series_catalog(dash: DataFrame) -> DataFrame:
    """Per indicator and series: distinct years, rows with a value, and all rows."""
    return (
        with_series(dash)
        .groupBy("indicator_title", "series_name")
        .agg(
            F.count_distinct("data_year_num").alias("year_count"),
            F.count("rate_percent_num").alias("value_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def control_options(dash: DataFrame) -> DataFrame:
    """Every choice of each control with the number of rows it selects, in one scan."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("control"), F.col(c).alias("option")) for c in CONTROLS])
    )
    return (
        dash.select(pairs.alias("p"))
        .select("p.control", "p.option")
        .groupBy("control", "option")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def trend_all_indicators(dash: DataFrame) -> DataFrame:
    """Line-chart points of every indicator at once."""
    return (
        with_series(dash)
        .groupBy("indicator_title", "data_year_num", "series_name")
        .agg(
            F.avg("rate_percent_num").alias("value"),
            F.count(F.lit(1)).alias("point_rows"),
        )
    )


def series_latest_value(points: DataFrame) -> DataFrame:
    """Most recent year of each indicator and series, with the value in that year."""
    return (
        points.where(F.col("data_year_num").isNotNull() & F.col("value").isNotNull())
        .groupBy("indicator_title", "series_name")
        .agg(
            F.max("data_year_num").alias("latest_year"),
            F.max_by("value", "data_year_num").alias("value"),
        )
    )


def year_over_year_change(points: DataFrame) -> DataFrame:
    """Change of each series' value from its previous reported year.

    The window spans one indicator's series, whose points are one per year, so each window
    partition is small however many indicators there are.
    """
    usable = points.where(F.col("data_year_num").isNotNull() & F.col("value").isNotNull())
    order = Window.partitionBy("indicator_title", "series_name").orderBy("data_year_num")
    return (
        usable.select(
            "indicator_title",
            "series_name",
            "data_year_num",
            "value",
            F.lag("data_year_num").over(order).alias("previous_year"),
            F.lag("value").over(order).alias("previous_value"),
        )
        .withColumn("change", F.col("value") - F.col("previous_value"))
    )


def geography_report_card(
    dash: DataFrame, area: str, labels: Labels = DEFAULT_LABELS
) -> DataFrame:
    """One area's values beside its region row, the comparison row and the state total.

    One aggregation over the relevant dashboard rows with conditional means, no joins: the
    area's region is a scalar subquery over the area's own rows.
    """
    is_source = F.col("geography_row_type") == F.lit(labels.source_row_type)
    is_area = is_source & (F.col("geographic_area") == F.lit(area))
    area_region = dash.where(is_area).agg(F.min("dsrip_region")).scalar()
    is_region = (F.col("geography_row_type") == F.lit(labels.region_row_type)) & (
        F.col("dsrip_region") == area_region
    )
    is_comparison = F.col("geography_row_type") == F.lit(labels.comparison_row_type)
    is_state = is_source & (F.col("geographic_area") == F.lit(labels.state_total))
    v = F.col("rate_percent_num")
    relevant = dash.where(is_area | is_region | is_comparison | is_state)
    return (
        relevant.groupBy(*KEYS)
        .agg(
            F.count(F.when(is_area, 1)).alias("_area_rows"),
            F.avg(F.when(is_area, v)).alias("area_value"),
            F.avg(F.when(is_region, v)).alias("region_value"),
            F.avg(F.when(is_comparison, v)).alias("comparison_value"),
            F.avg(F.when(is_state, v)).alias("state_value"),
        )
        .where(F.col("_area_rows") > 0)
        .drop("_area_rows")
    )
