"""Next-year forecasts of every dashboard series from its past points.

A series is one indicator's line on the trend chart (geography and period type, see
``plans.views.trend_all_indicators``), one point per year. For each series:

- with points in at least ``MIN_TREND_YEARS`` distinct years, an ordinary least-squares line of
  value on year is extended one year past the last point (``linear_trend``), with a 95%
  prediction interval from the residual standard error and Student's t;
- with fewer, the last known value is carried (``last_value``) and no interval is given.

The fit needs only the regression sums (``regr_sxx``, ``regr_sxy``, ``regr_syy``, means and
count), which Spark aggregates map-side in a single pass, so the job is one aggregation of the
points whatever their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_TREND_YEARS = 3
# Two-sided 95% quantile of the normal distribution, and of Student's t for 1 to 30 degrees of freedom.
Z_95 = 1.959963984540054
T_95 = (
    12.7062, 4.3027, 3.1824, 2.7764, 2.5706, 2.4469, 2.3646, 2.3060, 2.2622, 2.2281,
    2.2010, 2.1788, 2.1604, 2.1448, 2.1314, 2.1199, 2.1098, 2.1009, 2.0930, 2.0860,
    2.0796, 2.0739, 2.0687, 2.0639, 2.0595, 2.0555, 2.0518, 2.0484, 2.0452, 2.0423,
)


def t_95(freedom: Column) -> Column:
    """Student's t quantile; beyond the table its first-order expansion in 1 / freedom."""
    listed = F.element_at(F.array(*[F.lit(t) for t in T_95]), F.least(freedom, F.lit(len(T_95))).cast("int"))
    return F.when(freedom <= len(T_95), listed).otherwise(Z_95 + (Z_95**3 + Z_95) / (4 * freedom))


def rate_forecast(points: DataFrame) -> DataFrame:
    """One forecast per indicator and series for the year after its last point."""
    v, year = F.col("value"), F.col("data_year_num")
    x = year.cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))) & year.isNotNull()
    fit = (
        points.where(finite)
        .groupBy("indicator_title", "series_name")
        .agg(
            F.count(F.lit(1)).alias("point_count"),
            F.count_distinct(year).alias("year_count"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.max_by(v, F.struct(year, v)).alias("last_value"),
            F.regr_slope(v, x).alias("slope"),
            F.regr_intercept(v, x).alias("intercept"),
            F.regr_sxx(v, x).alias("_sxx"),
            F.regr_sxy(v, x).alias("_sxy"),
            F.regr_syy(v, x).alias("_syy"),
            F.regr_avgx(v, x).alias("_avgx"),
        )
    )
    n = F.col("point_count").cast("double")
    target = (F.col("last_year") + F.lit(1)).cast("int")
    trend = F.col("year_count") >= F.lit(MIN_TREND_YEARS)
    line = F.col("intercept") + F.col("slope") * target.cast("double")
    sse = F.greatest(
        F.col("_syy") - F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx")), F.lit(0.0)
    )
    se = F.sqrt(F.try_divide(sse, n - F.lit(2.0)))
    spread = se * F.sqrt(
        F.lit(1.0)
        + F.try_divide(F.lit(1.0), n)
        + F.try_divide(F.pow(target.cast("double") - F.col("_avgx"), 2), F.col("_sxx"))
    )
    half = t_95(F.greatest(n - 2, F.lit(1.0))) * spread
    forecast = F.when(trend, line).otherwise(F.col("last_value"))
    return fit.select(
        "indicator_title",
        "series_name",
        "point_count",
        "first_year",
        "last_year",
        target.alias("forecast_year"),
        forecast.alias("forecast_value"),
        F.when(trend, line - half).alias("lower_95"),
        F.when(trend, line + half).alias("upper_95"),
        F.when(trend, F.col("slope")).alias("slope"),
        F.when(trend, F.lit("linear_trend")).otherwise(F.lit("last_value")).alias("method"),
    )
