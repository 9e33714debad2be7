"""Sketch-based, iterative and pivoted jobs against exact brute-force versions.

These jobs have no exact SQL form (approximate quantiles and distinct counts, iterative
trimming, a pivot whose columns come from the data), so each is checked against a plain-Python
computation over the collected input of the small and the odd table folders.
"""

from __future__ import annotations

import math
import statistics
import time

import pytest
from pyspark.sql import functions as F

from indicator_lake import jobs
from indicator_lake.config import DEFAULT_LABELS, KEYS
from indicator_lake.operators import robust
from indicator_lake.plans import views
from indicator_lake.sources import tables

REGION_GROUP = (*KEYS, "dsrip_region")
FOLDERS = ["small_dir", "odd_dir"]


def _eligible_values(spark, table_dir):
    groups: dict[tuple, list[float]] = {}
    for r in jobs.curated_rows(spark, table_dir).collect():
        if r.dsrip_region is None or r.geographic_area == DEFAULT_LABELS.state_total:
            continue
        key = tuple(r[c] for c in REGION_GROUP)
        vals = groups.setdefault(key, [])
        v = r.rate_percent_num
        if v is not None and not math.isnan(v):
            vals.append(v)
    return groups


def _is_quantile(values: list[float], q: float, got: float) -> bool:
    below = sum(1 for v in values if v < got)
    at_or_below = sum(1 for v in values if v <= got)
    return got in values and below <= q * len(values) <= at_or_below


@pytest.mark.parametrize("folder", FOLDERS)
def test_region_median_is_a_median(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    groups = _eligible_values(spark, table_dir)
    out = jobs.approx_region_median(spark, table_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[tuple(r[c] for c in REGION_GROUP)]
        assert r.value_count == len(vals)
        if vals:
            assert _is_quantile(vals, 0.5, r.median_value)
        else:
            assert r.median_value is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_value_quartiles_are_quartiles(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    by_indicator: dict[tuple, list[float]] = {}
    for key, vals in _eligible_values(spark, table_dir).items():
        ind = (key[KEYS.index("indicator_title")], key[KEYS.index("data_year_period_type")])
        by_indicator.setdefault(ind, []).extend(vals)
    by_indicator = {k: v for k, v in by_indicator.items() if v}
    out = jobs.approx_value_quantiles(spark, table_dir).collect()
    assert len(out) == len(by_indicator)
    for r in out:
        vals = by_indicator[(r.indicator_title, r.data_year_period_type)]
        assert r.value_count == len(vals)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _is_quantile(vals, q, got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_observations_near_exact(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    raw = tables.raw_observations(spark, table_dir, False).select(
        "indicator_title", "geographic_area", "data_year_title"
    ).collect()
    pairs: dict[str | None, set] = {}
    rows: dict[str | None, int] = {}
    for r in raw:
        pairs.setdefault(r.indicator_title, set()).add((r.geographic_area, r.data_year_title))
        rows[r.indicator_title] = rows.get(r.indicator_title, 0) + 1
    out = jobs.approx_distinct_observations(spark, table_dir).collect()
    assert {r.indicator_title for r in out} == set(pairs)
    for r in out:
        exact = len(pairs[r.indicator_title])
        assert r.row_count == rows[r.indicator_title]
        # rsd 0.01: five deviations, at least one for tiny counts.
        assert abs(r.observations_estimate - exact) <= max(1.0, 0.05 * exact)


def _trimmed(vals: list[float]) -> tuple[list[float], int]:
    kept, rounds = list(vals), 0
    while kept:
        m, s = statistics.fmean(kept), statistics.pstdev(kept)
        nxt = [v for v in kept if not abs(v - m) > robust.SIGMAS * s]
        if len(nxt) == len(kept):
            break
        rounds += 1
        kept = nxt
    return kept, rounds


@pytest.mark.parametrize("folder", FOLDERS)
def test_robust_average_matches_iterative_trim(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    groups = _eligible_values(spark, table_dir)
    out = jobs.robust_region_average(spark, table_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[tuple(r[c] for c in REGION_GROUP)]
        kept, rounds = _trimmed(vals)
        assert (r.input_count, r.kept_count, r.rounds) == (len(vals), len(kept), rounds)
        if kept:
            assert r.robust_value == pytest.approx(statistics.fmean(kept))
        else:
            assert r.robust_value is None


def test_robust_average_drops_an_outlier(spark):
    from tests.test_estimates import curated_row, frame

    # Made-up region of twelve areas, one value far off.
    rows = [
        curated_row(geographic_area=f"A{i}", dsrip_region="R", rate_percent_num=10.0 + i % 3)
        for i in range(11)
    ]
    rows.append(curated_row(geographic_area="Z", dsrip_region="R", rate_percent_num=1000.0))
    (r,) = robust.robust_region_average(frame(spark, rows)).collect()
    assert (r.input_count, r.kept_count, r.rounds) == (12, 11, 1)
    assert r.robust_value == pytest.approx(statistics.fmean(10.0 + i % 3 for i in range(11)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_year_series_pivot_matches_trend_points(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    points = jobs.trend_series(spark, table_dir).collect()
    pivot = jobs.year_series_pivot(spark, table_dir)
    series = sorted({p.series_name for p in points if p.series_name is not None})
    assert pivot.columns == ["data_year_num", *series]
    cells = {(r.data_year_num, s): r[s] for r in pivot.collect() for s in series}
    for p in points:
        if p.series_name is None:
            continue
        got = cells[(p.data_year_num, p.series_name)]
        if p.value is None:
            assert got is None
        else:
            assert got == pytest.approx(p.value, nan_ok=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_year_series_pivot_equals_direct_pivot_of_rows(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    got = jobs.year_series_pivot(spark, table_dir)
    dash = jobs.dashboard_rows(spark, table_dir)
    rows = views.dashboard_filter(dash, indicator=views.first_indicator(dash))
    series = got.columns[1:]
    want = views.year_series_pivot(rows, series)
    assert want.columns == got.columns
    got_rows = {r.data_year_num: r for r in got.collect()}
    want_rows = {r.data_year_num: r for r in want.collect()}
    assert got_rows.keys() == want_rows.keys()
    for year, w in want_rows.items():
        g = got_rows[year]
        for s in series:
            if w[s] is None:
                assert g[s] is None
            else:
                assert g[s] == pytest.approx(w[s], nan_ok=True)


def test_pivot_of_ten_thousand_series_takes_seconds(spark):
    # Made-up points: series i has the value i + 0.5 in 2020 and none in 2021.
    number = F.format_string("%05d", "id")
    of_2020 = spark.range(10_000).select(
        F.lit(2020).alias("data_year_num"), F.concat(F.lit("St. Area "), number).alias("series_name"), (F.col("id") + 0.5).alias("value")
    )
    points = of_2020.union(spark.sql("SELECT 2021, CAST(NULL AS string), 1.0D"))
    series = [f"St. Area {i:05d}" for i in range(10_000)]
    began = time.monotonic()
    rows = {r[0]: tuple(r)[1:] for r in views.pivot_points(points, series).collect()}
    assert time.monotonic() - began < 60
    assert rows == {2020: tuple(i + 0.5 for i in range(10_000)), 2021: (None,) * 10_000}
