"""Averages, trimming, revisions and late files on rows whose results are worked out by hand."""

from __future__ import annotations

import os
import time

import pytest

from indicator_lake.config import KEYS
from indicator_lake.operators import analytics, history, robust, rollups
from indicator_lake.schemas import RAW_COLUMNS

SCHEMA = ", ".join(f"{k} string" for k in KEYS) + ", geographic_area string, dsrip_region string, rate_percent_num double"


def curated(spark, rows):
    """Curated rows of one indicator: (area, region, value)."""
    return spark.createDataFrame([(*("k",) * len(KEYS), *r) for r in rows], SCHEMA)


def test_region_and_comparison_means(spark):
    rows = [
        ("Ash", "North", 10.0),
        ("Birch", "North", 20.0),
        ("Cedar", "North", None),
        ("Dogwood", "South", 40.0),
        ("Elm", "New York City", 900.0),
        ("New York State", "New York State", 500.0),
        ("Fir", None, 700.0),
    ]
    means = rollups.region_means(curated(spark, rows))
    assert {r.dsrip_region: r.rate_percent_num for r in means.collect()} == {"North": 15.0, "South": 40.0, "New York City": 900.0}
    assert [r.rate_percent_num for r in rollups.comparison_means(means).collect()] == [27.5]


@pytest.mark.parametrize(
    "values,kept,mean",
    [
        ([12.3] * 10, 10, 12.3),
        ([12.3] * 12, 12, 12.3),
        ([1.0] * 9 + [100.0], 10, 10.9),
        ([1.0] * 11 + [100.0], 11, 1.0),
    ],
)
def test_robust_average_drops_only_far_values(spark, values, kept, mean):
    rows = [(f"Area {i}", "North", v) for i, v in enumerate(values)]
    (row,) = robust.robust_region_average(curated(spark, rows)).collect()
    assert (row.kept_count, row.robust_value) == (kept, pytest.approx(mean, abs=1e-12))
    if len(set(values)) == 1:
        assert row.robust_value == mean


def test_repeated_equal_values_are_no_revision(spark):
    def delivered(month, value):
        known = {"indicator_title": "i", "geographic_area": "Ash", "data_year_title": "2021", "rate_percent": value}
        return {c: None for c in RAW_COLUMNS} | known | {"extract_year": "2024", "extract_month": month, "version": "raw"}

    rows = [delivered("03", "6.4"), *[delivered("06", "6.4")] * 3]
    raw = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert [r.change_kind for r in history.extract_revision_diff(raw).collect()] == ["same"]


def test_area_ranks_share_ties_and_skip_missing_values(spark):
    def line(month, area, value):
        values = {"indicator_title": "Births", "data_year_title": "2020", "geographic_area": area,
                  "rate_percent": value, "extract_year": "2026", "extract_month": month}
        return tuple(values.get(c) for c in RAW_COLUMNS)

    rows = [line("01", a, v) for a, v in [("Ash", "1"), ("Birch", "2"), ("Gone", "9"), ("Elm", "s")]]
    rows += [line("02", a, v) for a, v in [("Ash", "5"), ("Birch", "5"), ("Elm", "3"), ("New", "NaN"),
                                           ("New York State", "99"), (None, "98")]]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = {r.geographic_area: (r.area_rank, r.previous_rank, r.rank_change) for r in history.area_rank_change(raw).collect()}
    assert got == {"Ash": (1, 3, 2), "Birch": (1, 2, 1), "Elm": (3, None, None), "New": (None, None, None)}


def test_gap_trend_averages_periods_of_one_year(spark):
    schema = ("indicator_title string, measurement string, data_year_period_type string, dsrip_region string, "
              "data_year_num int, region_value double, comparison_value double, gap double")
    key = ("Births", "Percent", "multi_year", "North")
    rows = [(*key, 2020, 4.0, 1.0, 3.0), (*key, 2020, 6.0, 2.0, 4.0), (*key, 2021, 1.0, 1.0 + 1e-9, -1e-9),
            (*key, None, 1.0, 2.0, -1.0), (*key, 2022, None, 2.0, None)]
    got = trend_by_year(spark.createDataFrame(rows, schema))
    assert got == {2020: (5.0, 1.5, 3.5), 2021: (1.0, pytest.approx(1.0), 0.0)}


def trend_by_year(gaps):
    return {r.data_year_num: (r.region_value, r.comparison_value, r.gap) for r in analytics.region_gap_trend(gaps).collect()}
