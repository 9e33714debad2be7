"""Jobs over one small table folder, against rows worked out by hand.

Areas, regions and values are made up for the test; only the labels are those of the dashboard.
"""

from __future__ import annotations

import pytest

from indicator_lake import jobs
from indicator_lake.schemas import RAW_COLUMNS
from indicator_lake.workspace import fresh_dir

STATE, CITY, REST = "New York State", "New York City", "New York State (excluding NYC)"
REGIONS = {"Ash": "North", "Birch": "North", "Cedar": "North", "Dogwood": "South", "Elm": "South", "Fir": "West", "Kestrel": CITY, "Lark": CITY}
NEWEST = [
    ("Ash", "2021", "10"),
    ("Birch", "2021", "20"),
    ("Cedar", "2021", "30"),
    ("Dogwood", "2021", "50"),
    ("Elm", "2021", "s"),
    ("Fir", "2021", "1,234.5"),
    ("Kestrel", "2021", "80"),
    ("Lark", "2021", "100"),
    ("Ash", "2019-2021", "12"),
    ("Dogwood", "2019-2021", "18"),
    ("Hazel", "2019-2021", "60"),
    (STATE, "2021", "45"),
    (CITY, "2021", "120"),
    ("Ash", "2020", "8"),
]
# Month 9 would be the newest as text, December on the month alone.
OLDER = [("Ash", "2021", "999", "2026", "9"), ("Ash", "2021", "888", "2025", "12")]


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_dir(spark, "tables")
    line = dict.fromkeys(RAW_COLUMNS) | {"topic_area": "Health", "indicator_title": "Births", "measurement": "Rate", "version": "raw", "data_source": "Registry"}
    names = ("geographic_area", "data_year_title", "rate_percent", "extract_year", "extract_month")
    rows = [line | dict(zip(names, r)) for r in [*(r + ("2026", "10") for r in NEWEST), *OLDER]]
    rows = [(*(r[c] for c in RAW_COLUMNS), "file.csv", n) for n, r in enumerate(rows, 2)]
    text = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    spark.createDataFrame(rows, f"{text}, source_file string, line_no long").write.parquet(f"{path}/indicator_observations.parquet")
    spark.createDataFrame(list(REGIONS.items()), "geographic_area string, dsrip_region string").write.parquet(f"{path}/area_region_map.parquet")
    people = [(a, 2021, n, 2022, "estimate") for a, n in (("Ash", 100), ("Birch", 300), ("Cedar", 0), ("Dogwood", 50), ("Kestrel", 10))]
    spark.createDataFrame(people, "geographic_area string, data_year int, population long, vintage int, estimate_type string").write.parquet(f"{path}/area_population.parquet")
    return path


SINGLE, THREE = "single_year", "three_year_average"
# The dashboard's figures: (row type, area, region, period, delivered text, value)
SOURCE = [
    ("source_geography", a, {CITY: CITY, STATE: STATE, "Hazel": "Hazel"}.get(a) or REGIONS[a], p, v, None if a in ("Elm", "Fir") else float(v))
    for a, p, v in NEWEST
]
REGION = [
    ("dsrip_region_average", r, r, p, None, v)
    for r, p, v in [
        ("North", "2021", 20.0), ("South", "2021", 50.0), ("West", "2021", None), (CITY, "2021", 100.0),
        ("North", "2019-2021", 12.0), ("South", "2019-2021", 18.0), ("Hazel", "2019-2021", 60.0), ("North", "2020", 8.0),
    ]
]
COMPARISON = [("state_excluding_nyc_average", REST, REST, p, None, v) for p, v in (("2021", 35.0), ("2019-2021", 30.0), ("2020", 8.0))]
# The line chart's points: series, year, value
POINTS = [
    (f"Ash - {SINGLE}", 2020, 8.0), (f"Ash - {SINGLE}", 2021, 10.0), (f"Ash - {THREE}", 2020, 12.0),
    (f"Birch - {SINGLE}", 2021, 20.0), (f"Cedar - {SINGLE}", 2021, 30.0), (f"Dogwood - {SINGLE}", 2021, 50.0),
    (f"Dogwood - {THREE}", 2020, 18.0), (f"Elm - {SINGLE}", 2021, None), (f"Fir - {SINGLE}", 2021, None),
    (f"Hazel - {THREE}", 2020, 60.0), (f"Kestrel - {SINGLE}", 2021, 80.0), (f"Lark - {SINGLE}", 2021, 100.0),
    (f"{CITY} - {SINGLE}", 2021, 110.0), (f"{STATE} - {SINGLE}", 2021, 45.0), (f"{REST} - {SINGLE}", 2020, 8.0),
    (f"{REST} - {SINGLE}", 2021, 35.0), (f"{REST} - {THREE}", 2020, 30.0), (f"North - {SINGLE}", 2020, 8.0),
    (f"North - {SINGLE}", 2021, 20.0), (f"North - {THREE}", 2020, 12.0), (f"South - {SINGLE}", 2021, 50.0),
    (f"South - {THREE}", 2020, 18.0), (f"West - {SINGLE}", 2021, None),
]


def rows(df, *columns):
    """The rows as tuples, in a fixed order whatever Spark's was."""
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def same(df, columns, expected):
    assert rows(df, *columns.split()) == sorted(expected, key=str)


def test_dashboard(spark, folder):
    columns = "geography_row_type geographic_area dsrip_region data_year_title rate_percent rate_percent_num"
    dash = jobs.dashboard_metrics(spark, folder)
    same(dash, columns, SOURCE + REGION + COMPARISON)
    same(
        dash.distinct().groupBy("geography_row_type", "data_source", "data_notes", "topic_area", "measurement", "extract_year", "extract_month").count(),
        "geography_row_type data_source data_notes topic_area measurement extract_year extract_month",
        [
            ("source_geography", "Registry", None, "Health", "Rate", "2026", "10"),
            ("dsrip_region_average", "Calculated from county values", "Simple average of county rates/percentages within DSRIP region", "Health", "Rate", "2026", "10"),
            ("state_excluding_nyc_average", "Calculated from DSRIP region averages excluding New York City", "Simple average of DSRIP region averages, excluding New York City", "Health", "Rate", "2026", "10"),
        ],
    )
    assert dash.columns == (
        "topic_area indicator_title geographic_area dsrip_region year_type data_year_title measurement rate_percent rate_percent_num "
        "data_year_num data_year_span data_year_period_type data_source data_notes extract_year extract_month geography_row_type"
    ).split()


def test_checks_come_in_order(spark, folder):
    assert [tuple(r) for r in jobs.check_row_types(spark, folder).collect()] == [
        ("dsrip_region_average", 8), ("source_geography", 14), ("state_excluding_nyc_average", 3),
    ]
    assert [tuple(r) for r in jobs.check_latest_extract(spark, folder).collect()] == [("2026", "10", 14)]
    areas = ["Ash", "Birch", "Cedar", "Dogwood", "Elm", "Fir", "Hazel", "Kestrel", "Lark", CITY, STATE]
    assert [tuple(r) for r in jobs.check_geographies(spark, folder).collect()] == [
        *((r, "dsrip_region_average") for r in ("Hazel", CITY, "North", "South", "West")),
        *((a, "source_geography") for a in areas),
        (REST, "state_excluding_nyc_average"),
    ]
    assert [tuple(r) for r in jobs.check_comparison_row(spark, folder).collect()] == [(REST, "state_excluding_nyc_average")]


def test_filter_and_detail(spark, folder):
    columns = "geography_row_type geographic_area dsrip_region data_year_title rate_percent rate_percent_num"
    chosen = [r for r in SOURCE + REGION + COMPARISON if r[1] in (CITY, "Ash")]
    same(jobs.dashboard_filter(spark, folder, (CITY, "Ash")), columns, chosen)
    shown = [r for r in SOURCE + REGION + COMPARISON if r[1] in (STATE, CITY, REST)]
    detail = jobs.detail_rows(spark, folder)
    same(detail, "geography_row_type geographic_area data_year_title rate_percent rate_percent_num", [(*r[:2], *r[3:]) for r in shown])
    assert detail.columns == "indicator_title geographic_area data_year_title measurement rate_percent rate_percent_num data_source data_notes geography_row_type".split()


def test_series(spark, folder):
    same(jobs.trend_series(spark, folder), "series_name data_year_num value", POINTS)
    twice = (f"{CITY} - {SINGLE}", f"Hazel - {THREE}")  # a source row and a region row of one name
    same(jobs.trend_all_indicators(spark, folder), "series_name data_year_num value point_rows", [(*p, 1 + (p[0] in twice)) for p in POINTS])
    valued = [p for p in POINTS if p[2] is not None]
    names = {p[0] for p in POINTS}
    same(
        jobs.series_catalog(spark, folder),
        "indicator_title series_name year_count value_count row_count",
        [
            ("Births", s, sum(p[0] == s for p in POINTS), sum(p[0] == s for p in valued) + (s in twice), sum(p[0] == s for p in POINTS) + (s in twice))
            for s in names
        ],
    )
    same(jobs.series_latest_value(spark, folder), "series_name latest_year value", {p[0]: p for p in valued}.values())
    changes = {(f"Ash - {SINGLE}", 2021): (2020, 8.0, 2.0), (f"North - {SINGLE}", 2021): (2020, 8.0, 12.0), (f"{REST} - {SINGLE}", 2021): (2020, 8.0, 27.0)}
    same(
        jobs.year_over_year_change(spark, folder),
        "series_name data_year_num value previous_year previous_value change",
        [(*p, *changes.get(p[:2], (None, None, None))) for p in valued],
    )
    same(
        jobs.trend_slope(spark, folder),
        "series_name point_count first_year last_year slope",
        [(s, 2, 2020, 2021, v[2]) for (s, _), v in changes.items()],
    )


def test_control_options(spark, folder):
    areas = {"Ash": 3, "Dogwood": 2, "Hazel": 2, CITY: 2, REST: 3, "North": 3, "South": 2}
    areas |= dict.fromkeys(("Birch", "Cedar", "Elm", "Fir", "Kestrel", "Lark", STATE, "West"), 1)
    same(
        jobs.control_options(spark, folder),
        "control option row_count",
        [("topic_area", "Health", 25), ("indicator_title", "Births", 25), ("data_year_period_type", SINGLE, 18), ("data_year_period_type", THREE, 7)]
        + [("geographic_area", a, n) for a, n in areas.items()],
    )


def test_report_card(spark, folder):
    same(
        jobs.geography_report_card(spark, folder, "Ash"),
        "data_year_title area_value region_value comparison_value state_value",
        [("2021", 10.0, 20.0, 35.0, 45.0), ("2019-2021", 12.0, 12.0, 30.0, None), ("2020", 8.0, 8.0, 8.0, None)],
    )


def test_comparisons(spark, folder):
    rest = {"2021": 35.0, "2019-2021": 30.0, "2020": 8.0}
    region = {(r[1], r[3]): r[5] for r in REGION}
    same(
        jobs.region_vs_comparison_gap(spark, folder),
        "dsrip_region data_year_title region_value comparison_value gap",
        [(r, p, v, rest[p], None if v is None else v - rest[p]) for (r, p), v in region.items()],
    )
    areas = [(a, r, p, v, region[r, p]) for _, a, r, p, _, v in SOURCE if a != STATE]
    same(
        jobs.county_vs_region_gap(spark, folder),
        "geographic_area dsrip_region data_year_title area_value region_value gap",
        [(*a, None if a[3] is None else a[3] - a[4]) for a in areas],
    )
    spread = {("North", "2021"): (3, 3, 10.0, 30.0), ("South", "2021"): (2, 1, 50.0, 50.0), ("West", "2021"): (1, 0, None, None), (CITY, "2021"): (3, 3, 80.0, 120.0)}
    same(
        jobs.region_county_spread(spark, folder),
        "dsrip_region data_year_title row_count value_count min_value max_value mean_value",
        [(*k, *spread.get(k, (1, 1, v, v)), v) for k, v in region.items()],
    )
    same(
        jobs.top_counties_by_value(spark, folder),
        "data_year_title rank geographic_area area_value",
        [
            ("2021", 1, CITY, 120.0), ("2021", 2, "Lark", 100.0), ("2021", 3, "Kestrel", 80.0), ("2020", 1, "Ash", 8.0),
            ("2019-2021", 1, "Hazel", 60.0), ("2019-2021", 2, "Dogwood", 18.0), ("2019-2021", 3, "Ash", 12.0),
        ],
    )
    same(
        jobs.state_vs_county_mean(spark, folder),
        "data_year_title state_value area_mean comparison_value",
        [("2021", 45.0, 27.5, 35.0), ("2019-2021", None, 30.0, 30.0), ("2020", None, 8.0, 8.0)],
    )


def test_weighted_rates(spark, folder):
    weighted = {("North", "2021"): (17.5, 3, 400.0), ("South", "2021"): (50.0, 1, 50.0), (CITY, "2021"): (80.0, 1, 10.0)}
    same(
        jobs.weighted_region_rate(spark, folder),
        "dsrip_region data_year_title weighted_value weighted_rows population",
        [(r[1], r[3], *weighted.get((r[1], r[3]), (None, 0, None))) for r in REGION],
    )
    got = {r.data_year_title: (r.weighted_value, r.weighted_rows, r.population) for r in jobs.weighted_state_comparison(spark, folder).collect()}
    assert got == {"2021": (pytest.approx(9500 / 450), 4, 450.0), "2019-2021": (None, 0, None), "2020": (None, 0, None)}
