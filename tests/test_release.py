"""Releases of the dashboard with the viewer's tables, on rows made up for the test."""

from __future__ import annotations

import pytest

from indicator_lake.plans import release
from indicator_lake.schemas import DASHBOARD_COLUMNS, DASHBOARD_SCHEMA
from indicator_lake.workspace import fresh_dir, fresh_name


def dashboard_of(spark, *values):
    """Dashboard rows (area, year, value, row type) of one indicator."""
    blank = dict.fromkeys(DASHBOARD_COLUMNS) | {"topic_area": "Health", "indicator_title": "Births", "data_year_period_type": "single_year"}
    rows = [blank | {"geographic_area": a, "data_year_num": y, "rate_percent_num": v, "geography_row_type": t} for a, y, v, t in values]
    return spark.createDataFrame([tuple(r[c] for c in DASHBOARD_COLUMNS) for r in rows], DASHBOARD_SCHEMA)


OLD = [("Ash", 2020, 1.0, "source"), ("Ash", 2020, 3.0, "source"), ("Ash", 2021, None, "source"), ("North", 2020, 2.0, "region")]


def names(spark, table):
    return {t.name for t in spark.catalog.listTables() if t.name.startswith(table)}


def test_viewer_tables_of_a_release(spark):
    table, location = fresh_name("released"), fresh_dir(spark, "release")
    counts = release.publish_release(dashboard_of(spark, *OLD), table, location).collect()
    assert {r.table_name: r.row_count for r in counts} == {
        "dashboard": 4, "trend_points": 3, "series": 2, "control_options": 5, "row_types": 2, "geographies": 2,
    }
    points = spark.table(f"{table}_trend_points").collect()
    assert {(r.series_name, r.data_year_num, r.value, r.point_rows) for r in points} == {
        ("Ash - single_year", 2020, 2.0, 2), ("Ash - single_year", 2021, None, 1), ("North - single_year", 2020, 2.0, 1),
    }
    assert {(r.geography_row_type, r.row_count) for r in spark.table(f"{table}_row_types").collect()} == {("source", 3), ("region", 1)}
    assert {(r.control, r.option, r.row_count) for r in spark.table(f"{table}_control_options").collect()} == {
        ("topic_area", "Health", 4), ("indicator_title", "Births", 4), ("geographic_area", "Ash", 3),
        ("geographic_area", "North", 1), ("data_year_period_type", "single_year", 4),
    }


def test_later_releases_replace_all_rows_and_leave_no_tables(spark):
    table, location = fresh_name("released"), fresh_dir(spark, "release")
    for rows in (OLD, OLD[:1], OLD[3:]):
        release.publish_release(dashboard_of(spark, *rows), table, location)
        assert spark.table(table).count() == len(rows)
        assert names(spark, table) == set(release.table_names(table).values())
    assert [r.geographic_area for r in spark.table(f"{table}_geographies").collect()] == ["North"]
    for name in names(spark, table):  # a catalog that forgets its tables between sessions
        spark.sql(f"DROP TABLE {name}")
    release.open_release(spark, table, location)
    assert spark.table(f"{table}_series").first().series_name == "North - single_year"


def test_a_failed_release_leaves_the_last_one(spark):
    table, location = fresh_name("released"), fresh_dir(spark, "release")
    release.publish_release(dashboard_of(spark, *OLD), table, location)
    bad = dashboard_of(spark, *OLD).selectExpr("* except (topic_area)", "raise_error('stopped') as topic_area").select(*DASHBOARD_COLUMNS)
    with pytest.raises(Exception, match="stopped"):
        release.publish_release(bad, table, location)
    assert release.current_release(spark, location).number == 1
    assert spark.table(table).count() == 4 and spark.table(f"{table}_series").count() == 2
    with pytest.raises(FileNotFoundError):
        release.open_release(spark, table, fresh_dir(spark, "release"))
