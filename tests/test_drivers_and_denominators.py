"""Causes of changed averages, denominators and the data dictionary, on rows made up for the test."""

from __future__ import annotations

import pytest

from indicator_lake.operators.denominators import indicator_denominators, rate_unit
from indicator_lake.operators.dictionary import data_dictionary
from indicator_lake.operators.history import region_average_drivers
from indicator_lake.schemas import LOOKUP_SCHEMA, RAW_COLUMNS, RAW_SCHEMA


def raw(spark, rows):
    """Raw rows from dictionaries with some of the columns."""
    line = dict.fromkeys(RAW_COLUMNS) | {"indicator_title": "Births", "data_year_title": "2021", "extract_year": "2026", "extract_month": "03", "version": "raw"}
    return spark.createDataFrame([tuple((line | r)[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def test_drivers_of_region_averages(spark):
    old = {"North": [("Ash", "10"), ("Birch", "20"), ("Cedar", "60")], "South": [("Elm", "5")], "West": [("Fir", "1")], "East": [("Oak", "7"), ("Oak", "9")]}
    new = {"North": [("Ash", "14"), ("Birch", "20"), ("Dogwood", "2")], "South": [("Elm", "s")], "West": [("Fir", "1")], "East": [("Yew", "NaN"), ("Yew", "4")]}
    rows = [{"geographic_area": a, "rate_percent": v, "extract_month": m} for m, side in (("12", old), ("3", new)) for some in side.values() for a, v in some]
    for row in rows:
        row["extract_year"] = "2025" if row["extract_month"] == "12" else "2026"
    rows += [{"geographic_area": "Ash", "rate_percent": "999", "extract_year": "2025", "extract_month": "9"}]
    rows += [{"geographic_area": "New York State", "rate_percent": "50"}]
    lookup = spark.createDataFrame(list({(a, r) for side in (old, new) for r, some in side.items() for a, _ in some}), "a string, b string").toDF(*LOOKUP_SCHEMA.fieldNames())
    got = {r.dsrip_region: tuple(r)[3:] for r in region_average_drivers(raw(spark, rows), lookup).collect()}
    assert got == {
        # Ash is revised by 4, Birch by 0; Cedar is lost and Dogwood gained.
        "North": (30.0, 12.0, -18.0, 2.0, -20.0, 1, 1, 1),
        "West": (1.0, 1.0, 0.0, 0.0, 0.0, 0, 0, 0),
        "East": (8.0, 4.0, -4.0, 0.0, -4.0, 0, 1, 1),
    }


@pytest.mark.parametrize(
    "text,unit",
    [
        ("Percent", 100), (" percent ", 100), ("Rate per 1,000", 1000), ("RATE PER 100,000", 100000), ("Rate per 10000", 10000),
        ("Rate per 1,00", None), ("Rate per 1.5", None), ("Rate per", None), ("Count", None), ("", None), (None, None),
    ],
)
def test_units(spark, text, unit):
    assert spark.createDataFrame([(text,)], "measurement string").select(rate_unit()).first()[0] == unit


def test_denominators(spark):
    rows = [
        ("Ash", "Percent", "5", "10"), ("Ash", "Percent", "5", "10"), ("Ash", "Percent", "3", "2"),
        ("Birch", "Rate per 1,000", "2", "4"), ("Cedar", "Percent", "0", "1"), ("Dogwood", "Percent", "1", "s"),
        ("Elm", "Percent", "NaN", "1"), ("Fir", "Count", "1", "1"), (None, "Percent", "1", "Infinity"), (None, "Percent", "1", "100"),
    ]
    rows = [dict(zip(("geographic_area", "measurement", "numerator", "rate_percent"), r)) for r in rows]
    rows += [{"geographic_area": "Oak", "measurement": "Percent", "numerator": "1", "rate_percent": "1", "extract_year": "2025"}]
    got = {r.geographic_area: (r.denominator, r.usable_rows) for r in indicator_denominators(raw(spark, rows)).collect()}
    assert got == {"Ash": (pytest.approx(250 / 3), 3), "Birch": (500.0, 1), None: (1.0, 1)}


def test_dictionary(spark):
    table = spark.createDataFrame([("a", 3, 1.5), ("", 3, float("nan")), (None, None, -2.0), ("a", 7, None)], "name string, year int, value double")
    meanings = {"name": "A name", "year": "A year", "value": "A value"}
    assert [tuple(r) for r in data_dictionary(table, "t", meanings).orderBy("position").collect()] == [
        ("t", 1, "name", "string", 1, 2, None, None, "A name"),
        ("t", 2, "year", "int", 1, 2, 3.0, 7.0, "A year"),
        ("t", 3, "value", "double", 1, None, -2.0, 1.5, "A value"),
    ]
    assert [r.null_rows for r in data_dictionary(table.limit(0), "t", meanings).collect()] == [0, 0, 0]
    with pytest.raises(ValueError, match="value"):
        data_dictionary(table, "t", {"name": "A name", "year": "A year"})
