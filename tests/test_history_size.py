"""Jobs over a long history: what a scan skips and how rows are dealt out."""

from __future__ import annotations

from pyspark.sql import functions as F

from indicator_lake.operators import history
from indicator_lake.operators.curate import curate_rows, latest_extract
from indicator_lake.schemas import LOOKUP_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from indicator_lake.workspace import fresh_dir


def made_up(spark, rows: int):
    """Rows of one observation for each ten, with values that read alike or don't."""
    texts = F.array(*map(F.lit, ("0", "-0", "NaN", " NaN", "s", "1.5")))
    values = {c: F.lit("x") for c in RAW_COLUMNS} | {
        "geographic_area": F.floor(F.col("id") / 10).cast("string"),
        "rate_percent": texts[(F.col("id") % 6).cast("int")],
        "extract_year": F.when(F.col("id") % 10 < 5, "2025").otherwise("2026"),
        "extract_month": F.lit("3"),
    }
    return spark.range(rows).select(*(v.alias(c) for c, v in values.items()))


def test_scan_of_the_newest_extract_filters_by_its_folder(spark):
    path = fresh_dir(spark, "raw")
    made_up(spark, 100).write.parquet(path)
    newest = latest_extract(spark.read.parquet(path))
    assert "EqualTo(extract_year,2026)" in newest._jdf.queryExecution().toString()
    assert newest.count() == 50


def test_more_history_gives_more_parts(spark, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 20)
    assert history.by_observation(made_up(spark, 1000)).rdd.getNumPartitions() == 50


def test_revisions_count_equal_numbers_once(spark):
    found = history.value_revision_history(made_up(spark, 600)).collect()
    assert len(found) == 60
    assert {(r.first_ordinal, r.last_ordinal, r.extracts_present, r.distinct_values, r.distinct_texts) for r in found} == {(202503, 202603, 2, 3, 6)}


def test_curating_parses_each_bound_of_a_period_once(spark, capsys):
    raw = spark.createDataFrame([("Area",) * 13], RAW_SCHEMA)
    curate_rows(raw, spark.createDataFrame([("Area", "Region")], LOOKUP_SCHEMA)).explain()
    # Both bounds, a title that is a single year, and the value.
    assert capsys.readouterr().out.count("regexp_extract(") == 4
