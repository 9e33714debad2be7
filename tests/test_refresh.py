"""The refresh over registered tables: resuming a run, and the step that a failure names."""

from __future__ import annotations

from dataclasses import replace

import pytest

from indicator_lake.plans.publish import check_no_overlap
from indicator_lake.plans.publish import switch_tables, table_location
from indicator_lake.plans.refresh import (
    RefreshConfig,
    RefreshError,
    RefreshRefused,
    full_refresh,
    gated_refresh,
    logged_refresh,
    publish_curated,
    refresh_log,
)
from indicator_lake.schemas import LOOKUP_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from indicator_lake.workspace import fresh_dir, fresh_name


def config(spark, months, **changes):
    """A raw table with one made-up line in each of the given months of 2026."""
    line = dict.fromkeys(RAW_COLUMNS) | {"geographic_area": "Ash", "indicator_title": "Births", "rate_percent": "1.5"}
    line |= {"data_year_title": "2024"} | changes
    rows = [line | {"extract_year": "2026", "extract_month": m, "version": "raw"} for m in months]
    raw, lookup = fresh_name("raw"), fresh_name("lookup")
    folders = ["extract_year", "extract_month", "version"]
    spark.createDataFrame([tuple(r[c] for c in RAW_SCHEMA.fieldNames()) for r in rows], RAW_SCHEMA).write.partitionBy(
        *folders
    ).option("path", fresh_dir(spark, "raw")).saveAsTable(raw)
    spark.createDataFrame([("Ash", "North")], LOOKUP_SCHEMA).write.option("path", fresh_dir(spark, "lookup")).saveAsTable(lookup)
    return RefreshConfig(
        raw, lookup, fresh_name("curated"), fresh_dir(spark, "curated"), fresh_name("dashboard"), fresh_dir(spark, "dashboard")
    )


def published_month(spark, cfg):
    return {r.extract_month for r in spark.table(cfg.dashboard_table).select("extract_month").collect()}


def test_resume_takes_only_what_its_own_run_published(spark):
    first = replace(config(spark, ["01"]), run_id="january")
    full_refresh(spark, first)
    newer = replace(first, raw_table=config(spark, ["01", "02"]).raw_table, run_id="february")
    full_refresh(spark, newer, resume=True)  # this run has published nothing yet
    assert published_month(spark, newer) == {"02"}

    march = replace(newer, raw_table=config(spark, ["03"]).raw_table, run_id="march")
    publish_curated(spark, march)
    lost = replace(march, raw_table="no_such_table")  # a resumed run does not read the raw table again
    full_refresh(spark, lost, resume=True)
    assert published_month(spark, march) == {"03"}


def test_failure_names_its_step_and_stops_the_run(spark):
    cfg = replace(config(spark, ["01"]), lookup_table="no_such_table")
    with pytest.raises(RefreshError) as failure:
        full_refresh(spark, cfg)
    assert failure.value.step == "plan curated table"
    assert not spark.catalog.tableExists(cfg.dashboard_table)


@pytest.mark.parametrize("location", ["/data/raw", "/data/raw/out", "/data", "file:///data/raw/"])
def test_output_may_not_overlap_an_input(location):
    with pytest.raises(ValueError):
        check_no_overlap(location, ["/data/raw"])
    check_no_overlap("/data/rawer", ["/data/raw"])


def gate(spark, cfg, table, **options):
    return gated_refresh(spark, cfg, table, fresh_dir(spark, "report"), **options)


def test_a_failed_blocking_check_leaves_both_tables(spark):
    good = config(spark, ["01"])
    full_refresh(spark, good)
    before = [table_location(spark, t) for t in (good.curated_table, good.dashboard_table)]
    bad = replace(good, raw_table=config(spark, ["01", "02"], rate_percent="<5", geographic_area="Elm").raw_table)
    report = fresh_name("report")
    with pytest.raises(RefreshRefused) as refusal:
        gate(spark, bad, report)
    assert refusal.value.failed == {"unmapped_area": 1, "unparsed_value": 1}
    assert [table_location(spark, t) for t in (good.curated_table, good.dashboard_table)] == before
    found = {r.check_name: (r.offending, r.passed, r.blocking) for r in spark.table(report).collect()}
    assert found == {
        "unmapped_area": (1, False, True), "null_area": (0, True, True), "bad_period": (0, True, True),
        "unparsed_value": (1, False, True), "duplicate_lookup_key": (0, True, True), "split_extract": (0, True, True),
    }
    rows = {r.table_name: r.row_count for r in gate(spark, bad, report, blocking=("null_area",)).collect()}
    assert rows == {"curated": 1, "dashboard": 3} and published_month(spark, bad) == {"02"}
    assert {r.check_name for r in spark.table(report).where("blocking").collect()} == {"null_area"}
    with pytest.raises(ValueError, match="unknown checks"):
        gate(spark, bad, report, blocking=("spelling",))


def test_a_dashboard_that_cannot_be_staged_leaves_both_tables(spark, monkeypatch):
    cfg = config(spark, ["01"])
    gate(spark, cfg, fresh_name("report"))
    newer = replace(cfg, raw_table=config(spark, ["02"]).raw_table)

    def broken(curated, labels):
        return curated.selectExpr("raise_error('stopped') as x")

    monkeypatch.setattr("indicator_lake.plans.refresh.dashboard", broken)
    with pytest.raises(RefreshError, match="stopped"):
        gate(spark, newer, fresh_name("report"))
    assert published_month(spark, cfg) == {"01"}
    assert spark.table(cfg.curated_table).first().extract_month == "01"


def test_tables_switch_together_or_not_at_all(spark):
    folders = [fresh_dir(spark, "switch") for _ in range(2)]
    for n, folder in enumerate(folders):
        spark.range(n + 1).write.parquet(folder)
    one, new = fresh_name("one"), fresh_name("new")
    switch_tables(spark, {one: folders[0]})
    with pytest.raises(Exception):
        switch_tables(spark, {one: folders[1], new: folders[1], "no_such_database.t": folders[1]})
    assert spark.table(one).count() == 1 and not spark.catalog.tableExists(new)


def test_log_keeps_failed_runs(spark):
    cfg, log = config(spark, ["01"]), fresh_dir(spark, "log")
    assert refresh_log(spark, log).count() == 0
    assert {r.table_name: r.row_count for r in logged_refresh(spark, cfg, log).collect()} == {"curated": 1, "dashboard": 3}
    with pytest.raises(RefreshError):
        logged_refresh(spark, replace(cfg, lookup_table="no_such_table"), log)
    logged_refresh(spark, cfg, log)
    rows = refresh_log(spark, log).orderBy("run_no", "started_at").collect()
    assert [(r.run_no, r.step, r.outcome, r.rows_written) for r in rows if r.run_no != 2] == [
        (n, *row) for n in (1, 3) for row in (("register", "succeeded", 0), ("curate", "succeeded", 1), ("dashboard", "succeeded", 3))
    ]
    failed = {r.step: r for r in rows if r.run_no == 2}
    assert {s: r.outcome for s, r in failed.items()} == {"register": "succeeded", "curate": "failed", "dashboard": "skipped"}
    assert "no_such_table" in failed["curate"].message and failed["dashboard"].started_at is None
