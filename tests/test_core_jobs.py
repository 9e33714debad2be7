"""The curate step against its reference SQL, on two table folders, and the published dashboard."""

from __future__ import annotations

import pytest

from indicator_lake import jobs
from indicator_lake.operators import curate_sql
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("curated_rows", curate_sql.CURATED_METRICS_SQL),
    ("latest_extract_rows", curate_sql.LATEST_EXTRACT_ROWS_SQL),
    ("period_fields", curate_sql.PERIOD_FIELDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    table_dir = request.getfixturevalue(folder)
    n = assert_same_rows(getattr(jobs, job)(spark, table_dir), duck_for(table_dir), sql)
    assert n > 0


def test_published_dashboard_equals_lazy_plan(spark, small_dir):
    published = jobs.dashboard_metrics(spark, small_dir)
    lazy = jobs.dashboard_rows(spark, small_dir)
    # Parquet reads every column back as nullable, so compare names and types only.
    assert [(f.name, f.dataType) for f in published.schema] == [
        (f.name, f.dataType) for f in lazy.schema
    ]
    assert published.exceptAll(lazy).count() == 0
    assert lazy.exceptAll(published).count() == 0
