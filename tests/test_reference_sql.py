"""Every job with an exact result against its reference SQL, on the small and the odd folder."""

from __future__ import annotations

import pytest

from indicator_lake import jobs
from indicator_lake.operators import curate_sql, history_sql, landing_sql, quality_sql
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("all_extracts_curated", curate_sql.ALL_EXTRACTS_CURATED_SQL),
    ("malformed_period_titles", quality_sql.MALFORMED_PERIOD_TITLES_SQL),
    ("unparseable_values", quality_sql.UNPARSEABLE_VALUES_SQL),
    ("prepublish_quality_report", quality_sql.PREPUBLISH_QUALITY_REPORT_SQL),
    ("quarantine_invalid_rows", quality_sql.QUARANTINE_INVALID_ROWS_SQL),
    ("suppression_rate", quality_sql.SUPPRESSION_RATE_SQL),
    ("indicator_coverage", quality_sql.INDICATOR_COVERAGE_SQL),
    ("curated_row_reconcile", quality_sql.CURATED_ROW_RECONCILE_SQL),
    ("extract_row_counts", quality_sql.EXTRACT_ROW_COUNTS_SQL),
    ("extract_version_conflicts", quality_sql.EXTRACT_VERSION_CONFLICTS_SQL),
    ("duplicate_mapping_keys", quality_sql.DUPLICATE_MAPPING_KEYS_SQL),
    ("unmapped_geographies", quality_sql.UNMAPPED_GEOGRAPHIES_SQL),
    ("region_membership_summary", quality_sql.REGION_MEMBERSHIP_SUMMARY_SQL),
    ("late_file_report", landing_sql.LATE_FILE_REPORT_SQL),
    ("extract_file_completeness", landing_sql.EXTRACT_FILE_COMPLETENESS_SQL),
    ("latest_ready_extract_curate", landing_sql.LATEST_READY_EXTRACT_CURATE_SQL),
    ("extract_revision_diff", history_sql.EXTRACT_REVISION_DIFF_SQL),
    ("value_revision_history", history_sql.VALUE_REVISION_HISTORY_SQL),
    ("observation_upsert", history_sql.OBSERVATION_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    table_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, job)(spark, table_dir), duck_for(table_dir), sql)
