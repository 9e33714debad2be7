"""Operators: DataFrame-to-DataFrame steps of the curate, rollup, quality and history jobs."""

from indicator_lake.operators.curate import (
    attach_region,
    curate,
    curate_rows,
    latest_extract,
    max_extract,
)
from indicator_lake.operators.rollups import (
    comparison_means,
    dashboard,
    region_average,
    region_means,
    rollup_eligible,
    source_rows,
    state_comparison_average,
)

__all__ = [
    "attach_region",
    "curate",
    "curate_rows",
    "latest_extract",
    "max_extract",
    "comparison_means",
    "dashboard",
    "region_average",
    "region_means",
    "rollup_eligible",
    "source_rows",
    "state_comparison_average",
]
