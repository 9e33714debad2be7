"""Labels, grouping keys and knobs shared by every job.

The label strings end up in published rows, so dashboards and saved filters depend on them.
They are collected in one frozen object so that a deployment for another state or hierarchy
can change them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# The ten columns that identify one published figure apart from its geography. Both
# averaging levels group by them (the region level adds the region itself).
KEYS: tuple[str, ...] = (
    "topic_area",
    "indicator_title",
    "year_type",
    "data_year_title",
    "measurement",
    "data_year_num",
    "data_year_span",
    "data_year_period_type",
    "extract_year",
    "extract_month",
)

# Identity of one observation across extracts: which indicator, where, for which period.
OBSERVATION_KEY: tuple[str, ...] = ("indicator_title", "geographic_area", "data_year_title")

# Folder values that name one landed extract folder.
FOLDER_COLUMNS: tuple[str, ...] = ("extract_year", "extract_month", "version")

# File name of the marker that says a folder is complete.
READY_MARKER = "_READY"


@dataclass(frozen=True)
class Labels:
    """Geography names and provenance texts written into derived rows.

    Defaults are the values the published dashboard has always used.
    """

    # The state-wide total arrives as a source row with this geography; it joins no average.
    state_total: str = "New York State"
    # The region left out of the statewide comparison (the largest city's region).
    excluded_region: str = "New York City"
    # Geography and region names of the comparison rows.
    comparison_geography: str = "New York State (excluding NYC)"
    # geography_row_type values of the three kinds of dashboard rows.
    source_row_type: str = "source_geography"
    region_row_type: str = "dsrip_region_average"
    comparison_row_type: str = "state_excluding_nyc_average"
    # data_source and data_notes of region rows.
    region_source: str = "Calculated from county values"
    region_notes: str = "Simple average of county rates/percentages within DSRIP region"
    # data_source and data_notes of comparison rows.
    comparison_source: str = "Calculated from DSRIP region averages excluding New York City"
    comparison_notes: str = "Simple average of DSRIP region averages, excluding New York City"


DEFAULT_LABELS = Labels()

# Upper bound on rows of a dimension (lookup, population) that may be broadcast to every task.
# Larger inputs fall back to a shuffled join; see sources.dimensions.bounded_broadcast.
MAX_BROADCAST_ROWS = 200_000
