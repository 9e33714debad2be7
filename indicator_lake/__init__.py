"""Refresh and analysis jobs for health indicators published periodically by geography.

Raw CSV extracts land by extract folder; the newest extract is curated (region lookup, numeric
values, typed reporting periods), region averages and a statewide comparison are added, and the
result is published as Parquet for a dashboard, with trend, pivot, detail, quality and history
queries on top. Everything is a Spark DataFrame plan; see ``jobs`` for ready-to-run entry points.
"""

__version__ = "0.1.0"
