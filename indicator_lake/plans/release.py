"""Releases: the dashboard table and the viewer's tables, replaced together under lasting names.

The viewer's tables are built from the dashboard table as written, never from raw rows, so they
always agree with it and a viewer's query scans a small table.

A release location has two slots. Each release is written to the slot that isn't in use, and the
tables are switched to it once all of them are complete, so a failed release leaves the one before
as it was, and no more than two copies are ever stored. The last thing written to a slot is its
summary with the number of the release. The slot with the greatest number holds the current
release, which is how a later session finds it even if its catalog has forgotten the tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_lake.plans import checks, views
from indicator_lake.plans.publish import check_no_overlap, switch_tables

SLOTS = ("slot_a", "slot_b")
SUMMARY = "summary"
SUMMARY_COLUMNS = "table_name string, row_count long, release_no long, inputs string"

VIEWER_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "trend_points": views.trend_all_indicators,
    "series": views.series_catalog,
    "control_options": views.control_options,
    "row_types": checks.check_row_types,
    "geographies": checks.check_geographies,
}


@dataclass(frozen=True)
class Release:
    """A complete release: its number, its slot's folder, and what the caller said it was built from."""

    number: int
    folder: str
    inputs: str | None

    def table(self, spark: SparkSession, name: str = "dashboard") -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}")


def table_names(dashboard_table: str) -> dict[str, str]:
    """The lasting name of each table of a release: the dashboard's own, and others that start with it."""
    return {"dashboard": dashboard_table} | {v: f"{dashboard_table}_{v}" for v in VIEWER_TABLES}


def current_release(spark: SparkSession, location: str) -> Release | None:
    """The newest complete release at ``location``, or None."""
    found = []
    for slot in SLOTS:
        folder = f"{location.rstrip('/')}/{slot}"
        try:
            row = spark.read.schema(SUMMARY_COLUMNS).parquet(f"{folder}/{SUMMARY}").first()
        except AnalysisException:  # nothing was ever released to this slot
            continue
        if row is not None:
            found.append(Release(row.release_no, folder, row.inputs))
    return max(found, key=lambda r: r.number, default=None)


def publish_release(
    dash: DataFrame,
    dashboard_table: str,
    location: str,
    inputs: list[str] | tuple[str, ...] = (),
    built_from: str | None = None,
) -> DataFrame:
    """Release ``dash`` and the viewer's tables; returns table_name and row_count of all six.

    ``dashboard_table`` and ``location`` stay the same from release to release. ``inputs`` are
    the paths that ``dash`` is read from, which the location may not overlap. ``built_from`` is
    kept with the release, for callers that want to know whether it is still up to date.
    """
    check_no_overlap(location, inputs)
    spark = dash.sparkSession
    last = current_release(spark, location)
    slot = next(s for s in SLOTS if last is None or not last.folder.endswith(s))
    new = Release(last.number + 1 if last else 1, f"{location.rstrip('/')}/{slot}", built_from)

    def write(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{new.folder}/{name}", compression="snappy")

    write(dash, "dashboard")
    published = new.table(spark)
    for name, build in VIEWER_TABLES.items():
        write(build(published), name)
    rows = [(name, new.table(spark, name).count(), new.number, built_from) for name in table_names("")]
    write(spark.createDataFrame(rows, SUMMARY_COLUMNS).coalesce(1), SUMMARY)
    open_release(spark, dashboard_table, location)
    return new.table(spark, SUMMARY).select("table_name", "row_count")


def open_release(spark: SparkSession, dashboard_table: str, location: str) -> None:
    """Point the lasting names at the current release, as ``publish_release`` does.

    For sessions whose catalog doesn't know them, because it doesn't outlive a session.
    """
    release = current_release(spark, location)
    if release is None:
        raise FileNotFoundError(f"no release at {location}")
    switch_tables(spark, {table: f"{release.folder}/{name}" for name, table in table_names(dashboard_table).items()})


def files_state(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of the files at ``paths``, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    number = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.count("*").alias("files"), F.sum(number).alias("digest")).first()
    return f"{row.files}:{row.digest}"
