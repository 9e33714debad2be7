"""Publishing tables as Snappy Parquet under a catalog name.

Two ways to replace a published table:

- ``publish_overwrite`` rewrites the table's location in place. No row of the previous snapshot
  remains, but while the write runs, and after a failed one, readers find the table empty.
- ``publish_swap`` writes the new snapshot to a fresh folder and only then points the catalog
  table at it. A failed build leaves the previous snapshot readable, and readers see either the
  old or the new snapshot, never a mix. Earlier snapshot folders are kept; retention is left to
  the storage's own lifecycle rules, since this library removes nothing it did not make in the
  same run.

``write_snapshot`` and ``switch_tables`` are the two halves of a swap, for jobs that stage several
tables, look at them, and only then replace them all.

All refuse an output location that overlaps one of the job's inputs, because overwriting a
folder that is being read destroys the input half way through.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _norm(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = p[len("file:") :]
        while p.startswith("//"):
            p = p[1:]
    return p


def check_no_overlap(location: str, inputs: list[str] | tuple[str, ...]) -> None:
    """Raise ValueError when ``location`` equals, contains or lies inside an input path."""
    out = _norm(location)
    for src in inputs:
        s = _norm(src)
        if out == s or out.startswith(s + "/") or s.startswith(out + "/"):
            raise ValueError(f"output location {location} overlaps input {src}")


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _writer(df: DataFrame):
    return df.write.format("parquet").option("compression", "snappy")


def publish_overwrite(
    df: DataFrame, table: str, location: str, inputs: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Replace ``table`` at ``location`` with ``df``; returns the table as read back."""
    check_no_overlap(location, inputs)
    spark = df.sparkSession
    _writer(df).mode("overwrite").option("path", location).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def table_location(spark: SparkSession, table: str) -> str | None:
    """Current storage location of a catalog table, or None when it does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def write_snapshot(
    df: DataFrame, base_location: str, inputs: list[str] | tuple[str, ...] = (), label: str = "snapshot"
) -> str:
    """Write ``df`` to a new folder under ``base_location`` that no table points at yet."""
    check_no_overlap(base_location, inputs)
    snapshot = f"{base_location.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _writer(df).mode("errorifexists").save(snapshot)
    return snapshot


def _point(spark: SparkSession, table: str, location: str) -> None:
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
    else:
        # Created with LOCATION rather than a path option: a path option would stay in the
        # table's storage properties after SET LOCATION and keep the first snapshot readable.
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def switch_tables(spark: SparkSession, snapshots: dict[str, str]) -> None:
    """Point each table at its snapshot folder; tables that don't exist yet are created.

    If one can't be switched, those before it go back to where they were, or are dropped from
    the catalog if they are new, and the error is raised.
    """
    before: dict[str, str | None] = {}
    try:
        for table, location in snapshots.items():
            before[table] = table_location(spark, table)
            _point(spark, table, location)
    except Exception:
        for table, location in before.items():
            if location is not None:
                _point(spark, table, location)
            else:
                spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")  # external: its files stay
        raise


def publish_swap(
    df: DataFrame,
    table: str,
    base_location: str,
    inputs: list[str] | tuple[str, ...] = (),
    label: str = "snapshot",
) -> DataFrame:
    """Write ``df`` as a new snapshot folder under ``base_location``, then switch ``table`` to it.

    Returns the table as read back after the switch. Any failure before the switch leaves the
    previous snapshot in place and readable, and is raised to the caller. ``label`` starts the
    snapshot folder's name, so a caller can record which run produced a snapshot.
    """
    spark = df.sparkSession
    switch_tables(spark, {table: write_snapshot(df, base_location, inputs, label)})
    return spark.table(table)
