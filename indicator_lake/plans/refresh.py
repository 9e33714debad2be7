"""The refresh job: register new extracts, publish the curated table, then the dashboard table.

Steps run in order and the first failure stops the run with a ``RefreshError`` naming the step;
later steps do not run and nothing reports success. The dashboard is built from the curated
table as published, read back from its Parquet files, so it never re-parses CSV and always
matches what readers of the curated table see.

Tables are replaced by snapshot swap by default: a run stopped at any point leaves each table
either at its previous snapshot or at the new one, never empty or half written, and starting
the job again from the beginning ends in the same state as one clean run. A run that stopped
after publishing the curated table can instead resume from that published table; the snapshot's
name tells which run published it, so an older one is never taken for it.

``gated_refresh`` runs the quality checks first and refuses to publish when a blocking one fails.
``logged_refresh`` keeps an audit table of all runs, failed ones included.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicator_lake.config import DEFAULT_LABELS, Labels
from indicator_lake.operators.curate import curate_rows, spread
from indicator_lake.operators.quality import prepublish_quality_report
from indicator_lake.operators.rollups import dashboard
from indicator_lake.plans.publish import (
    check_no_overlap,
    publish_overwrite,
    publish_swap,
    switch_tables,
    table_location,
    write_snapshot,
)
from indicator_lake.schemas import RAW_COLUMNS
from indicator_lake.sources.csv_extracts import newest_extract_rows, recover_partitions

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


class RefreshError(RuntimeError):
    """A refresh step failed; ``step`` names it."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"refresh failed at step '{step}': {cause}")
        self.step = step


@dataclass(frozen=True)
class RefreshConfig:
    """Names and locations of one deployment's tables."""

    raw_table: str
    lookup_table: str
    curated_table: str
    curated_location: str
    dashboard_table: str
    dashboard_location: str
    raw_locations: tuple[str, ...] = ()
    labels: Labels = field(default=DEFAULT_LABELS)
    # "swap" publishes each table as a new snapshot folder; "overwrite" rewrites in place.
    publish_mode: str = "swap"
    # Names one run over all its restarts; needed to resume it.
    run_id: str = "snapshot"


def _publish(cfg: RefreshConfig, df: DataFrame, table: str, location: str, inputs) -> DataFrame:
    if cfg.publish_mode == "swap":
        return publish_swap(df, table, location, inputs, cfg.run_id)
    if cfg.publish_mode == "overwrite":
        return publish_overwrite(df, table, location, inputs)
    raise ValueError(f"unknown publish_mode {cfg.publish_mode!r}")


def _step(name: str, fn):
    try:
        return fn()
    except Exception as exc:
        raise RefreshError(name, exc) from exc


def _lookup(spark: SparkSession, cfg: RefreshConfig) -> DataFrame:
    """The lookup rows; none at all is an error, since every area would become its own region."""
    spark.catalog.refreshTable(cfg.lookup_table)
    lookup = spark.table(cfg.lookup_table)
    if lookup.isEmpty():
        raise ValueError(f"lookup table {cfg.lookup_table} has no rows")
    return lookup


def _curated(spark: SparkSession, cfg: RefreshConfig) -> DataFrame:
    """The curated rows of the newest extract, which the catalog's partition names tell."""
    newest = newest_extract_rows(spark, cfg.raw_table).select(*RAW_COLUMNS)
    return curate_rows(spread(newest), _lookup(spark, cfg))


def register_extracts(spark: SparkSession, cfg: RefreshConfig) -> None:
    """Make newly landed extract folders visible in the raw table."""
    _step("register new extracts", lambda: recover_partitions(spark, cfg.raw_table))


def publish_curated(spark: SparkSession, cfg: RefreshConfig) -> DataFrame:
    """Register new extract folders, then build and publish the curated table."""
    register_extracts(spark, cfg)
    return rebuild_curated(spark, cfg)


def rebuild_curated(spark: SparkSession, cfg: RefreshConfig) -> DataFrame:
    """Build and publish the curated table from the extract folders registered so far."""
    curated = _step("plan curated table", lambda: _curated(spark, cfg))
    inputs = (*cfg.raw_locations, cfg.dashboard_location)
    return _step(
        "publish curated table",
        lambda: _publish(cfg, curated, cfg.curated_table, cfg.curated_location, inputs),
    )


def publish_dashboard(spark: SparkSession, cfg: RefreshConfig) -> DataFrame:
    """Build the dashboard from the published curated table and publish it."""
    curated = _step("read published curated table", lambda: spark.table(cfg.curated_table))
    dash = dashboard(curated, cfg.labels)
    inputs = (*cfg.raw_locations, cfg.curated_location)
    return _step(
        "publish dashboard table",
        lambda: _publish(cfg, dash, cfg.dashboard_table, cfg.dashboard_location, inputs),
    )


def _published_by_this_run(spark: SparkSession, cfg: RefreshConfig) -> bool:
    """Whether the curated table stands at a snapshot that this very run published."""
    if cfg.run_id == RefreshConfig.run_id or cfg.publish_mode != "swap":
        return False
    snapshot = (table_location(spark, cfg.curated_table) or "").rstrip("/").rsplit("/", 1)[-1]
    return snapshot.rsplit("-", 1)[0] == cfg.run_id


def full_refresh(spark: SparkSession, cfg: RefreshConfig, resume: bool = False) -> DataFrame:
    """Run the refresh; returns one row per published table with its row count.

    With ``resume``, the curated step is skipped if the run of this ``run_id`` has published the
    curated table already; otherwise the refresh starts from the beginning.
    """
    if resume and _published_by_this_run(spark, cfg):
        curated = spark.table(cfg.curated_table)
    else:
        curated = publish_curated(spark, cfg)
    curated_rows = _step("count curated table", curated.count)
    dash = publish_dashboard(spark, cfg)
    dashboard_rows = _step("count dashboard table", dash.count)
    return spark.createDataFrame(
        [("curated", curated_rows), ("dashboard", dashboard_rows)], SUMMARY_SCHEMA
    )


# --- Refresh with quality checks ------------------------------------------------------------

CHECKS = ("unmapped_area", "null_area", "bad_period", "unparsed_value", "duplicate_lookup_key", "split_extract")


class RefreshRefused(RuntimeError):
    """Blocking checks failed, so nothing was published; ``failed`` gives their offending counts."""

    def __init__(self, failed: dict[str, int]):
        super().__init__("refresh refused: " + ", ".join(f"{name} ({n})" for name, n in failed.items()))
        self.failed = failed


def gated_refresh(
    spark: SparkSession,
    cfg: RefreshConfig,
    report_table: str,
    report_location: str,
    blocking: tuple[str, ...] = CHECKS,
) -> DataFrame:
    """Check the newest extract, then replace both tables, or neither; returns rows per table.

    The report of all checks is written to ``report_table`` first, whatever it says, with a column
    that tells which checks block. If a blocking one fails, ``RefreshRefused`` is raised. Otherwise
    both tables are staged as new snapshots, the dashboard from the staged curated rows, and only
    when both are complete do the published tables switch to them.
    """
    unknown = set(blocking) - set(CHECKS)
    if unknown:
        raise ValueError(f"unknown checks: {sorted(unknown)}")
    register_extracts(spark, cfg)

    def report() -> list:
        raw = newest_extract_rows(spark, cfg.raw_table).select(*RAW_COLUMNS)
        found = prepublish_quality_report(raw, _lookup(spark, cfg), cfg.labels)
        found = found.withColumn("blocking", F.col("check_name").isin(*blocking))
        return publish_swap(found, report_table, report_location, cfg.raw_locations, cfg.run_id).collect()

    failed = {r.check_name: r.offending for r in _step("quality checks", report) if r.blocking and not r.passed}
    if failed:
        raise RefreshRefused(failed)

    def stage() -> dict[str, str]:
        check_no_overlap(cfg.curated_location, (*cfg.raw_locations, cfg.dashboard_location))
        curated = write_snapshot(_curated(spark, cfg), cfg.curated_location, cfg.raw_locations, cfg.run_id)
        rows = dashboard(spark.read.parquet(curated), cfg.labels)
        dash = write_snapshot(rows, cfg.dashboard_location, cfg.raw_locations, cfg.run_id)
        return {cfg.curated_table: curated, cfg.dashboard_table: dash}

    staged = _step("stage both tables", stage)
    _step("switch both tables", lambda: switch_tables(spark, staged))
    counts = [(n, spark.table(t).count()) for n, t in (("curated", cfg.curated_table), ("dashboard", cfg.dashboard_table))]
    return spark.createDataFrame(counts, SUMMARY_SCHEMA)


# --- Refresh with an audit table ------------------------------------------------------------

LOG_COLUMNS = "run_no int, step string, outcome string, rows_written long, started_at timestamp, message string"


def refresh_log(spark: SparkSession, location: str) -> DataFrame:
    """All runs that were logged at ``location``; empty before the first."""
    try:
        return spark.read.schema(LOG_COLUMNS).parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_COLUMNS)


def logged_refresh(spark: SparkSession, cfg: RefreshConfig, log_location: str) -> DataFrame:
    """Run the full refresh and append its three steps to the log; returns rows per table.

    Each run adds one row for each of ``register``, ``curate`` and ``dashboard``, in one file, and
    never touches earlier ones. The outcome is ``succeeded``, ``failed`` with the error's message,
    or ``skipped`` after a failure. The error still reaches the caller. Runs that share a log must
    not overlap.
    """
    check_no_overlap(log_location, (*cfg.raw_locations, cfg.curated_location, cfg.dashboard_location))
    run_no = 1 + (refresh_log(spark, log_location).agg(F.max("run_no")).first()[0] or 0)
    steps = {
        "register": lambda: register_extracts(spark, cfg),
        "curate": lambda: rebuild_curated(spark, cfg).count(),
        "dashboard": lambda: publish_dashboard(spark, cfg).count(),
    }
    rows, counts, error = [], [], None
    for step, run in steps.items():
        if error is not None:
            rows.append((run_no, step, "skipped", 0, None, None))
            continue
        started = datetime.now(timezone.utc)
        try:
            written = run() or 0
        except Exception as exc:
            error = exc
            rows.append((run_no, step, "failed", 0, started, str(exc)))
        else:
            rows.append((run_no, step, "succeeded", written, started, None))
            counts.append((step, written))
    spark.createDataFrame(rows, LOG_COLUMNS).coalesce(1).write.mode("append").parquet(log_location)
    if error is not None:
        raise error
    return spark.createDataFrame([({"curate": "curated"}.get(s, s), n) for s, n in counts if s != "register"], SUMMARY_SCHEMA)
