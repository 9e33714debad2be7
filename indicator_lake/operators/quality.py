"""Data quality checks on the raw history, the newest extract and the lookup.

Each check is a grouped count over the data it inspects; nothing is repaired. The curate step
keeps every dirty row as delivered, and these reports say which rows will look wrong on the
dashboard and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_lake.config import DEFAULT_LABELS, FOLDER_COLUMNS, Labels
from indicator_lake.functions import extract_ordinal, lenient_double, period_columns
from indicator_lake.operators.curate import latest_extract, max_extract
from indicator_lake.sources.dimensions import bounded_broadcast


def period_fields(raw: DataFrame) -> DataFrame:
    """Derived year, span and type of every distinct period title, with its row count."""
    return (
        raw.groupBy("data_year_title")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumns(period_columns("data_year_title"))
        .select(
            "data_year_title", "data_year_num", "data_year_span", "data_year_period_type", "row_count"
        )
    )


def bad_period() -> F.Column:
    """A derived year or span that cannot be right."""
    y, s = F.col("data_year_num"), F.col("data_year_span")
    return y.isNull() | s.isNull() | (s < 1) | (y < 1900) | (y > 2100)


def malformed_period_titles(raw: DataFrame) -> DataFrame:
    """Period titles of the newest extract with an impossible year or span."""
    return period_fields(latest_extract(raw)).where(bad_period())


def unparsed_value() -> F.Column:
    """A delivered value text that does not read as a number."""
    return F.col("rate_percent").isNotNull() & lenient_double("rate_percent").isNull()


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Value texts of the newest extract that do not read as numbers, with counts."""
    return (
        latest_extract(raw)
        .where(unparsed_value())
        .groupBy("rate_percent")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("indicator_title").alias("indicator_count"),
        )
    )


def duplicate_mapping_keys(lookup: DataFrame) -> DataFrame:
    """Lookup keys that occur on more than one row."""
    return (
        lookup.groupBy("geographic_area")
        .agg(
            F.count(F.lit(1)).alias("lookup_rows"),
            F.count_distinct("dsrip_region").alias("region_count"),
        )
        .where(F.col("lookup_rows") >= 2)
    )


def _lookup_keys(lookup: DataFrame) -> DataFrame:
    return bounded_broadcast(
        lookup.where(F.col("geographic_area").isNotNull())
        .select(F.col("geographic_area").alias("_key"))
        .distinct()
    )


def _flag_unmatched(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    keys = _lookup_keys(lookup)
    return rows.join(keys, rows["geographic_area"] == keys["_key"], "left").withColumn(
        "_unmatched", F.col("_key").isNull()
    ).drop("_key")


def unmapped_geographies(raw: DataFrame, lookup: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Areas of the newest extract that match no lookup key."""
    area = F.col("geographic_area")
    return (
        _flag_unmatched(latest_extract(raw), lookup)
        .where("_unmatched")
        .groupBy("geographic_area")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("indicator_title").alias("indicator_count"),
        )
        .withColumn("in_rollups", area.isNotNull() & (area != F.lit(labels.state_total)))
    )


def extract_row_counts(raw: DataFrame) -> DataFrame:
    """Rows and files per extract folder, with its ordinal and whether it is the newest."""
    per_folder = raw.groupBy(*FOLDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
    )
    ordinal = extract_ordinal()
    newest = F.max(ordinal).over(Window.partitionBy())
    # The per-folder table holds one row per landed folder, a few dozen at most, so a window
    # over all of it is cheap; the raw rows were aggregated before it.
    return per_folder.select(
        *FOLDER_COLUMNS,
        ordinal.alias("ordinal"),
        "row_count",
        "file_count",
        (ordinal == newest).alias("is_latest"),
    )


def extract_version_conflicts(raw: DataFrame) -> DataFrame:
    """Folders of extract months that arrived under more than one folder."""
    per_folder = raw.groupBy(*FOLDER_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
    with_ordinal = per_folder.withColumn("ordinal", extract_ordinal())
    folders = F.count(F.lit(1)).over(Window.partitionBy("ordinal"))
    return (
        with_ordinal.withColumn("folders", folders)
        .where(F.col("folders") >= 2)
        .select("ordinal", *FOLDER_COLUMNS, "row_count", "folders")
    )


def curated_row_reconcile(raw: DataFrame, lookup: DataFrame, curated: DataFrame) -> DataFrame:
    """Latest raw rows against curated rows, the difference explained by lookup matches."""
    matches = bounded_broadcast(
        lookup.where(F.col("geographic_area").isNotNull())
        .groupBy(F.col("geographic_area").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_matches"))
    )
    latest = latest_extract(raw).select("geographic_area")
    joined = latest.join(matches, latest["geographic_area"] == matches["_key"], "left")
    m = F.col("_matches")
    counts = joined.agg(
        F.count(F.lit(1)).alias("latest_rows"),
        F.count(F.when(m.isNull(), F.lit(1))).alias("unmatched_rows"),
        F.count(m).alias("matched_rows"),
        F.coalesce(F.sum(m - 1), F.lit(0)).cast("long").alias("extra_rows"),
    )
    return counts.crossJoin(curated.agg(F.count(F.lit(1)).alias("curated_rows")))


def region_membership_summary(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per lookup region: its rows, its areas, and how many of them report in the newest extract."""
    # Distinct reporting areas: the raw rows are reduced by a partial aggregation before the
    # join, and adaptive execution picks the join strategy from the reduced size at run time.
    reporting = (
        latest_extract(raw)
        .where(F.col("geographic_area").isNotNull())
        .select(F.col("geographic_area").alias("_area"))
        .distinct()
    )
    flagged = lookup.join(reporting, lookup["geographic_area"] == reporting["_area"], "left")
    area = F.col("geographic_area")
    out = flagged.groupBy("dsrip_region").agg(
        F.count(F.lit(1)).alias("lookup_rows"),
        F.count_distinct(area).alias("areas"),
        F.count_distinct(F.when(F.col("_area").isNotNull(), area)).alias("areas_reporting"),
    )
    return out.withColumn("areas_silent", F.col("areas") - F.col("areas_reporting"))


def prepublish_quality_report(
    raw: DataFrame, lookup: DataFrame, labels: Labels = DEFAULT_LABELS
) -> DataFrame:
    """One row per check of the newest extract and the lookup, with its offending count."""
    latest = latest_extract(raw)
    area = F.col("geographic_area")
    flagged = _flag_unmatched(latest, lookup).withColumns(period_columns("data_year_title"))
    row_checks = flagged.agg(
        F.count(
            F.when(
                area.isNotNull() & (area != F.lit(labels.state_total)) & F.col("_unmatched"), 1
            )
        ).alias("unmapped_area"),
        F.count(F.when(area.isNull(), 1)).alias("null_area"),
        F.count(F.when(bad_period(), 1)).alias("bad_period"),
        F.count(F.when(unparsed_value(), 1)).alias("unparsed_value"),
    )
    dup_keys = duplicate_mapping_keys(lookup).agg(F.count(F.lit(1)).alias("duplicate_lookup_key"))
    newest_ordinal = max_extract(raw)
    split = (
        extract_version_conflicts(raw)
        .where(F.col("ordinal") == newest_ordinal)
        .agg(F.count(F.lit(1)).alias("split_extract"))
    )
    wide = row_checks.crossJoin(dup_keys).crossJoin(split)
    names = ["unmapped_area", "null_area", "bad_period", "unparsed_value", "duplicate_lookup_key", "split_extract"]
    stacked = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("offending")) for n in names])
        ).alias("c")
    ).select("c.*")
    return stacked.withColumn("passed", F.col("offending") == 0)


def quarantine_reason() -> F.Column:
    """First reason a curated row may not be published, NULL for a clean row."""
    text = F.col("rate_percent")
    trimmed = F.trim(text)
    unparsed = text.isNotNull() & (trimmed != "") & (trimmed != "s") & F.col("rate_percent_num").isNull()
    return (
        F.when(F.col("geographic_area").isNull(), F.lit("null_area"))
        .when(F.col("data_year_num").isNull() | (F.col("data_year_span") < 1), F.lit("bad_period"))
        .when(unparsed, F.lit("unparsed_value"))
    )


def split_quarantine(curated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); every row lands in exactly one."""
    tagged = curated.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def suppression_rate(curated: DataFrame) -> DataFrame:
    """Share of missing, suppressed or unreadable values per indicator and area."""
    suppressed = F.lower(F.trim(F.col("rate_percent"))) == "s"
    return (
        curated.groupBy("indicator_title", "geographic_area")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(suppressed, 1)).alias("suppressed_rows"),
            F.count(F.when(F.col("rate_percent_num").isNull(), 1)).alias("missing_rows"),
        )
        .withColumn("missing_share", F.col("missing_rows") / F.col("row_count"))
    )


def indicator_coverage(curated: DataFrame) -> DataFrame:
    """Areas, periods and period types per indicator, and areas that carry a usable value."""
    area = F.col("geographic_area")
    return curated.groupBy("indicator_title").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(area).alias("areas"),
        F.count_distinct(F.when(F.col("rate_percent_num").isNotNull(), area)).alias("areas_with_value"),
        F.count_distinct("data_year_title").alias("periods"),
        F.count_distinct("data_year_period_type").alias("period_types"),
    )
