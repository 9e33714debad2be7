"""The raw history across extracts: revisions, delivery spans and current values.

An observation is one indicator for one area and period. Deliveries overlap: most values repeat
from one extract to the next, some are revised, and indicators come and go. These jobs compare
deliveries per observation with one aggregation each; rows are never collected per key.

Jobs over the whole history deal its rows out by observation first, into as many parts as it has rows
for, so that the memory of a task doesn't grow with the history.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicator_lake.config import DEFAULT_LABELS, OBSERVATION_KEY, Labels
from indicator_lake.functions import extract_ordinal, lenient_double
from indicator_lake.functions.numbers import exact_mean
from indicator_lake.operators.curate import EXTRACT_KEY, curate_rows, extract_folders
from indicator_lake.operators.rollups import rollup_eligible
from indicator_lake.schemas import LINEAGE_COLUMNS, RAW_COLUMNS
from indicator_lake.sources.dimensions import bounded_broadcast


# Rows of the history that one task holds, on average.
ROWS_PER_TASK = 500_000


def by_observation(rows: DataFrame) -> DataFrame:
    """The rows dealt out by observation, about ``ROWS_PER_TASK`` to a part."""
    parts = math.ceil(rows.count() / ROWS_PER_TASK)
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), *OBSERVATION_KEY)


def all_extracts_curated(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every raw row curated (not only the newest extract), with its lineage columns."""
    return curate_rows(raw.select(*RAW_COLUMNS, *LINEAGE_COLUMNS), lookup, LINEAGE_COLUMNS)


def newest_and_previous(raw: DataFrame) -> DataFrame:
    """Rows of the two newest extracts, with ``_is_new`` for those of the newest."""
    # Rank the landed folders by ordinal (one row per folder, so the window is cheap) and keep
    # the folders of the newest and the previous extract month; a broadcast join tags raw rows
    # with the extract they belong to, and drops all other rows, without an ordinal per row.
    folders = extract_folders(raw)
    rank = F.dense_rank().over(Window.orderBy(F.desc("ordinal")))
    pair = (
        folders.withColumn("_rank", rank)
        .where(F.col("_rank") <= 2)
        .select(
            F.col("extract_year").alias("_y"),
            F.col("extract_month").alias("_m"),
            (F.col("_rank") == 1).alias("_is_new"),
        )
    )
    on = (raw["extract_year"] == pair["_y"]) & (raw["extract_month"] == pair["_m"])
    return raw.join(F.broadcast(pair), on).drop("_y", "_m")


def extract_revision_diff(raw: DataFrame) -> DataFrame:
    """Observations of the newest and the previous extract classified as added, removed,
    changed or the same; repeated rows and versions of one month are averaged."""
    tagged = newest_and_previous(raw).select(*OBSERVATION_KEY, "rate_percent", "_is_new")
    v = lenient_double("rate_percent")
    is_new, is_old = F.col("_is_new"), ~F.col("_is_new")
    per_key = (
        tagged.groupBy(*OBSERVATION_KEY)
        .agg(
            exact_mean(F.when(is_old, v)).alias("old_value"),
            exact_mean(F.when(is_new, v)).alias("new_value"),
            F.count(F.when(is_old, 1)).alias("_old_rows"),
            F.count(F.when(is_new, 1)).alias("_new_rows"),
        )
    )
    kind = (
        F.when(F.col("_old_rows") == 0, F.lit("added"))
        .when(F.col("_new_rows") == 0, F.lit("removed"))
        .when(F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per_key.select(*OBSERVATION_KEY, "old_value", "new_value", kind.alias("change_kind"))


def area_rank_change(raw: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Every area's rank by value, per indicator and period, in the newest and the previous extract.

    Rank 1 has the greatest value and equal values share a rank; areas without a number have none.
    A window holds the areas of one indicator and period.
    """
    values = (
        extract_revision_diff(raw)
        .where(F.col("geographic_area") != labels.state_total)
        .select(
            *OBSERVATION_KEY,
            F.round("new_value", 9).alias("area_value"),
            F.round("old_value", 9).alias("previous_value"),
            "change_kind",
        )
    )

    def rank(value: str):
        number = F.when(~F.isnan(value), F.col(value))
        order = Window.partitionBy("indicator_title", "data_year_title").orderBy(number.desc_nulls_last())
        return F.when(number.isNotNull(), F.rank().over(order))

    return (
        values.withColumns({"area_rank": rank("area_value"), "previous_rank": rank("previous_value")})
        .where(F.col("change_kind") != "removed")
        .select(
            "indicator_title",
            "data_year_title",
            "geographic_area",
            "area_value",
            "area_rank",
            "previous_value",
            "previous_rank",
            (F.col("previous_rank") - F.col("area_rank")).alias("rank_change"),
        )
    )


def value_revision_history(raw: DataFrame) -> DataFrame:
    """Per observation over all extracts: first and last extract, extracts present, and how many
    distinct values and texts it was delivered with.

    An observation has few distinct texts, so they are counted as sets; counting them as Spark's
    distinct counts would repeat every row three times.
    """

    def distinct(column: Column | str) -> Column:
        return F.size(F.collect_set(column)).cast("long")

    ordinal = extract_ordinal()
    # As text, NaN equals NaN; adding zero takes the sign from a negative zero.
    value = (lenient_double("rate_percent") + F.lit(0.0)).cast("string")
    rows = raw.select(*OBSERVATION_KEY, "rate_percent", *EXTRACT_KEY)
    return by_observation(rows).groupBy(*OBSERVATION_KEY).agg(
        F.min(ordinal).alias("first_ordinal"),
        F.max(ordinal).alias("last_ordinal"),
        distinct(ordinal).alias("extracts_present"),
        distinct(value).alias("distinct_values"),
        distinct("rate_percent").alias("distinct_texts"),
    )


CURRENT_VALUE_COLUMNS = (
    *OBSERVATION_KEY,
    "rate_percent",
    "rate_percent_num",
    "ordinal",
    "source_file",
    "line_no",
)


def deliveries(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Raw rows as candidate current values: value, ordinal, and the landing time of their file.

    A file missing from the listing gets no landing time and counts as landed first.
    """
    files = bounded_broadcast(
        landed.select(F.col("file_path").alias("_file"), F.col("landed_at"))
    )
    rows = raw.select(
        *OBSERVATION_KEY,
        "rate_percent",
        "source_file",
        "line_no",
        lenient_double("rate_percent").alias("rate_percent_num"),
        extract_ordinal().alias("ordinal"),
    )
    return rows.join(files, rows["source_file"] == files["_file"], "left").drop("_file")


def _precedence() -> F.Column:
    # Newest extract first, then the file that landed last (unlisted files count as first),
    # then the greatest file path and line.
    return F.struct(
        F.col("ordinal"),
        F.col("landed_at").isNotNull(),
        F.col("landed_at"),
        F.col("source_file"),
        F.col("line_no"),
    )


def merge_observations(current: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Merge delivered rows into the current-values table: per observation the delivery with the
    highest precedence wins, so merging extracts one at a time or all at once, or merging an
    extract again, gives the same table.

    ``current`` and the result hold ``CURRENT_VALUE_COLUMNS`` plus ``landed_at``.
    """
    cols = (*CURRENT_VALUE_COLUMNS, "landed_at")
    candidates = delivered.select(*cols)
    if current is not None:
        candidates = current.select(*cols).unionByName(candidates)
    payload = F.struct(*[F.col(c) for c in cols if c not in OBSERVATION_KEY])
    winners = by_observation(candidates).groupBy(*OBSERVATION_KEY).agg(
        F.max_by(payload, _precedence()).alias("_w")
    )
    return winners.select(*OBSERVATION_KEY, "_w.*").select(*cols)


# Effects smaller than this are rounding.
LEAST_EFFECT = 1e-6


def region_average_drivers(raw: DataFrame, lookup: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Why each region's average moved since the previous extract: revised values or other areas.

    For each indicator, period and region with finite values in both extracts, the change of the
    plain average is split in two. ``revision_effect`` is the mean change of the areas that have a
    value in both; ``coverage_effect`` is the rest, which comes from areas that gained or lost a
    value and from repeated rows. Rows are reduced to one per area first.
    """
    rows = newest_and_previous(raw.select(*RAW_COLUMNS))
    value, infinite = F.col("rate_percent_num"), F.lit(float("inf"))
    rows = rollup_eligible(curate_rows(rows, lookup, ("_is_new",)), labels).where((value > -infinite) & (value < infinite))
    sides = {"new": F.col("_is_new"), "old": ~F.col("_is_new")}
    figures = [
        f(F.when(chosen, value)).alias(f"{side}_{name}")
        for side, chosen in sides.items()
        for name, f in (("value", exact_mean), ("sum", F.sum), ("rows", F.count))
    ]
    keys = ("indicator_title", "data_year_title", "dsrip_region")
    areas = rows.groupBy(*keys, "geographic_area").agg(*figures)
    step = F.col("new_value") - F.col("old_value")

    def settled(effect: Column) -> Column:
        return F.when(F.abs(effect) < LEAST_EFFECT, 0.0).otherwise(effect)

    regions = areas.groupBy(*keys).agg(
        F.try_divide(F.sum("old_sum"), F.sum("old_rows")).alias("old_average"),
        F.try_divide(F.sum("new_sum"), F.sum("new_rows")).alias("new_average"),
        F.coalesce(F.avg(step), F.lit(0.0)).alias("_revision"),
        F.count(F.when(step != 0, 1)).alias("areas_revised"),
        F.count(F.when(F.col("old_rows") == 0, 1)).alias("areas_gained"),
        F.count(F.when(F.col("new_rows") == 0, 1)).alias("areas_lost"),
    )
    change = F.col("new_average") - F.col("old_average")
    return regions.where("old_average is not null and new_average is not null").select(
        *keys,
        "old_average",
        "new_average",
        settled(change).alias("change"),
        settled(F.col("_revision")).alias("revision_effect"),
        settled(change - F.col("_revision")).alias("coverage_effect"),
        "areas_revised",
        "areas_gained",
        "areas_lost",
    )
