"""Curate: newest extract, region lookup, numeric value and typed period fields.

The newest extract is chosen over the whole raw table by numeric ``year * 100 + month``. Every
version and month spelling of that month is kept (a re-delivery under month ``3`` joins
``03``). The ordinal is computed once per distinct folder-value pair, not once per row: the
two folder columns are reduced by a partial (map-side) aggregation to one row per landed
folder. The newest pairs are looked up first and then stand in the scan's filter as constants, so
that a scan can skip all other rows, and no condition of a later step is tried on them.

Rows of one extract lie together in storage, so few tasks read them. They are dealt out to all tasks
before they are curated.

The lookup join matches the exact area text. A repeated lookup key repeats the row, and an
area with no match becomes its own region; both are reported by the quality jobs rather than
silently repaired here.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicator_lake.functions import (
    extract_ordinal,
    lenient_double,
    period_bounds,
    period_columns,
    period_is_range,
)
from indicator_lake.schemas import CURATED_COLUMNS, RAW_COLUMNS
from indicator_lake.sources.dimensions import bounded_broadcast


# The folder values that name an extract; the ordinal raises when either is NULL, so comparing
# them loses no row.
EXTRACT_KEY = ("extract_year", "extract_month")


def extract_folders(raw: DataFrame) -> DataFrame:
    """One row per distinct folder-value pair of ``raw``, with its ordinal and the newest one.

    Raises on bad folder values. The comparison with the newest ordinal goes through a window
    over the per-folder rows (one per landed folder, a few hundred at most), which keeps the
    optimizer from pushing the ordinal below the aggregation and evaluating it on every row.
    """
    return (
        raw.select(*EXTRACT_KEY)
        .distinct()
        .withColumn("ordinal", extract_ordinal())
        .withColumn("newest", F.max("ordinal").over(Window.partitionBy()))
    )


def max_extract(raw: DataFrame) -> Column:
    """The greatest extract ordinal of ``raw`` as a scalar-subquery Column."""
    return extract_folders(raw).agg(F.max("newest")).scalar()


def latest_folders(raw: DataFrame) -> DataFrame:
    """The folder-value pairs (every spelling) of the newest extract of ``raw``."""
    return extract_folders(raw).where(F.col("ordinal") == F.col("newest")).select(*EXTRACT_KEY)


def latest_extract(raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` whose extract ordinal equals the greatest one; raises on bad folders.

    The folder values are read at once: the spellings of one extract month, a handful at most.
    """
    pairs = [reduce(and_, (F.col(c) == pair[c] for c in EXTRACT_KEY)) for pair in latest_folders(raw).collect()]
    return raw.where(reduce(or_, pairs, F.lit(False)))


def spread(rows: DataFrame) -> DataFrame:
    """The raw rows dealt out to all tasks, those of one indicator and period together."""
    return rows.repartition("indicator_title", "data_year_title")


def attach_region(rows: DataFrame, lookup: DataFrame, broadcast_check: bool = True) -> DataFrame:
    """Left-join the lookup region on the exact area; keeps ``lookup_region`` (NULL on a miss)."""
    lk = lookup.select(
        F.col("geographic_area").alias("_lookup_area"),
        F.col("dsrip_region").alias("lookup_region"),
    )
    if broadcast_check:
        lk = bounded_broadcast(lk)
    return rows.join(lk, rows["geographic_area"] == lk["_lookup_area"], "left").drop("_lookup_area")


def typed_columns(bounds: tuple[Column, Column] | None = None) -> dict[str, Column]:
    """Region fallback, numeric value and period columns appended by the curate step."""
    cols = {
        "dsrip_region": F.coalesce(F.col("lookup_region"), F.col("geographic_area")),
        "rate_percent_num": lenient_double("rate_percent"),
    }
    cols.update(period_columns("data_year_title", bounds))
    return cols


def curate_rows(raw: DataFrame, lookup: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Lookup join and typed columns over the given raw rows, without choosing an extract.

    The bounds of a period are columns of their own first, so that each is parsed once per row.
    """
    is_range = period_is_range("data_year_title")
    first, last = (F.when(is_range, bound) for bound in period_bounds("data_year_title"))
    joined = attach_region(raw, lookup).withColumns({"_first_year": first, "_last_year": last})
    typed = joined.withColumns(typed_columns((F.col("_first_year"), F.col("_last_year"))))
    return typed.select(*CURATED_COLUMNS, *extra_columns)


def curate(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """The curated table: the newest extract's rows with region, value and period fields."""
    return curate_rows(spread(latest_extract(raw.select(*RAW_COLUMNS))), lookup)
