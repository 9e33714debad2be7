"""Reporting periods: from a title such as ``2021`` or ``2019-2021`` to typed fields.

A title with an ASCII hyphen is a range. Its first two hyphen-separated parts are the bounds;
the midpoint year is their mean truncated toward zero and the span counts the years inclusively.
Titles are not validated further, so ``2019-20`` yields year 1019 and span -1998; the quality
jobs report such titles instead of hiding them.

Each field parses a bound once. These expressions run for every delivered row, and repeated ones
soon make the generated code too large for the JVM to compile, which slows it down many times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicator_lake.functions.numbers import strict_int

THREE_YEAR = "three_year_average"
FIVE_YEAR = "five_year_average"
MULTI_YEAR = "multi_year_average"
SINGLE_YEAR = "single_year"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_is_range(title: Column | str) -> Column:
    """True when the title holds an ASCII hyphen."""
    return _col(title).contains("-")


def period_bounds(title: Column | str) -> tuple[Column, Column]:
    """First and second hyphen-separated parts of the title as integers (NULL when not whole)."""
    t = _col(title)
    lo = strict_int(F.split_part(t, F.lit("-"), F.lit(1)))
    hi = strict_int(F.split_part(t, F.lit("-"), F.lit(2)))
    return lo, hi


def period_span(title: Column | str, bounds: tuple[Column, Column] | None = None) -> Column:
    """Inclusive number of years of a range; 1 for anything else."""
    lo, hi = bounds or period_bounds(title)
    span = (hi.cast("long") - lo.cast("long") + F.lit(1)).try_cast("int")
    return F.when(period_is_range(title), span).otherwise(F.lit(1))


def period_midpoint(title: Column | str, bounds: tuple[Column, Column] | None = None) -> Column:
    """Midpoint year of a range, truncated toward zero; otherwise the title as an integer."""
    lo, hi = bounds or period_bounds(title)
    # The sum of two ints fits a long; halving it in double is exact and the cast truncates.
    mid = ((lo.cast("long") + hi.cast("long")) / F.lit(2)).cast("int")
    return F.when(period_is_range(title), mid).otherwise(strict_int(title))


def period_type(title: Column | str, span: Column | None = None) -> Column:
    """three_year_average, five_year_average, multi_year_average or single_year."""
    s = period_span(title) if span is None else span
    named = F.create_map(F.lit(3), F.lit(THREE_YEAR), F.lit(5), F.lit(FIVE_YEAR))
    of_range = F.coalesce(F.try_element_at(named, s), F.lit(MULTI_YEAR))
    return F.when(period_is_range(title), of_range).otherwise(F.lit(SINGLE_YEAR))


def period_columns(
    title: Column | str = "data_year_title", bounds: tuple[Column, Column] | None = None
) -> dict[str, Column]:
    """The three typed period columns keyed by their published names.

    ``bounds`` are columns that hold the title's ``period_bounds`` already, so that no field parses them again.
    """
    span = period_span(title, bounds)
    return {
        "data_year_num": period_midpoint(title, bounds),
        "data_year_span": span,
        "data_year_period_type": period_type(title, span),
    }
