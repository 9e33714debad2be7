"""Ordering of extracts by their folder values.

An extract is named by ``extract_year`` and ``extract_month`` folder values. They are compared as
numbers, ``year * 100 + month``, so that month ``9`` sorts before ``12`` and ``3`` equals ``03``.
A folder value that is not a number stops the job: silently dropping a misnamed delivery would
publish an older extract as if it were the newest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicator_lake.functions.numbers import strict_int


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_ordinal_lenient(
    year: Column | str = "extract_year", month: Column | str = "extract_month"
) -> Column:
    """``year * 100 + month`` as an int, NULL when either value is not a whole number."""
    return strict_int(year) * F.lit(100) + strict_int(month)


def extract_ordinal(
    year: Column | str = "extract_year", month: Column | str = "extract_month"
) -> Column:
    """``year * 100 + month`` as an int; raises when a folder value is not a whole number."""
    y, m = _col(year), _col(month)
    ordinal = extract_ordinal_lenient(y, m)
    message = F.concat(
        F.lit("extract folder values are not numeric: extract_year="),
        F.coalesce(y, F.lit("NULL")),
        F.lit(", extract_month="),
        F.coalesce(m, F.lit("NULL")),
    )
    return F.coalesce(ordinal, F.raise_error(message).cast("int"))
