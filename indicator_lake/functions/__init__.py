"""Column expressions: lenient numbers, reporting periods, extract ordinals and series names.

Every function maps Columns to a Column built from Spark's own expressions, so it stays
inside whole-stage code generation wherever it is used.
"""

from indicator_lake.functions.extracts import extract_ordinal, extract_ordinal_lenient
from indicator_lake.functions.numbers import lenient_double, strict_int
from indicator_lake.functions.periods import (
    period_bounds,
    period_columns,
    period_is_range,
    period_midpoint,
    period_span,
    period_type,
)
from indicator_lake.functions.series import series_name

__all__ = [
    "extract_ordinal",
    "extract_ordinal_lenient",
    "lenient_double",
    "strict_int",
    "period_bounds",
    "period_columns",
    "period_is_range",
    "period_midpoint",
    "period_span",
    "period_type",
    "series_name",
]
