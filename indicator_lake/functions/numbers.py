"""Reading numbers out of delivered text.

Delivered values carry suppression marks (``s``, ``<5``), footnote stars (``12.5*``) and
thousands separators (``1,234.5``). None of those is a number: such text reads as NULL and the
row keeps its original text. The accepted grammar is spelled out as a pattern instead of relying
on a cast alone, because casts accept more than plain decimals (for example a trailing ``d``
type suffix) and would let such text through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or the words NaN and Infinity,
# with blanks around it allowed. Group 1 is the text to convert.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)\s*$"

# A whole number with optional sign and blanks around it. Group 1 is the text to convert.
WHOLE_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(text: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, NaN or Infinity; else NULL."""
    # Text that doesn't match gives empty text, which casts to NULL.
    return F.regexp_extract(_col(text), DECIMAL_TEXT, 1).try_cast("double")


def strict_int(text: Column | str) -> Column:
    """The text as an int when it is a whole decimal number that fits; else NULL."""
    return F.regexp_extract(_col(text), WHOLE_TEXT, 1).try_cast("int")


def exact_mean(value: Column) -> Column:
    """The mean of a group; of equal values it is that value, without a rounding error."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))
