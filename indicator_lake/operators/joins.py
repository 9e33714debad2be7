"""Join helpers for keys that may hold NULLs.

Published figures are keyed by ten text and number columns, any of which may be NULL, and a
NULL key must match a NULL key. Spark plans a null-safe equality as an ordinary equi-join, so
these joins still shuffle or broadcast like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: tuple[str, ...] | list[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the key columns appear once, from ``left``.

    For ``left_semi`` and ``left_anti`` only ``left``'s columns are returned.
    """
    r = right.select(*[right[c].alias(f"_r_{c}") if c in keys else right[c] for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop(*[f"_r_{c}" for c in keys])
