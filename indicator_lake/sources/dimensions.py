"""Joining small dimension tables (lookup, population) to large fact tables.

A dimension is broadcast only after its row count has been checked against a bound; a larger
one is joined with an ordinary shuffled join instead, so a lookup that grows by mistake slows a
job down rather than exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_lake.config import MAX_BROADCAST_ROWS


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it holds at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows of ``dim``.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
