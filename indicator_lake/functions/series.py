"""Series names of the dashboard's charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_name(
    geography: Column | str = "geographic_area", period_type: Column | str = "data_year_period_type"
) -> Column:
    """Geography, `` - ``, period type; NULL when either part is NULL (unlike concat_ws)."""
    g = F.col(geography) if isinstance(geography, str) else geography
    p = F.col(period_type) if isinstance(period_type, str) else period_type
    return F.concat(g, F.lit(" - "), p)
