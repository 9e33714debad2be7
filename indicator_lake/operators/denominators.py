"""Each indicator's own denominator, from delivered counts and rates.

A rate is a count per so many of a group: births, an age band, enrolled members. Total population is
the wrong group for most indicators, and deliveries don't state the right one's size. They give the
count and the rate, though, and the unit in words, so the size follows from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_lake.functions import lenient_double
from indicator_lake.operators.curate import latest_extract

DENOMINATOR_KEY = ("indicator_title", "measurement", "data_year_title", "geographic_area")


def rate_unit(measurement: str = "measurement") -> Column:
    """How many a rate is per: 100 for ``Percent``, N for ``Rate per N``; NULL for any other text.

    N is a whole number, with or without commas between thousands. Case and surrounding blanks don't
    matter.
    """
    text = F.lower(F.trim(measurement))
    number = F.regexp_extract(text, r"^rate per ([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)$", 1)
    return F.when(text == "percent", F.lit(100.0)).otherwise(F.replace(number, F.lit(",")).try_cast("double"))


def indicator_denominators(raw: DataFrame) -> DataFrame:
    """The size of the group behind each figure of the newest extract, for the figure's whole period.

    Rows count if they have a unit and if count and rate are finite and above 0. Several such rows
    of one indicator, unit, period and area give their mean.
    """
    count, rate, unit = lenient_double("numerator"), lenient_double("rate_percent"), rate_unit()
    infinite = F.lit(float("inf"))  # Spark orders NaN above it
    usable = (count > 0) & (count < infinite) & (rate > 0) & (rate < infinite) & (unit > 0)
    return (
        latest_extract(raw)
        .where(usable)
        .groupBy(*DENOMINATOR_KEY)
        .agg(F.avg(count * unit / rate).alias("denominator"), F.count(F.lit(1)).alias("usable_rows"))
    )
