"""Flags on delivered values that look implausible before they are published.

Each numeric value of the newest extract is compared with three peer groups:

- its history: the same area's other periods of the same indicator, unit and period type;
- its region: the other areas of its region for the same published figure (``KEYS``);
- the state: every other area statewide for the same figure.

Every comparison is leave-one-out: the value is measured against the mean and population
standard deviation of the *other* members, so one wild value cannot hide itself by inflating its
own group's spread. The leave-one-out figures follow from each group's count, mean and variance,
which Spark aggregates map-side before the shuffle and which are then joined back to the rows. No
window or collection ever holds a group's rows.

Peers that all report the same value, or nearly so, count as spread by ``MIN_SPREAD``, so a value
far from constant peers is flagged and one a rounding step away is not. With few peers the limit
is wider, in the proportion in which Student's t exceeds the normal distribution.

A value is also flagged when it is out of range for its unit: negative, or above 100 for a
percentage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_lake.config import DEFAULT_LABELS, KEYS, Labels
from indicator_lake.operators.forecast import Z_95, t_95
from indicator_lake.operators.joins import null_safe_join

# One area's series of one indicator: its periods are the area's history.
HISTORY_GROUP = ("indicator_title", "measurement", "data_year_period_type", "geographic_area")
REGION_GROUP = (*KEYS, "dsrip_region")
STATE_GROUP = KEYS
# Fewest other members a group must have before a deviation from it is judged.
MIN_PEERS = 3
# Deviations (in leave-one-out standard deviations) beyond which a value with many peers is flagged.
THRESHOLD = 3.0
# Least standard deviation assumed of a group: percentage points, and the share of the mean in other units.
MIN_SPREAD = {"percent": 0.5, "other": 0.05}


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _group_sums(rows: DataFrame, group: tuple[str, ...], prefix: str) -> DataFrame:
    v = F.col("value")
    return rows.groupBy(*group).agg(
        F.count(v).alias(f"{prefix}_n"),
        F.avg(v).alias(f"{prefix}_avg"),
        F.var_pop(v).alias(f"{prefix}_var"),
    )


def _is_percent() -> Column:
    return F.lower(F.coalesce(F.col("measurement"), F.lit(""))).contains("percent")


def _leave_one_out(prefix: str) -> dict[str, Column]:
    """Peer count, peer mean and z-score of ``value`` against the group minus itself."""
    v = F.col("value")
    n, others = F.col(f"{prefix}_n"), F.col(f"{prefix}_n") - F.lit(1)
    away = v - F.col(f"{prefix}_avg")
    mean = F.col(f"{prefix}_avg") - F.try_divide(away, others)
    var = F.try_divide(n * (F.col(f"{prefix}_var") - F.try_divide(away * away, others)), others)
    least = F.when(_is_percent(), MIN_SPREAD["percent"]).otherwise(F.abs(mean) * MIN_SPREAD["other"])
    sd = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), least)
    judged = (others >= F.lit(MIN_PEERS)) & (sd > F.lit(0.0))
    return {
        f"{prefix}_peers": F.coalesce(others, F.lit(0)).cast("long"),
        f"{prefix}_mean": F.when(others >= F.lit(1), mean),
        f"{prefix}_z": F.when(judged, F.try_divide(v - mean, sd)),
    }


def value_anomaly_flags(
    curated: DataFrame, labels: Labels = DEFAULT_LABELS, threshold: float = THRESHOLD
) -> DataFrame:
    """Every numeric curated value with its three leave-one-out z-scores and its flags."""
    v = F.col("rate_percent_num")
    rows = curated.where(_finite(v)).select(
        *KEYS, "geographic_area", "dsrip_region", v.alias("value")
    )
    peers = rows.where(
        F.col("dsrip_region").isNotNull()
        & (F.col("geographic_area") != F.lit(labels.state_total))
    )
    history = _group_sums(rows, HISTORY_GROUP, "history")
    region = _group_sums(peers, REGION_GROUP, "region")
    state = _group_sums(peers, STATE_GROUP, "state")

    # The state total and areas outside any region are not their own peers; they keep NULL
    # region and state sums and so are only judged against their history.
    is_peer = F.col("dsrip_region").isNotNull() & (
        F.col("geographic_area") != F.lit(labels.state_total)
    )
    joined = null_safe_join(rows, history, HISTORY_GROUP, "left")
    joined = null_safe_join(joined, region, REGION_GROUP, "left")
    joined = null_safe_join(joined, state, STATE_GROUP, "left")
    for prefix in ("region", "state"):
        for part in ("n", "avg", "var"):
            name = f"{prefix}_{part}"
            joined = joined.withColumn(name, F.when(is_peer, F.col(name)))
    for prefix in ("history", "region", "state"):
        joined = joined.withColumns(_leave_one_out(prefix))

    out_of_range = (F.col("value") < F.lit(0.0)) | (_is_percent() & (F.col("value") > F.lit(100.0)))

    def far(prefix: str) -> Column:
        freedom = F.greatest(F.col(f"{prefix}_peers") - 1, F.lit(1))
        return F.abs(F.col(f"{prefix}_z")) > t_95(freedom) * (threshold / Z_95)

    reasons = F.filter(
        F.array(
            F.when(far("history"), F.lit("history")),
            F.when(far("region"), F.lit("region")),
            F.when(far("state"), F.lit("state")),
            F.when(out_of_range, F.lit("out_of_range")),
        ),
        lambda r: r.isNotNull(),
    )
    return joined.select(
        *KEYS,
        "geographic_area",
        "dsrip_region",
        "value",
        "history_peers",
        "history_mean",
        "history_z",
        "region_peers",
        "region_mean",
        "region_z",
        "state_peers",
        "state_mean",
        "state_z",
        reasons.alias("anomaly_reasons"),
        (F.size(reasons) > F.lit(0)).alias("is_anomaly"),
    )
