"""Region averages that resist outliers: iterative three-sigma trimming.

Per region group: take the mean ``m`` and population standard deviation ``s`` of the values
left, drop every value with ``|v - m| > 3 s``, and repeat until a round drops nothing.

The rounds run as Spark jobs over all groups at once. A group that drops nothing in a round
keeps the same values, so it can never drop anything later; it leaves the working set, and each
later round only touches groups that are still changing. The working set is checkpointed to the
shared checkpoint folder every round, which bounds the lineage and lets a lost executor's work be
recomputed from the last round instead of from the start.

With the population deviation no value of a group of ``n`` can lie more than
``sqrt(n - 1)`` deviations from the mean, so groups of up to ten values can never drop one
and skip the rounds altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_lake.config import DEFAULT_LABELS, KEYS, Labels
from indicator_lake.functions.numbers import exact_mean
from indicator_lake.operators.joins import null_safe_join
from indicator_lake.operators.rollups import rollup_eligible
from indicator_lake.workspace import work_root

REGION_GROUP = (*KEYS, "dsrip_region")
# Smallest group in which a value can lie more than three population deviations from the mean.
MIN_TRIMMABLE = 11
SIGMAS = 3.0


def robust_region_average(
    curated: DataFrame, labels: Labels = DEFAULT_LABELS, max_rounds: int | None = None
) -> DataFrame:
    """Mean of each region group's values after iterative three-sigma trimming.

    ``max_rounds`` only guards against a runaway loop; the loop always ends by itself because
    every round that continues drops at least one value.
    """
    spark = curated.sparkSession
    work_root(spark)  # makes sure a checkpoint folder is set
    v = F.col("rate_percent_num")
    values = rollup_eligible(curated, labels).select(
        *REGION_GROUP, F.when(v.isNotNull() & ~F.isnan(v), v).alias("v")
    )
    groups = (
        values.groupBy(*REGION_GROUP)
        .agg(F.count("v").alias("input_count"))
        .withColumn("gid", F.monotonically_increasing_id())
        .checkpoint()
    )
    tagged = null_safe_join(values.where(F.col("v").isNotNull()), groups, REGION_GROUP).select(
        "gid", "input_count", "v"
    )
    small = tagged.where(F.col("input_count") < MIN_TRIMMABLE).select(
        "gid", "v", F.lit(None).cast("int").alias("dropped_in")
    )
    active = (
        tagged.where(F.col("input_count") >= MIN_TRIMMABLE)
        .select("gid", "v", F.lit(None).cast("int").alias("dropped_in"))
        .checkpoint()
    )
    settled: list[DataFrame] = [small]
    round_no = 0
    while max_rounds is None or round_no < max_rounds:
        round_no += 1
        live = active.where(F.col("dropped_in").isNull())
        stats = live.groupBy("gid").agg(
            F.avg("v").alias("_m"), F.stddev_pop("v").alias("_s"), (F.min("v") < F.max("v")).alias("_spread")
        )
        # Equal values have no spread, though rounding may put their mean a little beside them.
        far = F.col("_spread") & (F.abs(F.col("v") - F.col("_m")) > F.lit(SIGMAS) * F.col("_s"))
        active = (
            active.join(stats, "gid", "left")
            .withColumn(
                "dropped_in",
                F.when(F.col("dropped_in").isNull() & far, F.lit(round_no)).otherwise(
                    F.col("dropped_in")
                ),
            )
            .drop("_m", "_s", "_spread")
            .checkpoint()
        )
        changed = active.where(F.col("dropped_in") == round_no).select("gid").distinct()
        if changed.isEmpty():
            break
        settled.append(active.join(changed, "gid", "left_anti"))
        active = active.join(changed, "gid", "left_semi").checkpoint()
    settled.append(active)

    rows = settled[0]
    for part in settled[1:]:
        rows = rows.unionByName(part)
    kept = F.col("dropped_in").isNull()
    per_group = rows.groupBy("gid").agg(
        F.count(F.when(kept, F.lit(1))).alias("kept_count"),
        F.coalesce(F.max("dropped_in"), F.lit(0)).cast("int").alias("rounds"),
        exact_mean(F.when(kept, F.col("v"))).alias("robust_value"),
    )
    return groups.join(per_group, "gid", "left").select(
        *REGION_GROUP,
        "input_count",
        F.coalesce(F.col("kept_count"), F.lit(0)).cast("long").alias("kept_count"),
        F.coalesce(F.col("rounds"), F.lit(0)).cast("int").alias("rounds"),
        "robust_value",
    )
