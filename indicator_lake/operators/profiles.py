"""Peer groups of areas with similar indicator profiles (k-means over standardised values).

An area's profile is its values across every published figure of the newest extract: each
(indicator, unit, period type, period) is one feature. Values are standardised per feature across
areas (z-scores), so indicators on different scales weigh alike, and features that do not vary
between areas are left out.

The profiles stay in long form, one row per (area, feature), and the centres likewise, one row
per (cluster, feature). The distance of an area to a centre is the mean squared difference over
the features both have, so an area missing some figures is still compared on the rest. Each
k-means step is a join of profiles and centres on the feature (a feature holds at most one row
per area and per centre), an aggregation per (area, cluster), and a ``min_by`` per area; the new
centres are an aggregation per (cluster, feature). No step pivots the features into wide
vectors or gathers an area's profile into one row, so the number of indicators can grow freely.

Initial centres are chosen by farthest-first traversal from the area with the most features
(ties by name), which is deterministic. The loop ends when no area changes cluster, or after
``max_iterations``; each round's assignment is checkpointed to the shared checkpoint folder,
which bounds the lineage and lets lost work be recomputed from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_lake.config import DEFAULT_LABELS, Labels
from indicator_lake.operators.rollups import rollup_eligible
from indicator_lake.sources.dimensions import bounded_broadcast
from indicator_lake.workspace import work_root

FEATURE_COLUMNS = ("indicator_title", "measurement", "data_year_period_type", "data_year_title")
DEFAULT_CLUSTERS = 5
MAX_ITERATIONS = 20


def area_profiles(curated: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Long-form standardised profiles: geographic_area, dsrip_region, feature, z."""
    v = F.col("rate_percent_num")
    known = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    # One text key per feature; NULL parts get a marker so that NULL stays a value of its own.
    feature = F.concat_ws(
        "\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in FEATURE_COLUMNS]
    )
    cells = (
        rollup_eligible(curated, labels)
        .where(known)
        .groupBy("geographic_area", feature.alias("feature"))
        .agg(F.avg(v).alias("value"), F.min("dsrip_region").alias("dsrip_region"))
    )
    scale = (
        cells.groupBy("feature")
        .agg(
            F.avg("value").alias("_mean"),
            F.stddev_pop("value").alias("_sd"),
            F.count(F.lit(1)).alias("_areas"),
        )
        .where((F.col("_areas") >= F.lit(2)) & (F.col("_sd") > F.lit(0.0)))
    )
    return cells.join(scale, "feature").select(
        "geographic_area",
        "dsrip_region",
        "feature",
        F.try_divide(F.col("value") - F.col("_mean"), F.col("_sd")).alias("z"),
    )


def _distances(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Mean squared difference per (area, cluster) over shared features."""
    d = F.col("z") - F.col("c")
    return (
        profiles.join(centres, "feature")
        .groupBy("geographic_area", "cluster_id")
        .agg(F.avg(d * d).alias("distance"), F.count(F.lit(1)).alias("features_used"))
    )


def _nearest(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Each area's nearest centre; ties go to the lower cluster id."""
    best = F.min(F.struct("distance", "cluster_id", "features_used"))
    return (
        _distances(profiles, centres)
        .groupBy("geographic_area")
        .agg(best.alias("_b"))
        .select(
            "geographic_area",
            F.col("_b.cluster_id").alias("cluster_id"),
            F.col("_b.distance").alias("distance_to_centre"),
            F.col("_b.features_used").alias("features_used"),
        )
    )


def _centres_of(profiles: DataFrame, members: DataFrame) -> DataFrame:
    return (
        profiles.join(bounded_broadcast(members.select("geographic_area", "cluster_id")), "geographic_area")
        .groupBy("cluster_id", "feature")
        .agg(F.avg("z").alias("c"))
    )


def _initial_centres(profiles: DataFrame, k: int) -> DataFrame:
    """Farthest-first traversal: each next centre is the area farthest from those chosen."""
    sizes = profiles.groupBy("geographic_area").agg(F.count(F.lit(1)).alias("_n"))
    first = sizes.orderBy(F.desc("_n"), F.asc("geographic_area")).limit(1)
    chosen = first.select("geographic_area", F.lit(0).alias("cluster_id")).checkpoint()
    for i in range(1, k):
        centres = _centres_of(profiles, chosen)
        nearest = _nearest(profiles, centres).join(chosen, "geographic_area", "left_anti")
        pick = nearest.orderBy(F.desc("distance_to_centre"), F.asc("geographic_area")).limit(1)
        if pick.isEmpty():
            break
        chosen = chosen.unionByName(
            pick.select("geographic_area", F.lit(i).alias("cluster_id"))
        ).checkpoint()
    return _centres_of(profiles, chosen)


def county_profile_clusters(
    curated: DataFrame,
    k: int = DEFAULT_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    labels: Labels = DEFAULT_LABELS,
) -> DataFrame:
    """One row per area: its cluster, the cluster's size its distance to the centre, and
    whether the clusters had settled when ``max_iterations`` ended the rounds."""
    work_root(curated.sparkSession)  # makes sure a checkpoint folder is set
    profiles = area_profiles(curated, labels).checkpoint()
    centres = _initial_centres(profiles, k).checkpoint()
    assigned = _nearest(profiles, centres).checkpoint()
    rounds, converged = 0, False
    while not converged and rounds < max_iterations:
        rounds += 1
        centres = _centres_of(profiles, assigned).checkpoint()
        moved = _nearest(profiles, centres).checkpoint()
        changed = moved.join(assigned, ["geographic_area", "cluster_id"], "left_anti")
        assigned = moved
        converged = changed.isEmpty()
    regions = profiles.groupBy("geographic_area").agg(F.min("dsrip_region").alias("dsrip_region"))
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        assigned.join(regions, "geographic_area")
        .join(sizes, "cluster_id")
        .select(
            "geographic_area",
            "dsrip_region",
            "cluster_id",
            "cluster_size",
            "features_used",
            "distance_to_centre",
            F.lit(rounds).alias("iterations"),
            F.lit(converged).alias("converged"),
        )
    )
