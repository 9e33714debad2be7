"""Connected components of a distributed edge list.

Alternating star operations: every node points its larger neighbours, then its smaller ones, to
the least node it knows. Each round is a grouped minimum and a join, so that a node with millions
of edges is pre-aggregated and its join can be split; a round's edges are written to shared
storage before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_lake.llm.storage import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Edges with the least of the node and its listed neighbours."""
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return edges.join(least, "node")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.where("node <> other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge to another one.

    ``edges`` has two columns of one orderable type, in either direction; repeated edges, loops
    and edges with a null end change nothing. ``component`` is the smallest node that edges lead
    to. Without edges the result is empty.
    """
    a, b = edges.columns
    edges = _distinct_edges(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).dropna())
    edges, before = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select("other", "other").distinct()
            )
        before = state
        both = edges.union(edges.select("other", "node"))
        larger = _distinct_edges(
            _towards_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        )
        smaller = _towards_least(larger)
        edges = stored(
            _distinct_edges(
                smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            ),
            "edges",
        )
