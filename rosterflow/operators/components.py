"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rosterflow.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``'s representative node.

    Each iteration merges every node into its lowest-hash neighbour, until no edges remain. This
    removes a constant fraction of the nodes regardless of graph topology, so long chains converge
    in few iterations. Fully contracted components drop out immediately.
    """
    edges = materialize(edges.filter(col("a") != col("b")), "edges")
    merge_maps = []
    while not (merge_maps and edges.isEmpty()):
        # Use each seed twice: a high-degree node first adopts the lowest hash in its neighbourhood,
        # then absorbs the neighbours whose hashes were lower than its original one.
        merge_maps.append(
            materialize(_find_merge_targets(edges, seed=len(merge_maps) // 2), "merges")
        )
        edges = materialize(contract_edges(edges, merge_maps[-1]), "edges")

    labels = merge_maps.pop().withColumnRenamed("target", "component")
    for merge_map in reversed(merge_maps):
        propagated = merge_map.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = propagated.select(
            "node", coalesce("component", "target").alias("component")
        )
    return materialize(labels, "components")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("lower_end"),
        )
        .groupBy("node")
        .agg(F.min("lower_end")["name"].alias("target"))
    )


def contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace each ``node`` with its ``target``, dropping self-loops and duplicate edges.

    Both sides of each join are plain shuffles, so adaptive query execution can split the skewed
    partitions of high-degree nodes.
    """
    for endpoint in ("a", "b"):
        joined = edges.join(merge_map.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
