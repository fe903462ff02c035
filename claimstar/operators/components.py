"""Connected components by randomised contraction.

Each iteration merges every node into its lowest-hash neighbour and drops the resulting self-loops. The graph shrinks
by a constant factor per iteration regardless of its shape, so even a very long chain converges in a logarithmic
number of iterations, and fully contracted components need no further work. See Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from claimstar.operators.joins import lookup_join
from claimstar.sources.scratch import release_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, a representative node id. `edges` holds non-null ids `a` and `b`."""
    edges = materialize(edges.select("a", "b"), "edges")
    merge_maps = []
    while not merge_maps or not edges.isEmpty():
        merge_maps.append(
            materialize(_min_hash_neighbours(edges, seed=len(merge_maps)), "merges")
        )
        previous = edges
        edges = materialize(_contract_edges(edges, merge_maps[-1]), "edges")
        release_materialized(previous)
    release_materialized(edges)

    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        joined = lookup_join(
            merge_map, labels.toDF("component", "final"), ["component"], "left"
        )
        resolved = joined.selectExpr("node", "coalesce(final, component) AS component")
        previous = labels
        labels = materialize(resolved, "labels")
        release_materialized(previous, merge_map)
    return labels


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    hashes = [xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b")]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hashes[0] <= hashes[1], col("a")).otherwise(col("b")).alias("neighbour"),
        least(*hashes).alias("hash"),
    )
    return candidates.groupBy("node").agg(
        min_by("neighbour", "hash").alias("component")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Relabel edges with their merged node ids, then drop self-loops and duplicates."""
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = lookup_join(
            relabelled,
            merge_map.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            key_source=edges,
        )
    remaining_edges = relabelled.where("new_a != new_b")
    return remaining_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
