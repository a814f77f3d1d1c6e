"""Connected components by randomised contraction.

Each iteration finds a node's lowest-hash neighbour and that neighbour's lowest-hash neighbour, then merges
the node into whichever has the lower hash. This collapses a star or clique in one iteration and shrinks any
other component by a constant factor, so even a path of n edges needs O(log n) iterations (based on Boegeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020). Each iteration consists of
aggregations and lookups, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from feedmend.operators.joins import lookup
from feedmend.sources.scratch import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of ``edges``, whose endpoints are the long columns ``a`` and ``b``.

    Returns ``node`` and ``component``, an arbitrary representative node of the same component. Nodes
    with only self-loops are excluded.
    """
    edges = scratch_table(_normalize_edges(edges))
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(scratch_table(_find_merge_targets(edges, seed=len(merges))))
        edges = scratch_table(
            _normalize_edges(
                _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
            )
        )
    labels = merges.pop()
    for merge in reversed(merges):
        labels = _relabel(merge, "component", labels)
    return scratch_table(labels) if merges else labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``component`` that each ``node`` is merged into."""
    hashes = {name: xxhash64(name, lit(seed)) for name in ("neighbour", "beyond")}
    symmetric_edges = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    hops = symmetric_edges.groupBy("node").agg(
        min_by("neighbour", hashes["neighbour"]).alias("neighbour")
    )
    target = when(hashes["neighbour"] < hashes["beyond"], col("neighbour")).otherwise(
        col("beyond")
    )
    return lookup(hops, hops.toDF("neighbour", "beyond"), ["neighbour"]).select(
        "node", target.alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = lookup(df, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")
