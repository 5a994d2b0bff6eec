"""Shortest paths and connected components, implemented as iterative joins.

Each iteration is materialized to shared storage. This truncates the lineage, so plans stay small
and losing an executor costs at most the current iteration.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import dedup_keep_first
from quarterbook.core.storage import (
    observe_count,
    materialize,
    materialize_unless_empty,
)


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, hops_per_iteration: int = 4
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    ``edges`` are directed from ``node`` to ``target``, and ``sources`` has a ``node`` column. Ties
    go to the lowest source. Uses breadth-first search, expanding only the previous frontier.
    """
    edges = materialize(edges.select("node", "target").distinct())
    frontier = sources.select("node", F.col("node").alias("source"))
    visited = frontier.withColumn("hops", F.lit(0))
    for depth in count(0, hops_per_iteration):
        levels = []
        for hops in range(depth + 1, depth + hops_per_iteration + 1):
            frontier = (
                frontier.join(edges, "node")
                .groupBy(F.col("target").alias("node"))
                .agg(F.min("source").alias("source"))
            )
            levels.append(frontier.withColumn("hops", F.lit(hops)))
        nearest = dedup_keep_first(
            reduce(DataFrame.union, levels), ["node"], ["hops", "source"]
        )
        is_last_level = F.col("hops") == hops
        unvisited, get_frontier_size = observe_count(
            nearest.join(visited, "node", "anti"), where=is_last_level
        )
        newly_visited = materialize(unvisited)
        visited = visited.union(newly_visited)
        if not get_frontier_size():
            return visited
        frontier = newly_visited.filter(is_last_level).drop("hops")


def label_local_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node, indexed from 0, with the lowest index in its connected component."""
    parent = np.arange(num_nodes)
    while (edges[:, 0] != edges[:, 1]).any():
        # Union-find: link each edge's higher endpoint to the lower one, then compress the paths.
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    return parent


def _assign_representatives(graph: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash node it is connected to within a batch of edges.

    Batch size is bounded, so no task has to hold all the edges of a high-degree node in memory.
    """

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.column_stack(
                [column.to_numpy() for column in batch.columns]
            ).reshape(-1, 2)
            nodes_by_hash, node_indices = np.unique(
                endpoints, axis=0, return_inverse=True
            )
            roots = label_local_components(
                node_indices.reshape(-1, 2), len(nodes_by_hash)
            )
            hashes, nodes = nodes_by_hash.T
            yield pa.record_batch(
                {"node": nodes, "hash": hashes[roots], "name": nodes[roots]}
            )

    hashed_edges = graph.selectExpr(
        f"xxhash64(a, {seed})", "a", f"xxhash64(b, {seed})", "b"
    )
    return (
        hashed_edges.mapInArrow(label_batches, "node long, hash long, name long")
        .groupBy("node")
        .agg(F.min_by("name", "hash").alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each integer ``node`` linked by the edges (``a``, ``b``).

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to a
    connected representative with a low hash, and the graph of representatives is contracted in turn.
    The number of iterations is logarithmic even for a single long chain. Labels are arbitrary.
    """

    def normalize_edges(raw_edges: DataFrame) -> DataFrame:
        ordered = raw_edges.selectExpr(
            "bigint(least(a, b)) as a", "bigint(greatest(a, b)) as b"
        )
        return ordered.filter("a != b").distinct()

    graph = materialize_unless_empty(normalize_edges(edges))
    mappings = []
    while graph is not None:
        mapping = materialize(_assign_representatives(graph, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint, other_endpoint in ("ab", "ba"):
            graph = lookup_join(
                graph,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                spread_by=[other_endpoint],
            )
        graph = materialize_unless_empty(
            normalize_edges(graph.selectExpr("new_a as a", "new_b as b"))
        )
    if not mappings:
        return normalize_edges(edges).toDF("node", "component").limit(0)
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(
            mapping, final_labels, ["component"], spread_by=["node"], bounded_by=mapping
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels
