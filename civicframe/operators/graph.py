"""Graph traversals over an edge table with the columns ``source`` and ``target``.

Each step is materialized to shared storage to truncate lineage, so losing an executor recomputes at most one step.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from civicframe.workspace import materialize, temporary_tables

_LEVELS_PER_UNION = 12


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``parent`` and ``depth`` for every node reachable from the single-column ``start_nodes``.

    ``parent`` is the smallest predecessor at the previous depth, or null for a start node.
    """
    with temporary_tables() as checkpoint:
        edges = checkpoint(edges.select("source", "target").distinct())
        roots = (
            start_nodes.toDF("node")
            .distinct()
            .withColumn("parent", lit(None).cast(edges.schema["source"].dataType))
        )
        visited = frontier = checkpoint(roots.withColumn("depth", lit(0)))
        for depth in count(1):
            frontier = checkpoint(
                edges.join(
                    frontier.select(col("node").alias("source")), "source", "left_semi"
                )
                .groupBy(col("target").alias("node"))
                .agg(F.min("source").alias("parent"), lit(depth).alias("depth"))
                .join(visited.select("node"), "node", "left_anti")
            )
            if frontier.isEmpty():
                return materialize(visited)
            visited = visited.union(frontier)
            if depth % _LEVELS_PER_UNION == 0:
                visited = checkpoint(visited.hint("rebalance"))


def connected_components(edges: DataFrame, edges_per_task: int = 100_000) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for every node with an edge to another node.

    Edges are undirected. Two steps alternate until every component is a star centered on its smallest node
    (Kiveris et al., 2014): edges are hash-partitioned by their larger endpoint and each partition is contracted to
    stars, then pointer jumping links every node to its grandparent. Edges are also contracted map-side before each
    shuffle to avoid skew from high-degree nodes. Even long chains converge in a few iterations.
    """
    links = edges.filter(col("source") != col("target")).select(
        col("source").alias("node"), col("target").alias("component")
    )
    with temporary_tables() as checkpoint:
        links = checkpoint(_contract_batches(links))
        partition_id = pmod(xxhash64("node"), lit(links.count() // edges_per_task + 1))
        while True:
            stars = checkpoint(
                links.withColumn("share", partition_id)
                .groupBy("share")
                .applyInArrow(_contract_to_stars, links.schema)
            )
            nodes = stars.union(stars.select("component", "component").distinct())
            if nodes.groupBy("node").count().filter(col("count") > 1).isEmpty():
                return materialize(nodes)
            parents = checkpoint(
                stars.groupBy("node").agg(F.min("component")).toDF("component", "above")
            )
            with_grandparents = stars.join(parents, "component", "left")
            links = _contract_batches(
                with_grandparents.select(
                    "node", coalesce("above", "component").alias("component")
                )
            )


def local_connected_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node of an in-memory graph with 0-based node ids."""
    parents = np.arange(n_nodes)
    while (is_unmerged := parents[sources] != parents[targets]).any():
        sources = parents[sources[is_unmerged]]
        targets = parents[targets[is_unmerged]]
        np.minimum.at(
            parents, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Replace ``links`` with edges that point each node directly to the smallest node in its component."""
    endpoints = np.concatenate(
        [links["node"].to_numpy(), links["component"].to_numpy()]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = local_connected_components(len(nodes), *node_indices.reshape(2, -1))
    is_leaf = roots != np.arange(len(nodes))
    return pa.table(
        [nodes[is_leaf], nodes[roots[is_leaf]]],
        schema=links.select(["node", "component"]).schema,
    )


def _contract_batches(links: DataFrame) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _contract_to_stars(pa.table(batch)).to_batches()

    return links.mapInArrow(contract, links.schema)
