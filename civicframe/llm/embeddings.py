"""Find near-duplicate embeddings by collision counting on sorted random projections (based on Huang et al., 2015).

Similar unit vectors have similar projections. Each vector queries a window around itself in many sorted projections
and counts its collisions with every other vector. Cosine similarity is computed only for candidate pairs that reach a
minimum collision count, chosen so that a pair at the threshold reaches it with the target probability.

To distribute the work, the vectors of a large label are first partitioned into LSH buckets (*cells*) by the signs of
additional projections. Enough independent hash *tables* are used that a similar pair is likely to share a cell in at
least one; the pair is counted only in the first such table. An oversized cell is split into slices, and each pair of
slices forms a *tile*. A tile emits one link count and one edge per vector, which avoids materializing every pair in a
cluster of near-duplicates.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from civicframe.llm.rows import left_join_results
from civicframe.operators.graph import connected_components, local_connected_components
from civicframe.workspace import Materializer, materialize, temporary_tables

_WINDOW_DEVIATIONS = 1.5
_PAIRS_PER_BATCH = 4096
_CELL_KEY = ["label", "n_dimensions", "table", "cell"]


@dataclass(frozen=True)
class RandomProjections:
    """Random projection LSH that finds pairs at the cosine ``threshold`` with probability at least ``recall``.

    Recall is higher for more similar pairs.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    n_projections: int = 40
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                "Threshold and recall must lie between 0 and 1, and projections number 1 to 255."
            )

    @property
    def half_window(self) -> float:
        """Half-width of the collision window.

        The difference between two vectors' projections is normally distributed, with a standard deviation equal to
        their Euclidean distance.
        """
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """Highest collision count cutoff that uses at most half of the false negative budget, ``1 - recall``."""
        n = self.n_projections
        p_collision = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        cdf = accumulate(
            math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
            for k in range(n)
        )
        return sum(probability <= (1 - self.recall) / 2 for probability in cdf)

    def n_tables(self, n_signs: int) -> int:
        """Return the minimum number of hash tables that stays within the other half of the false negative budget."""
        p_miss = 1 - (1 - math.acos(self.threshold) / math.pi) ** n_signs
        return math.ceil(math.log((1 - self.recall) / 2, p_miss)) if n_signs else 1

    def cells(self, vectors: np.ndarray, n_signs: int) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        shape = self.n_tables(n_signs), vectors.shape[1], n_signs
        signs = vectors @ np.random.default_rng([self.seed, 0]).normal(size=shape) > 0
        return (signs @ 2 ** np.arange(n_signs)).T

    def collisions(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Count the projections in which each unit vector falls within each query's window."""
        directions = np.random.default_rng([self.seed, 1]).normal(
            size=(self.n_projections, vectors.shape[1])
        )
        counts = np.zeros((len(queries), len(vectors)), np.uint8)
        ranks = np.empty(len(vectors), np.min_scalar_type(len(vectors)))
        for centres, values in zip(directions @ queries.T, directions @ vectors.T):
            order = np.argsort(values)
            ranks[order] = np.arange(len(vectors))
            bounds = np.searchsorted(
                values[order], [centres - self.half_window, centres + self.half_window]
            )
            start, end = bounds.astype(ranks.dtype)[:, :, None]
            # Unsigned subtraction wraps ranks below the window to large values, so one comparison checks both bounds.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts


def link_embeddings(
    df: DataFrame,
    projections: RandomProjections = RandomProjections(),
    cell_size: int = 1024,
) -> DataFrame:
    """Link rows that have the same ``label`` and a near-duplicate ``embedding``.

    Every link is verified by cosine similarity in double precision, so there are no false positives. Adds ``n_links``,
    the number of other rows linked directly; ``component_id``, the minimum ``vec_id`` in the row's connected
    component; and ``kept``, whether ``component_id`` equals the row's own ``vec_id``.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions never link. Identical vectors always do, including duplicate rows. A row
    with a null id links like any other; if its component has no id, its ``component_id`` is null and it is kept.
    Empty input returns an empty DataFrame. Existing columns with the output names are replaced.
    """
    vector = col("embedding").cast("array<double>")
    digest = unhex(sha2(to_json(struct("label", vector.alias("vector"))), 224))
    valid_df = df.filter(col("label").isNotNull() & _is_finite_nonzero(vector))
    with temporary_tables() as materialize_temp:
        duplicate_groups = valid_df.groupBy(
            digest.alias("digest"), "label", vector.alias("vector")
        )
        nodes_df = materialize_temp(
            duplicate_groups.agg(
                count("*").alias("n_copies"),
                F.min("vec_id").cast("bigint").alias("first_id"),
            ).withColumns(
                {"node": monotonically_increasing_id(), "n_dimensions": size("vector")}
            )
        )
        links_df = materialize_temp(
            _link_within_tiles(
                _assign_tiles(nodes_df, projections, cell_size, materialize_temp),
                projections,
            )
        )
        components_df = connected_components(
            links_df.select(col("node").alias("source"), "target")
        )
        linked_df = materialize_temp(
            nodes_df.drop("vector")
            .join(
                links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(components_df, "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        component_ids_df = materialize_temp(
            linked_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
        )
        n_links = (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links")
        results_df = materialize(
            linked_df.join(component_ids_df, "component").select(
                "digest", n_links, "component_id"
            )
        )
    defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "vec_id"),
    }
    joined_df = left_join_results(df, results_df, {"digest": digest}).withColumns(
        defaults
    )
    return joined_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_tiles(
    nodes_df: DataFrame,
    projections: RandomProjections,
    cell_size: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Explode each node to one row per assigned tile, with its ``slice`` and its ``cells`` in all hash tables."""

    @arrow_udf("array<bigint>")
    def compute_cells(vectors: pa.Array, n_signs: pa.Array) -> pa.Array:
        shapes = np.column_stack([pc.list_value_length(vectors), n_signs])
        cells_by_row = {}
        for shape in np.unique(shapes, axis=0):
            row_indices = np.flatnonzero((shapes == shape).all(axis=1))
            cells_by_row.update(
                zip(
                    row_indices,
                    projections.cells(
                        _to_scaled_matrix(vectors.take(row_indices)), int(shape[1])
                    ),
                )
            )
        return pa.array(
            [cells_by_row[row_idx] for row_idx in range(len(vectors))],
            pa.list_(pa.int64()),
        )

    n_signs = greatest(ceil(log2(count("*") / cell_size)), lit(0)).alias("n_signs")
    sign_counts_df = materialize_temp(nodes_df.groupBy("label").agg(n_signs))
    hashed_df = materialize_temp(
        nodes_df.drop("digest")
        .join(sign_counts_df, "label")
        .withColumn("cells", compute_cells("vector", "n_signs"))
    )
    exploded_df = hashed_df.select("*", posexplode("cells").alias("table", "cell"))
    slice_counts_df = exploded_df.groupBy(*_CELL_KEY).agg(
        ceil(count("*") / (2 * cell_size)).alias("n_slices")
    )
    n_slices = coalesce("n_slices", lit(1))
    return (
        exploded_df.join(
            materialize_temp(slice_counts_df.filter(col("n_slices") > 1)),
            _CELL_KEY,
            "left",
        )
        .withColumn("slice", pmod(xxhash64("node"), n_slices))
        .withColumn("other_slice", explode(sequence(lit(0), n_slices - 1)))
        .withColumn(
            "tile",
            least("slice", "other_slice") * n_slices + greatest("slice", "other_slice"),
        )
        .select(
            *_CELL_KEY,
            "tile",
            "slice",
            "other_slice",
            "node",
            "n_copies",
            "vector",
            "cells"
        )
    )


def _link_within_tiles(
    tiles_df: DataFrame, projections: RandomProjections
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its local ``n_links`` and component representative (``target``)."""

    def link_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_similar_pairs(tile, projections)
        nodes = tile["node"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.bincount(left, n_copies[right], len(tile)) + np.bincount(
            right, n_copies[left], len(tile)
        )
        targets = nodes[local_connected_components(len(tile), left, right)]
        return pa.table(
            {"node": nodes, "n_links": n_links.astype(np.int64), "target": targets}
        ).filter(n_links > 0)

    return tiles_df.groupBy(*_CELL_KEY, "tile").applyInArrow(
        link_tile, "node bigint, n_links bigint, target bigint"
    )


def _find_similar_pairs(
    tile: pa.Table, projections: RandomProjections
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of the tile's distinct similar pairs, skipping pairs that share a cell in an earlier table."""
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    slices = tile["slice"].to_numpy()
    other_slices = tile["other_slice"].to_numpy()
    query_indices = np.flatnonzero(slices <= other_slices)
    search_indices = np.flatnonzero(slices >= other_slices)
    unit_vectors = vectors / norms[:, None]
    is_candidate = (
        projections.collisions(
            unit_vectors[query_indices], unit_vectors[search_indices]
        )
        >= projections.min_collisions
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if slices[0] == other_slices[0] else is_candidate
    )
    left = query_indices[rows]
    right = search_indices[columns]
    for cells in (
        pc.list_flatten(tile["cells"])
        .to_numpy()
        .reshape(len(tile), -1)
        .T[: tile["table"][0].as_py()]
    ):
        in_different_cells = cells[left] != cells[right]
        left = left[in_different_cells]
        right = right[in_different_cells]
    dot_products = np.empty(len(left))
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        dot_products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    is_similar = dot_products / (norms[left] * norms[right]) >= projections.threshold
    return left[is_similar], right[is_similar]
