"""Approximate nearest neighbours of every point in a table.

Points are sorted along several Z-order curves, each with a different random rotation and shift, and are compared
only within small windows of each curve. Nearby points are close together on many curves. The work per curve is
linear in the number of points regardless of skew: dense clusters and duplicate points span more windows but never
increase the window size (based on Zhang, Li and Jestes, 2012).
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, lit, row_number, xxhash64

from civicframe.workspace import materialize, temporary_tables

_POINT_COLUMNS = ["id", "axes", "values"]
_MAX_AXES = 12
# Axis indices wrap modulo this limit when computing curve positions. Distances still use the original axes.
_MAX_DIRECTIONS = 1024
_CURVES_PER_PASS = 12
# Recall is about 95% when this fraction of the neighbours has been found on only one curve.
_MAX_SINGLE_HIT_RATIO = 0.12


def nearest_neighbours(points: DataFrame, k: int, window_size: int = 256) -> DataFrame:
    """Return each point's ``k`` approximate nearest neighbours as ``id``, ``place``, ``peer`` and ``distance``.

    ``points`` must have a unique ``id`` (bigint) and a sparse vector with a norm of at most 1, given as zero-based
    indices in ``axes`` and their ``values``. It is scanned more than once. Distances are exact Euclidean distances,
    with ties broken by the smaller id. Curves are added until few neighbours have been found only once, which
    indicates that few have been missed. Higher-dimensional data needs more curves.
    """
    # Add these points to every window so that even a small one gives each point k candidates.
    fallback_points = (
        points.select(*_POINT_COLUMNS).orderBy("id").limit(k + 1).toArrow()
    )
    n_dims = min(
        (points.agg(F.max(array_max("axes"))).first()[0] or 0) + 1, _MAX_DIRECTIONS
    )
    top_k = None
    with temporary_tables() as materialize_temp:
        for first_curve in count(step=_CURVES_PER_PASS):
            projected = _project_onto_curves(
                points, range(first_curve, first_curve + _CURVES_PER_PASS), n_dims
            )
            sorted_points = projected.orderBy("curve", "position", xxhash64("id"))
            hits = _nearest_in_windows(
                sorted_points, k, window_size, fallback_points
            ).withColumn("n_met", lit(1))
            top_k = materialize_temp(
                _keep_nearest(
                    hits if top_k is None else hits.union(top_k.select(*hits.columns)),
                    k,
                )
            )
            # Equidistant points are interchangeable, so they count as one neighbour.
            by_distance = top_k.groupBy("id", "distance").agg(
                F.sum("n_met").alias("n_met")
            )
            single_hit_ratio = (
                by_distance.agg(avg((col("n_met") == 1).cast("int"))).first()[0] or 0
            )
            if single_hit_ratio <= _MAX_SINGLE_HIT_RATIO:
                return materialize(top_k.select("id", "place", "peer", "distance"))


def _keep_nearest(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates and keep the ``k`` nearest per point. Each point has at most ``k`` rows per curve."""
    return (
        candidates.repartition("id")
        .groupBy("id", "peer")
        .agg(F.min("distance").alias("distance"), F.sum("n_met").alias("n_met"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("id").orderBy("distance", "peer")),
        )
        .filter(col("place") <= k)
    )


def _project_onto_curves(points: DataFrame, curves: range, n_dims: int) -> DataFrame:
    """Return one row per point and ``curve``, with the Z-order code of its transformed coordinates as ``position``."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, axes, values = _entries(batch)
            vectors = np.zeros((len(batch), n_dims))
            np.add.at(vectors, (rows, axes % n_dims), values)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            n_axes = min(vectors.shape[1], _MAX_AXES)
            for curve in curves:
                rng = np.random.default_rng(curve)
                rotation, _ = np.linalg.qr(rng.normal(size=(vectors.shape[1], n_axes)))
                unit_coords = (
                    vectors @ rotation + rng.uniform(1.001, 2.999, n_axes)
                ) / 4
                coord_bytes = (
                    (unit_coords * 2**32)
                    .astype(">u4")
                    .view(np.uint8)
                    .reshape(len(batch), n_axes, 4)
                )
                interleaved = np.packbits(
                    np.unpackbits(coord_bytes, axis=2).transpose(0, 2, 1)
                )
                position = pa.Array.from_buffers(
                    pa.binary(4 * n_axes), len(batch), [None, pa.py_buffer(interleaved)]
                )
                yield batch.append_column(
                    "curve", pa.repeat(curve, len(batch))
                ).append_column("position", position.cast(pa.binary()))

    schema = "id bigint, axes array<int>, values array<double>, curve bigint, position binary"
    return points.select(*_POINT_COLUMNS).mapInArrow(project_batches, schema)


def _entries(points: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """Convert sparse vectors to coordinate (COO) format: row indices, axis indices and values."""
    columns = (
        pc.list_parent_indices(points["axes"]),
        pc.list_flatten(points["axes"]),
        pc.list_flatten(points["values"]),
    )
    return [column.to_numpy() for column in columns]


def _shared_axes_matrix(points: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense matrix over the axes used by multiple points, and each point's squared norm on the other axes."""
    rows, axes, values = _entries(points)
    _, axis_idx, axis_counts = np.unique(axes, return_inverse=True, return_counts=True)
    is_shared = axis_counts[axis_idx] > 1
    matrix = np.zeros((len(points), np.count_nonzero(axis_counts > 1)))
    matrix[rows[is_shared], np.cumsum(axis_counts > 1)[axis_idx[is_shared]] - 1] = (
        values[is_shared]
    )
    return matrix, np.bincount(rows[~is_shared], values[~is_shared] ** 2, len(points))


def _nearest_in_windows(
    sorted_points: DataFrame, k: int, window_size: int, fallback_points: pa.Table
) -> DataFrame:
    """For each point and curve, find the ``k`` nearest among the surrounding window and the fallback points."""

    def find_nearest(ids: np.ndarray, window_points: pa.Table) -> pa.RecordBatch:
        candidates = pa.concat_tables(
            [window_points, fallback_points.cast(window_points.schema)]
        )
        peer_ids, first_idx = np.unique(candidates["id"].to_numpy(), return_index=True)
        rows, (vectors, unshared_sq) = np.searchsorted(
            peer_ids, ids
        ), _shared_axes_matrix(candidates.take(first_idx))
        # Centre on a point in the window to keep the dot products numerically stable for very close points.
        centred = vectors - vectors[rows[0]]
        distance_scores = (
            (centred**2).sum(axis=1) + unshared_sq - 2 * centred[rows] @ centred.T
        )
        distance_scores[ids[:, None] == peer_ids] = np.inf
        n_neighbours = min(k, len(peer_ids) - 1)
        top_k = np.argpartition(distance_scores, n_neighbours, axis=1)[:, :n_neighbours]
        dist_sq = (
            ((vectors[rows, None] - vectors[top_k]) ** 2).sum(axis=2)
            + unshared_sq[rows, None]
            + unshared_sq[top_k]
        )
        return pa.record_batch(
            {
                "id": ids.repeat(n_neighbours),
                "peer": peer_ids[top_k].ravel(),
                "distance": np.sqrt(dist_sq).ravel(),
            }
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), window_size):
                window_points = batch[
                    max(start - window_size // 2, 0) : start
                    + window_size
                    + window_size // 2
                ]
                yield find_nearest(
                    batch["id"][start : start + window_size].to_numpy(),
                    pa.table(window_points),
                )

    return sorted_points.select(*_POINT_COLUMNS).mapInArrow(
        search_batches, "id bigint, peer bigint, distance double"
    )
