import math

import numpy as np
import pytest

from civicframe.llm.embeddings import RandomProjections, link_embeddings
from civicframe.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    assert_columns_preserved,
    label_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, group_rows_by, collect_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def brute_force(rows):
    valid_rows = [
        (i, label, len(vector), np.array(vector) / np.linalg.norm(vector))
        for i, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    ]
    edges = []
    for group in group_rows_by(valid_rows, 1, 2).values():
        indices, _, _, unit_vectors = map(np.array, zip(*group))
        edges += indices[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
        ].tolist()
    ids = [row[0] for row in rows]
    n_links = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return [
        (*row, row[0] == row[2])
        for row in zip(ids, n_links, label_connected_components(len(rows), edges, ids))
    ]


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def make_unit_vectors(n_vectors, rng):
    vectors = rng.normal(size=(n_vectors, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_lsh_meets_target_recall_at_threshold_and_prunes_unrelated_pairs(recall):
    rng = np.random.default_rng(0)
    projections = RandomProjections(recall=recall)
    left_vectors = make_unit_vectors(2000, rng)
    right_vectors = make_vectors_at_cosine(left_vectors, 0.98, rng)
    candidates = (
        projections.collisions(left_vectors, right_vectors)
        >= projections.min_collisions
    )
    shares_cell = (
        projections.cells(left_vectors, 16) == projections.cells(right_vectors, 16)
    ).any(axis=1)
    assert (candidates.diagonal() & shares_cell).mean() >= recall - 0.002
    assert candidates.sum() - candidates.trace() < 20


@pytest.mark.parametrize("cell_size", [40, 1024])
def test_clusters_chains_and_duplicates_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(1)
    base_vectors = make_unit_vectors(150, rng)
    neighbors = make_vectors_at_cosine(
        base_vectors, rng.uniform(0.975, 0.99, (150, 1)), rng
    )
    dense_cluster = make_vectors_at_cosine(base_vectors[[0] * 250], 0.99, rng)
    vectors = np.vstack(
        [
            base_vectors,
            neighbors,
            make_vectors_at_cosine(neighbors, 0.985, rng),
            dense_cluster,
            dense_cluster[:30],
            base_vectors[[1] * 40],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors.tolist())
    ]
    result_df = link_embeddings(
        spark.createDataFrame(rows, SCHEMA), cell_size=cell_size
    )
    assert_rows_equal(result_df.select(RESULT_COLUMNS), brute_force(rows))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [5.0, 0.1], 1),
        (None, [1.0, 0.0], 1),
        (32, [-1.0, 0.0], 1),
    ]
    rows += [(None, [0.0, 1.0], 1), (40, [1.0] * 20_000, 1), (41, [2.0] * 20_000, 1)]
    extreme_rows = [(50, [1e300, 1e300], 3), (51, [1e-300, 1e-300], 3)]
    result_df = link_embeddings(
        with_conflicting_columns(
            spark.createDataFrame(rows + extreme_rows, SCHEMA), "digest", "kept"
        )
    )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS),
        [*brute_force(rows), (50, 1, 50, True), (51, 1, 50, False)],
    )
    assert_columns_preserved(result_df)


def test_empty_input_returns_empty_result(spark):
    assert collect_rows(link_embeddings(spark.createDataFrame([], SCHEMA))) == []


def test_full_dataset_matches_brute_force(spark, data):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in data.rows("embeddings")
    ]
    assert_rows_equal(embedding_duplicates(spark, data.path), brute_force(rows))
