"""Tests for the edit-distance join, graph traversals and nearest-neighbour search."""

import random
from itertools import pairwise

import numpy as np
import pytest

from civicframe.operators.fuzzy import candidate_pairs, find_fuzzy_matches
from civicframe.operators.graph import breadth_first_search, connected_components
from civicframe.operators.neighbours import nearest_neighbours
from civicframe.workspace import materialize
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_rows_equal, group_rows_by, collect_rows

LETTERS = "abñ\N{DECIDUOUS TREE}"


def add_typos(text, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("max_distance", [1, 2])
def test_fuzzy_join_finds_all_matches_for_any_string_length(spark, max_distance):
    rng = random.Random(0)
    originals = [
        "".join(rng.choices(LETTERS, k=length)) for length in [*range(60), 300]
    ] + ["a" * 40]
    left, right = ({add_typos(text, rng) for text in originals * 4} for _ in range(2))
    distances = {(a, b): edit_distance(a, b) for a in left for b in right}
    dfs = [
        spark.createDataFrame(
            [(text,) for text in [*texts, *texts, None]], "text string"
        )
        for texts in (left, right)
    ]
    expected = [
        (*pair, distance)
        for pair, distance in distances.items()
        if 0 < distance <= max_distance
    ]
    assert_rows_equal(find_fuzzy_matches(*dfs, max_distance), expected)


def test_fuzzy_join_finds_all_matches_when_every_key_is_split(spark, monkeypatch):
    monkeypatch.setattr("civicframe.operators.fuzzy._PAIRS_PER_TEXT", 0)
    rng = random.Random(1)
    originals = ["".join(rng.choices(LETTERS, k=length)) for length in range(8, 40)]
    texts = {add_typos(text, rng) for text in originals * 5}
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    pairs = [(a, b, edit_distance(a, b)) for a in texts for b in texts]
    assert_rows_equal(
        find_fuzzy_matches(df, df), [pair for pair in pairs if pair[2] in (1, 2)]
    )


@pytest.mark.parametrize("n_labels", [5000, 20_000])
def test_candidate_pairs_are_bounded_with_long_common_prefix(spark, n_labels):
    prefix = "disposicion final en relleno sanitario numero "
    labels = spark.range(n_labels).selectExpr(
        f"concat('{prefix}', left(md5(string(id)), 14))"
    )
    assert candidate_pairs(labels, labels, 2, materialize).count() < 20 * n_labels


def test_bfs_selects_smallest_parent_and_handles_cycles(spark):
    pairs = [(1, 3), (2, 3), (2, 3), (3, 1), (3, 4), (4, 4), (4, 5), (2, 5), (8, 9)]
    edges = spark.createDataFrame(pairs, "source int, target int")
    visited = breadth_first_search(
        edges, spark.createDataFrame([(1,), (2,), (2,)], "id int")
    )
    assert_rows_equal(
        visited, [(1, None, 0), (2, None, 0), (3, 1, 1), (5, 2, 1), (4, 3, 2)]
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(500)]
    star = [(node, 1000) for node in range(1001, 1100)]
    components = connected_components(
        spark.createDataFrame([*chain, *star, (7, 7)], "source int, target int")
    )
    members = [
        sorted(node for node, _ in rows)
        for rows in group_rows_by(collect_rows(components), 1).values()
    ]
    assert sorted(members) == [list(range(501)), list(range(1000, 1100))]


def test_connected_components_merge_across_partitions(spark):
    nodes = random.Random(0).sample(range(600), 600)
    chains = [nodes[:400], nodes[400:]]
    edges = spark.createDataFrame(
        [pair for chain in chains for pair in pairwise(chain)], "source int, target int"
    )
    components = connected_components(edges.repartition(8), edges_per_task=50)
    assert_rows_equal(
        components, [(node, min(chain)) for chain in chains for node in chain]
    )


def make_points_df(spark, vectors):
    rows = [
        (point_id, list(range(len(vector))), vector)
        for point_id, vector in enumerate(np.asarray(vectors).tolist())
    ]
    return spark.createDataFrame(
        rows, "id bigint, axes array<int>, values array<double>"
    )


@pytest.mark.parametrize("n_dimensions", [8, 24])
def test_knn_has_high_recall_with_many_duplicate_points(spark, n_dimensions):
    vectors = np.random.default_rng(0).dirichlet(np.full(n_dimensions, 5.0), 30_000)
    vectors[::3] = vectors[0]
    neighbours = (
        nearest_neighbours(make_points_df(spark, vectors), 5)
        .toPandas()
        .sort_values(["id", "place"])
    )
    distances = neighbours.distance.to_numpy().reshape(len(vectors), 5)
    assert not distances[::3].any()
    sample_indices = range(1, len(vectors), 90)
    exact_kth_distances = [
        np.sort(np.linalg.norm(vectors - vectors[index], axis=1))[5]
        for index in sample_indices
    ]
    assert (
        np.mean(distances[sample_indices].T <= np.add(exact_kth_distances, 1e-9)) >= 0.9
    )


def test_knn_on_small_input_returns_all_other_points_and_breaks_ties_by_id(spark):
    expected = [
        (0, 1, 1, 0.5),
        (0, 2, 2, 1.0),
        (1, 1, 0, 0.5),
        (1, 2, 2, 0.5),
        (2, 1, 1, 0.5),
        (2, 2, 0, 1.0),
    ]
    assert_rows_equal(
        nearest_neighbours(make_points_df(spark, [[0.0], [0.5], [1.0]]), 5), expected
    )
    assert_rows_equal(nearest_neighbours(make_points_df(spark, [[1.0]]), 5), [])
