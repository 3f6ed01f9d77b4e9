import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from civicframe.llm import jaccard
from civicframe.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    compute_signatures,
    cluster_near_duplicates,
)
from civicframe.llm.queries import jaccard_components
from tests.llm.corpus import (
    WORDS,
    assert_columns_preserved,
    documents,
    label_connected_components,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows


def brute_force(rows, shingle_size, threshold_pct):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = re.findall(
            "[^\x20\x09-\x0d]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    candidates = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    overlaps = {(a, b): len(shingle_sets[a] & shingle_sets[b]) for a, b in candidates}
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            label_connected_components(len(rows), edges, ids),
        )
    )


def mutate_words(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices(WORDS, k=rng.randrange(2))
    return " ".join(words)


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sets_at_threshold_share_signature_after_size_filter(percent):
    rng = np.random.default_rng(0)
    similarity = SimilarityConfig(3, percent)
    for _ in range(1500):
        n_union = int(rng.choice([3, 12, 60, 400]) * rng.random()) + 1
        tokens = np.sort(rng.integers(2**64, size=n_union, dtype=np.uint64))
        classes = rng.choice([1, 2, 3], n_union, p=rng.dirichlet([0.2, 1, 1]))
        # Worst case: the tokens that the two sets do not share sort first.
        order = (
            np.lexsort((tokens, classes))
            if rng.random() < 0.5
            else rng.permutation(n_union)
        )
        token_sides = np.full(n_union, -1)
        unshared = order[: n_union - similarity.least_overlap(n_union)]
        token_sides[unshared] = rng.random(len(unshared)) < rng.choice([0, 0.5])
        eligible_signatures = []
        for side in (0, 1):
            signatures, max_sizes = compute_signatures(
                tokens[token_sides != side], classes[token_sides != side], similarity
            )
            eligible_signatures.append(
                set(signatures[max_sizes >= np.count_nonzero(token_sides != 1 - side)])
            )
        assert eligible_signatures[0] & eligible_signatures[1]


def test_edge_cases_match_brute_force(spark):
    twelve_words = " ".join("abcdefghijkl")
    long_text = prose(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, " "),
        (5, "One two"),
        (6, "one\x0bTWO "),
        (7, "É a"),
        (8, "é a"),
    ]
    rows += [
        (10, twelve_words),
        (11, twelve_words[:-2]),
        (12, twelve_words[4:]),
        (13, "a\xa0b c"),
        (14, "a a a a"),
        (15, "a a a"),
    ]
    rows += [
        (21, long_text),
        (20, long_text + " more"),
        (None, long_text),
        (None, prose(2, 9)),
        (None, None),
    ]
    rows += [(30, prose(3, 50))] * 2 + [
        (30, twelve_words),
        (31, prose(3, 50)),
        (1, None),
    ]
    df = with_conflicting_columns(documents(spark, rows), "component_id", "digest")
    result = cluster_near_duplicates(df, SimilarityConfig(3, 90))
    assert_rows_equal(
        result.select("doc_id", "n_shingles", "component_id"), brute_force(rows, 3, 90)
    )
    assert_columns_preserved(result)


@pytest.mark.parametrize("similarity", [SimilarityConfig(3, 90), SimilarityConfig()])
def test_chains_and_dense_clusters_near_threshold_match_brute_force(spark, similarity):
    rng, texts = random.Random(0), []
    for seed, n_words in enumerate([12, 40, 90, 200]):
        texts += [
            mutate_words(prose(seed, n_words), rng.randrange(1, 5), rng)
            for _ in range(150)
        ]
        for _ in range(40):
            texts.append(mutate_words(texts[-1], 1, rng))
    rng.shuffle(texts)
    result = cluster_near_duplicates(documents(spark, texts), similarity).drop("text")
    assert_rows_equal(
        result,
        brute_force(
            list(enumerate(texts)), similarity.shingle_words, similarity.percent
        ),
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    texts = [f"{prose(0, 100)} {i}" for i in range(3000)]
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, texts))
        .groupBy("component_id")
        .count(),
        [(0, 3000)],
    )
    assert sum(pair_counts) < 2 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = prose(0, 100)
    rows = [
        (3, text),
        (2, text + " x"),
        (2, text + " x"),
        (None, text),
        (4, None),
        (5, ""),
        (6, prose(1, 100)),
    ]
    df = with_conflicting_columns(documents(spark, rows), "_copy", "_doc_id")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(2,), (4,), (5,), (6,)])


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(cluster_near_duplicates(documents(spark, []))) == []


def test_full_dataset_matches_brute_force(spark, data):
    rows = [(row["doc_id"], row["text"]) for row in data.rows("documents")]
    assert_rows_equal(jaccard_components(spark, data.path), brute_force(rows, 3, 90))
