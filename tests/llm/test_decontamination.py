"""Tests for benchmark decontamination. All benchmark items and the typos in their copies are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from civicframe.llm.cgk import Folded, embed, case_folding_table
from civicframe.llm.decontamination import (
    ItemIndex,
    find_best_match,
    drop_contaminated,
    find_contamination,
)
from civicframe.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    make_invalid_utf8_document,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, get_final_plan, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"


def compute_edit_distances(item, text, anywhere):
    """Return the last row of the Levenshtein distance matrix.

    Each entry is the distance from `item` to a prefix of `text` or, if `anywhere` is true,
    to the closest substring ending at that position.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def add_typos(text, n_edits, rng):
    for _ in range(n_edits):
        position, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(
            [("q", 0), ("q", 1), ("", 1)]
        )
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


@given(st.text("abñ", min_size=1, max_size=80), st.text("abñ", max_size=120))
def test_best_match_has_minimum_edit_distance(item, text):
    distance, start, end = find_best_match(item, text)
    assert (
        distance
        == min(compute_edit_distances(item, text, anywhere=True))
        == compute_edit_distances(item, text[start:end], anywhere=False)[-1]
    )


def test_cgk_walks_resynchronize_after_insertion():
    text = prose(0, 12)
    folded = Folded.of(
        [text, text[:3] + "q" + text[3:], prose(1, 12)], case_folding_table()
    )
    embeddings = np.array(
        [embed(folded.symbols(), folded.starts, walk)[0] for walk in range(200)]
    )
    edited_distance, unrelated_distance = np.median(
        (embeddings[:, :, 1:] != embeddings[:, :, :1]).sum(axis=1), axis=0
    )
    assert edited_distance < 10 and unrelated_distance > 30


def test_edited_copies_meet_target_recall_without_false_positives():
    rng = random.Random(0)
    items = [prose(seed, 14 + seed % 40) for seed in range(300)]
    index = ItemIndex(range(300), items, max_edit_rate=0.15, recall=0.98)
    for edit_rate, min_matches, max_matches in [
        (0, 300, 300),
        (0.05, 299, 300),
        (0.15, 290, 300),
        (0.5, 0, 0),
    ]:
        copies = [add_typos(item, int(edit_rate * len(item)), rng) for item in items]
        texts = [f"{prose(1001, 5)} {copy} {prose(1002, 5)}" for copy in copies]
        matches_per_text = index.matches(pa.array(texts)).to_pylist()
        assert min_matches <= sum(map(len, matches_per_text)) <= max_matches
        assert all(
            match["item_id"] == item_id
            for item_id, matches in enumerate(matches_per_text)
            for match in matches
        )
        for item, text, matches in zip(items[:10], texts, matches_per_text):
            assert all(
                match["distance"]
                == min(compute_edit_distances(item, text, anywhere=True))
                for match in matches
            )


@pytest.mark.parametrize(
    "item", ["benchmark", "what is two plus two", prose(0, 20).replace(" ", "")]
)
@pytest.mark.parametrize("n_others", [0, 200])
def test_item_with_few_words_meets_target_recall_alone_and_with_other_items(
    item, n_others
):
    rng = random.Random(0)
    items = [item, *[prose(seed + 1, 40) for seed in range(n_others)]]
    index = ItemIndex(range(len(items)), items, max_edit_rate=0.15, recall=0.98)
    texts = [
        f"{prose(1001, 5)} {add_typos(item, int(0.15 * len(item)), rng)} la"
        for _ in range(300)
    ]
    assert sum(map(len, index.matches(pa.array(texts)).to_pylist())) >= 290


@pytest.mark.parametrize("n_words", [8, 11, 15])
def test_short_item_meets_target_recall_among_long_items(n_words):
    rng, item = random.Random(0), prose(0, n_words)
    items = [item, *[prose(seed + 1, 40) for seed in range(200)]]
    index = ItemIndex(range(len(items)), items, max_edit_rate=0.15, recall=0.98)
    texts = [
        f"{prose(1001, 5)} {add_typos(item, int(0.15 * len(item)), rng)} la"
        for _ in range(1000)
    ]
    assert sum(map(len, index.matches(pa.array(texts)).to_pylist())) >= 980
    assert len({table.walk for table in index.tables}) == len(index.tables)


def test_very_long_item_is_indexed_without_truncation():
    item = prose(0, 8000)
    index = ItemIndex([0], [item], max_edit_rate=0.15, recall=0.98)
    matches_per_text = index.matches(pa.array([item[3000:], item[:3000]])).to_pylist()
    assert [
        [match["distance"] for match in matches] for matches in matches_per_text
    ] == [[3000], []]


@pytest.mark.parametrize("block_chars", [2**20, 300])
def test_handles_edge_case_documents_and_items(spark, block_chars):
    item = prose(0, 30)
    other_item = prose(1, 30)
    long_text = prose(2, 100_000)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "Zq, xq"),
        (7, "春眠不覺曉"),
    ]
    noisy_item = item.upper().replace(" ", "!! ")
    rows = [
        (1, f"«{noisy_item}»"),
        (2, f"{long_text} {other_item}"),
        (None, other_item[:50] + other_item[51:]),
        (3, "a zq xq"),
        (3, "a zq xq"),
    ]
    rows += [
        (3, "詩曰春眠不覺曉也"),
        (4, None),
        (5, ""),
        (6, item[:100]),
        (7, item[100:]),
        (8, (item[:40] + " ") * 3000),
    ]
    documents_df = with_conflicting_columns(
        documents(spark, rows), "matches", "item_id"
    )
    result_df = find_contamination(
        documents_df, spark.createDataFrame(items, ITEM_SCHEMA), block_chars=block_chars
    )
    expected = (
        [(1, item_id, 0, 1, len(noisy_item) + 1) for item_id in (1, 2)]
        + [(3, 6, 0, 2, 7)] * 2
        + [(3, 7, 0, 2, 7)]
    )
    expected += [
        (2, None, 0, len(long_text) + 1, len(long_text) + 1 + len(other_item)),
        (None, None, 1, 0, len(other_item) - 1),
    ]
    expected += [(doc_id, *[None] * 4) for doc_id in range(4, 9)]
    assert_rows_equal(result_df.selectExpr("doc_id", "inline_outer(matches)"), expected)
    assert_columns_preserved(result_df)


def test_keeps_clean_documents_without_shuffle(spark):
    documents_df = documents(spark, [prose(0, 30), prose(1, 30), None])
    benchmark_df = spark.createDataFrame([(1, prose(0, 20))], ITEM_SCHEMA)
    clean_df = drop_contaminated(
        documents_df.union(make_invalid_utf8_document(spark, prose(0, 30))),
        benchmark_df,
    )
    assert_rows_equal(clean_df, collect_rows(documents_df)[1:])
    assert "Exchange" not in get_final_plan(clean_df)


def test_handles_empty_inputs(spark):
    assert_rows_equal(
        find_contamination(
            documents(spark, ["text"]), spark.createDataFrame([], ITEM_SCHEMA)
        ),
        [(0, "text", [])],
    )
    assert (
        collect_rows(
            find_contamination(
                documents(spark, []), spark.createDataFrame([(1, "text")], ITEM_SCHEMA)
            )
        )
        == []
    )


def test_full_dataset_flags_all_exact_copies_without_false_positives(spark, data):
    def normalize_text(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    items = {
        row["item_id"]: normalize_text(row["text"]) for row in data.rows("benchmark")
    }
    texts = {row["doc_id"]: row["text"] for row in data.rows("documents")}
    result_rows = benchmark_contamination(spark, data.path).collect()
    assert len(result_rows) == len(texts) and any(
        row.contaminated for row in result_rows
    )
    for row in result_rows:
        text = normalize_text(texts[row.doc_id])
        assert row.n_items >= sum(item in text for item in items.values() if item)
        if row.contaminated:
            item, passage = items[row.item_id], normalize_text(
                texts[row.doc_id][row.match_start : row.match_end]
            )
            assert (
                row.edit_distance
                == compute_edit_distances(item, passage, anywhere=False)[-1]
                <= 0.15 * len(item)
            )
