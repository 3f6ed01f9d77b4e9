import hashlib
import math
import random
import re
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicframe.llm import repeats
from civicframe.llm.induced_sort import PADDING, sorted_suffixes
from civicframe.llm.queries import repeated_passages
from civicframe.llm.repeats import remove_duplicate_substrings
from civicframe.llm.spill import BucketQueue, Scratch
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows


def brute_force(rows, min_bytes):
    """Yield the document ID, encoded text, removed spans and remaining bytes for each row."""
    encoded_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_substring = {}
    for doc_id, data in sorted(encoded_docs):
        for start in range(len(data) - min_bytes + 1):
            first_doc_by_substring.setdefault(data[start : start + min_bytes], doc_id)
    for (original_id, _), (doc_id, data) in zip(rows, encoded_docs):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if first_doc_by_substring[data[start : start + min_bytes]] < doc_id:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield original_id, data, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(result, rows, min_bytes=50):
    actual = result.select("doc_id", "removed.start", "removed.end", "kept")
    expected = brute_force(rows, min_bytes)
    assert_rows_equal(
        actual,
        [
            (doc_id, [s for s, _ in spans], [e for _, e in spans], remaining)
            for doc_id, _, spans, remaining in expected
        ],
    )


@settings(max_examples=120, deadline=None, derandomize=True)
@given(
    st.one_of(st.binary(max_size=200), st.text("ab\0", max_size=200).map(str.encode)),
    st.integers(1, 4),
    st.sampled_from([3, 50]),
    st.sampled_from([512, 8192, 2**25]),
)
def test_suffix_and_lcp_arrays_are_correct_for_any_memory_limit(
    tmp_path_factory, chunk, n_repeats, max_lcp, memory_bytes
):
    text = chunk * n_repeats
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_array = [0] + [
        min(len(commonprefix([text[i:], text[j:]])), max_lcp)
        for i, j in pairwise(suffix_array)
    ]
    with Scratch(f"{tmp_path_factory.getbasetemp()}/spill", memory_bytes) as scratch:
        blocks = sorted_suffixes(
            np.frombuffer(text + bytes(PADDING), np.uint8), max_lcp, scratch
        )
        assert [entry for block in blocks for entry in zip(*block)] == list(
            zip(suffix_array, lcp_array)
        )


def test_suffix_array_exceeding_memory_limit_spills_to_disk(tmp_path):
    text = prose(0, 150_000).encode()
    n_sorted = 0
    last_suffix = b"\xff"
    padded = np.frombuffer(text + bytes(PADDING), np.uint8)
    tracemalloc.start()
    with Scratch(f"{tmp_path}/spill", 2**18) as scratch:
        scratch.block_length = 4096
        for positions, _ in sorted_suffixes(padded, 50, scratch):
            assert last_suffix >= (last_suffix := text[positions[-1] :][:100])
            n_sorted += len(positions)
        assert any(tmp_path.glob("*/*"))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_sorted == len(text) and peak_bytes < 6 * len(text)
    assert not any(tmp_path.iterdir())


def test_bucket_queue_preserves_order_across_spills(tmp_path):
    with Scratch(f"{tmp_path}/spill", 16) as scratch:
        queue = BucketQueue(scratch)
        for value in range(10):
            queue.push(value % 2, np.array([value]), in_front=value == 8)
        assert [
            np.concatenate(list(queue.pop(bucket))).tolist() for bucket in (0, 1)
        ] == [[8, 0, 2, 4, 6], [1, 3, 5, 7, 9]]


def test_edge_cases_match_brute_force(spark):
    passage = prose(1, 60)
    long_text = prose(2, 30_000)
    digits = "".join(map(str, range(100, 140)))
    rows = [
        (5, f"{prose(3, 9)} {passage}"),
        (9, f"{passage}|{passage}"),
        (-2, passage[:70]),
        (None, passage),
    ]
    rows += [
        (10, None),
        (11, ""),
        (12, digits),
        (13, digits[:49]),
        (14, digits[:50]),
        (15, digits[:50] + digits[60:]),
    ]
    rows += [(20, prose(4, 30))] * 2 + [
        (20, prose(4, 30) + passage),
        (None, prose(5, 30)),
        (None, prose(5, 30)),
    ]
    rows += [
        (30, long_text),
        (31, long_text[:70_000] + "#" + long_text[70_000:]),
        (32, "é" * 5000),
        (33, "è" + "é" * 3000 + "ê"),
    ]
    # A substring split across two earlier documents is not a duplicate.
    rows += [
        (40, "x" * 30),
        (41, "y" * 30),
        (42, "x" * 30 + "y" * 30),
        (43, "ab\0" * 40),
        (44, "\0ab" * 17),
    ]
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows), "removed", "kept", "home")
    )
    assert_matches_brute_force(result, rows)
    assert_columns_preserved(result)


@pytest.mark.parametrize("min_bytes", [8, 21])
def test_heavy_overlap_matches_brute_force_when_shards_spill(spark, min_bytes):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(["ab", "a", "ñ"], k=150))) for i in range(60)]
    assert_matches_brute_force(
        remove_duplicate_substrings(
            documents(spark, rows), min_bytes, memory_bytes=2**15
        ),
        rows,
        min_bytes,
    )


def test_segment_count_is_bounded_for_duplicate_ids(spark, monkeypatch):
    original_cut, segment_counts = repeats._cut, []

    def split_and_count(*args):
        segment_counts.append((segments := original_cut(*args)).count())
        return segments

    monkeypatch.setattr(repeats, "_cut", split_and_count)
    rows = [(1, prose(0, 40))] * 200 + [
        (None, f"{i} {prose(0, 40)}") for i in range(200)
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, rows)), rows
    )
    assert sum(segment_counts) < 3 * len(rows)


def test_frequent_anchors_missed_by_sampling_are_streamed(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(repeats, "_SAMPLE_BYTES", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [(i, f"{prose(i + 1, i % 9)} {prose(0, 40)}") for i in range(300)]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, rows), memory_bytes=2**15), rows
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_duplicate_substrings(documents(spark, []))) == []


def test_full_dataset_matches_brute_force(spark, data):
    rows = [(row["doc_id"], row["text"]) for row in data.rows("documents")]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, spans, remaining in brute_force(rows, 50)
    ]
    assert_rows_equal(repeated_passages(spark, data.path), expected)
