"""Deduplicate blocks of lines against earlier documents by aligning pairs of overlapping documents."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    btrim,
    col,
    element_at,
    flatten,
    get,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from civicframe.functions.arrays import let
from civicframe.llm.arrays import lengths_to_offsets, hash_integers
from civicframe.llm.rows import (
    DOCUMENT_KEY,
    left_join_results,
    select_with_document_key,
    document_key_columns,
    unique_column_name,
    text_or_empty,
)
from civicframe.llm.spans import extract_gaps, merge_spans, total_length
from civicframe.workspace import Materializer, materialize, temporary_tables

_PARTNER_KEY = ["partner_id", "partner_hash"]


def remove_common_blocks(docs: DataFrame, min_block_chars: int = 50) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document from ``text``, and add ``n_lines_removed``.

    Lines are split on line feeds, trimmed and compared by a 64-bit hash. Blank lines are ignored for matching, but are
    removed with a block that contains them. A block is a run of lines that are consecutive in both documents. It is
    removed only if it has at least ``min_block_chars`` characters, so short coincidental matches are kept. A *window*
    is the shortest run of that size that starts or ends at a given line. A block is covered by the windows within it,
    so each document is aligned, by patience diff, with its *partners*: the first document containing each of its
    windows. Moved or repeated blocks that the alignment misses are matched window by window. Every duplicate block is
    therefore removed, however often it was copied and wherever its individual lines first occurred.

    Documents are compared with their partners' original text, before any removal. Null text stays null. Rows with the
    same id are not compared, and repeats within one text do not count as duplicates. Null ids sort last.
    Empty input produces empty output. Added columns overwrite existing columns of the same name.
    """
    with temporary_tables() as keep:
        fingerprints = keep(
            select_with_document_key(
                docs, lines=_line_fingerprints(text_or_empty())
            ).dropDuplicates(DOCUMENT_KEY)
        )
        pairs = keep(_find_candidate_pairs(fingerprints, min_block_chars, keep))
        blocks = materialize(_find_common_blocks(pairs, fingerprints, min_block_chars))
    blocks_col = unique_column_name(docs, "_blocks")
    with_blocks = left_join_results(
        docs, blocks.withColumnRenamed("blocks", blocks_col), document_key_columns()
    )
    text = when(col(blocks_col).isNull(), col("text")).otherwise(
        _remove_line_blocks(col("text"), col(blocks_col))
    )
    return with_blocks.withColumns(
        {"text": text, "n_lines_removed": total_length(col(blocks_col))}
    ).drop(blocks_col)


def patience_alignment(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Align two sequences by patience diff and return the matching index pairs in order.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence of items that
    occur once on each side is matched, and the process repeats on the gaps. If no item is unique, first occurrences
    are used instead.
    """
    aligned = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_stop, right_start, right_stop = gaps.pop()
        while (
            left_start < left_stop
            and right_start < right_stop
            and left[left_start] == right[right_start]
        ):
            aligned.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_stop
            and right_start < right_stop
            and left[left_stop - 1] == right[right_stop - 1]
        ):
            left_stop = left_stop - 1
            right_stop = right_stop - 1
            aligned.append((left_stop, right_stop))
        if left_start == left_stop or right_start == right_stop:
            continue
        left_index, right_index = _index_positions(
            left, left_start, left_stop
        ), _index_positions(right, right_start, right_stop)
        common = [
            (left_pos, right_index[item])
            for item, left_pos in left_index.items()
            if item in right_index
        ]
        unique = [
            (left_pos, right_pos)
            for left_pos, right_pos in common
            if len(left_pos) == len(right_pos) == 1
        ]
        if anchors := _longest_increasing_subsequence(
            [(left_pos[0], right_pos[0]) for left_pos, right_pos in unique or common]
        ):
            aligned += anchors
            gap_bounds = pairwise(
                [(left_start - 1, right_start - 1), *anchors, (left_stop, right_stop)]
            )
            gaps += [
                (before[0] + 1, after[0], before[1] + 1, after[1])
                for before, after in gap_bounds
            ]
    return sorted(aligned)


def _index_positions(
    items: Sequence[int], start: int, stop: int
) -> dict[int, list[int]]:
    positions = {}
    for position in range(start, stop):
        positions.setdefault(items[position], []).append(position)
    return positions


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting with back-pointers."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], chains[pile + 1 : pile + 2] = [pair[1]], [
            (pair, chains[pile])
        ]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _line_fingerprints(text: Column) -> Column:
    """Return the ``number``, ``hash`` and ``n_chars`` of each non-blank line."""

    def fingerprint_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            F.length(line).alias("n_chars"),
        )

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return F.filter(transform(trimmed, fingerprint_line), lambda line: line.n_chars > 0)


def _windows(
    hashes: np.ndarray,
    n_chars: np.ndarray,
    doc_offsets: np.ndarray,
    min_block_chars: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's first index, last index and hash, for concatenated documents split at ``doc_offsets``."""
    positions = np.arange(len(hashes))
    char_offsets = lengths_to_offsets(n_chars)
    n_lines = np.diff(doc_offsets)
    forward_ends = np.maximum(
        np.searchsorted(char_offsets, char_offsets[:-1] + min_block_chars) - 1,
        positions,
    )
    backward_starts = np.minimum(
        np.searchsorted(char_offsets, char_offsets[1:] - min_block_chars, "right") - 1,
        positions,
    )
    forward_mask = forward_ends < doc_offsets[1:].repeat(n_lines)
    # Backward windows cover short lines at the end of a block, which its forward windows may miss.
    backward_mask = (backward_starts >= doc_offsets[:-1].repeat(n_lines)) & (
        forward_ends[backward_starts] != positions
    )
    starts = np.append(positions[forward_mask], backward_starts[backward_mask])
    ends = np.append(forward_ends[forward_mask], positions[backward_mask])
    window_hashes = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    for step in range((ends - starts).max(initial=0) + 1):
        active = active[starts[active] + step <= ends[active]]
        window_hashes[active] = hash_integers(
            window_hashes[active] ^ hashes[starts[active] + step]
        ).view(np.int64)
    return starts, ends, window_hashes


def _find_candidate_pairs(
    fingerprints: DataFrame, min_block_chars: int, keep: Materializer
) -> DataFrame:
    """Pair each document with its partners, giving the inclusive index range (``part``) to align on each side.

    Each line yields at most two windows and each window has one partner, so the pair count is linear in the line
    count. The ranges span only the windows attributed to that partner, which avoids aligning a long compilation in
    full against each of its many sources.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, hashes, n_chars = (
                field.to_numpy() for field in batch["lines"].flatten().flatten()
            )
            doc_offsets = lengths_to_offsets(batch["lines"].value_lengths().to_numpy())
            starts, ends, window_hashes = _windows(
                hashes, n_chars, doc_offsets, min_block_chars
            )
            rows = np.searchsorted(doc_offsets, starts, "right") - 1
            fields = [
                window_hashes,
                (starts - doc_offsets[rows]).astype(np.int32),
                (ends - starts).astype(np.int32),
            ]
            doc_keys = batch.select(DOCUMENT_KEY).take(rows).columns
            yield pa.record_batch(
                [*doc_keys, *fields], [*DOCUMENT_KEY, "hash", "place", "n_after"]
            )

    windows = fingerprints.mapInArrow(
        extract_windows,
        "doc_id bigint, text_hash bigint, hash bigint, place int, n_after int",
    )
    first_occurrence = F.min(struct(*DOCUMENT_KEY, "place")).alias("first")
    shared_windows = (
        windows.groupBy("hash")
        .agg(first_occurrence, F.max("doc_id").alias("last_id"))
        .filter("first.doc_id < last_id")
    )
    duplicates = windows.join(keep(shared_windows.drop("last_id")), "hash").filter(
        "first.doc_id < doc_id"
    )

    ranges = [
        F.array(F.min(start_col), F.max(col(start_col) + col("n_after")))
        for start_col in ("place", "first.place")
    ]
    partner_key = [
        col(f"first.{field}").alias(name)
        for field, name in zip(DOCUMENT_KEY, _PARTNER_KEY)
    ]
    return (
        duplicates.groupBy(*DOCUMENT_KEY, *partner_key)
        .agg(*ranges)
        .toDF(*DOCUMENT_KEY, *_PARTNER_KEY, "part", "partner_part")
    )


def _find_common_blocks(
    pairs: DataFrame, fingerprints: DataFrame, min_block_chars: int
) -> DataFrame:
    """Return each document's ``blocks`` to remove, as sorted, disjoint ranges of line numbers."""

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for row, (lines, partner_lines) in enumerate(
                zip(batch["lines"], batch["partner_lines"])
            ):
                fields = [field.to_pylist() for field in lines.values.flatten()]
                blocks += [
                    (row, *block)
                    for block in _find_blocks_to_remove(
                        *fields, partner_lines.as_py(), min_block_chars
                    )
                ]
            rows, starts, ends = map(
                pa.array, np.array(blocks, np.int32).reshape(-1, 3).T
            )
            yield batch.select(DOCUMENT_KEY).take(rows).append_column(
                "start", starts
            ).append_column("end", ends)

    def slice_lines(lines_col: str, range_col: str) -> Column:
        first = get(range_col, 0)
        last = get(range_col, 1)
        return _slice_by_index(col(lines_col), first + 1, last - first + 1)

    partners = fingerprints.select(*DOCUMENT_KEY, "lines.hash").toDF(
        *_PARTNER_KEY, "partner_lines"
    )
    with_partner = pairs.join(partners, _PARTNER_KEY).withColumn(
        "partner_lines", slice_lines("partner_lines", "partner_part")
    )
    paired_lines = with_partner.join(fingerprints, DOCUMENT_KEY).withColumn(
        "lines", slice_lines("lines", "part")
    )
    return merge_spans(
        paired_lines.mapInArrow(
            align_pairs, "doc_id bigint, text_hash bigint, start int, end int"
        ),
        "blocks",
    )


def _find_blocks_to_remove(
    line_numbers: list[int],
    hashes: list[int],
    n_chars: list[int],
    partner_hashes: list[int],
    min_block_chars: int,
) -> Iterator[tuple[int, int]]:
    unmatched = set(range(len(hashes)))
    alignment = enumerate(patience_alignment(hashes, partner_hashes))
    for _, block in groupby(
        alignment, lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0])
    ):
        positions = [position for _, (position, _) in block]
        if sum(n_chars[position] for position in positions) >= min_block_chars:
            unmatched.difference_update(positions)
            yield line_numbers[positions[0]], line_numbers[positions[-1]] + 1
    # An alignment uses the partner's lines once and in order, so it misses blocks that were moved or repeated.
    if not {hashes[position] for position in unmatched}.isdisjoint(partner_hashes):
        for first, last in _find_common_windows(
            hashes, n_chars, partner_hashes, min_block_chars
        ):
            if not unmatched.isdisjoint(range(first, last + 1)):
                yield line_numbers[first], line_numbers[last] + 1


def _find_common_windows(
    hashes: list[int],
    n_chars: list[int],
    partner_hashes: list[int],
    min_block_chars: int,
) -> Iterator[tuple[int, int]]:
    """Return the first and last index of each window that also occurs in the partner."""
    length_by_hash = dict(zip(hashes, n_chars))
    all_hashes = hashes + partner_hashes
    # A line found only in the partner cannot be in a common window, so its length does not matter.
    all_lengths = [
        length_by_hash.get(line_hash, min_block_chars) for line_hash in all_hashes
    ]
    doc_offsets = [0, len(hashes), len(all_hashes)]
    starts, ends, window_hashes = _windows(
        np.array(all_hashes),
        np.array(all_lengths),
        np.array(doc_offsets),
        min_block_chars,
    )
    in_document = starts < len(hashes)
    is_common = in_document & np.isin(window_hashes, window_hashes[~in_document])
    return zip(starts[is_common].tolist(), ends[is_common].tolist())


def _slice_by_index(array: Column, start: Column, length: Column) -> Column:
    """Slice an array by element lookup, since the cost of ``slice`` grows with the whole array, not the slice."""
    return transform(
        array_repeat(start, length),
        lambda first, offset: element_at(array, first + offset),
    )


def _remove_line_blocks(text: Column, blocks: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        return flatten(
            extract_gaps(
                blocks,
                size(lines),
                lambda start, length: _slice_by_index(lines, start, length),
            )
        )

    return array_join(let(split(text, "\n"), get_remaining_lines), "\n")
