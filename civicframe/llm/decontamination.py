"""Detect benchmark contamination in documents, including reformatted or lightly edited items.

Items and documents are hashed with CGK random walks and bit sampling (see :mod:`civicframe.llm.cgk`). A hash collision
identifies an item-sized candidate window in the document, which is verified by exact edit distance. The benchmark is
indexed in blocks of bounded size. Each block is broadcast and matched against every document partition, so the
documents are not shuffled for matching.
"""

from collections.abc import Iterator, Sequence
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from civicframe.llm.arrays import lengths_to_offsets, batch_slices, concat_ranges
from civicframe.llm.cgk import (
    HASH_MULTIPLIER,
    WALK_STEPS,
    Folded,
    embed,
    case_folding_table,
    sampled_keys,
)
from civicframe.llm.rows import (
    DOCUMENT_KEY,
    left_join_results,
    select_with_document_key,
    document_key_columns,
    unique_column_name,
    valid_utf8_text,
)
from civicframe.workspace import materialize, temporary_tables

_MATCHES_SCHEMA = "array<struct<item_id: bigint, distance: int, start: int, end: int>>"
_CHARS_PER_BATCH = 2**18
_WALKS_PER_BATCH = 2**16
_N_TRIALS = 1000
_TRIAL_CHARS = 1024
_MAX_WALKS = 16
_SHORT_ITEM_WORDS = 8
_LONG_WORD_CHARS = 16
_BAND_CHARS = (80, 160, 320, 640)
_NEAR_MIN_FACTOR = 1.1
_NGRAM_SIZE = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.15,
    recall: float = 0.98,
    block_chars: int = 2 * 2**20,
    column: str = "matches",
) -> DataFrame:
    """Add a ``matches`` column with the best match of each ``benchmark`` item (``item_id``, ``text``) found in the text.

    Both sides are lowercased, and runs of non-alphanumeric characters are collapsed to one space. An item matches if
    its edit distance to a substring of the document is at most ``max_edit_rate`` times the item's length. Each match
    has ``item_id``, ``distance``, and ``start`` and exclusive ``end`` offsets in code points of the original text.

    There are no false positives, and an unedited item that starts at a word boundary is always found. Random walks
    are added until the target ``recall`` is reached on copies of the items with the maximum number of edits at random
    positions; recall is higher for fewer edits. Within each length band, the shortest items and those with the fewest
    words must reach the target separately, so that the average cannot mask low recall on them.

    Texts and items that are null, empty or contain no words never match. Items are deduplicated by id and text; a null
    id is reported as null. A benchmark larger than ``block_chars`` requires one pass over the documents per block.
    Empty input returns an empty DataFrame. An existing column with the output name is replaced.
    """
    if not (0 <= max_edit_rate < 1 and 0 < recall < 1):
        raise ValueError("The edit rate and the recall must be shares below 1.")
    with temporary_tables() as materialize_temp:
        items = materialize_temp(
            benchmark.select(
                col("item_id").cast("bigint"), valid_utf8_text().alias("text")
            ).distinct()
        )
        n_blocks = (
            items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
        ) // block_chars + 1

        def match_block(block: int) -> Column:
            block_items = items.filter(
                pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
            ).toArrow()
            block_items = block_items.sort_by(
                [("text", "ascending"), ("item_id", "ascending")]
            ).to_pydict()
            index = ItemIndex(
                block_items["item_id"], block_items["text"], max_edit_rate, recall
            )
            return arrow_udf(lambda texts: index.matches(texts), _MATCHES_SCHEMA)(
                valid_utf8_text()
            )

        if n_blocks == 1:
            return docs.withColumn(column, sort_array(match_block(0)))
        block_matches = [
            materialize_temp(
                select_with_document_key(docs, match=explode(match_block(block)))
            )
            for block in range(n_blocks)
        ]
        matches_df = (
            reduce(DataFrame.union, block_matches)
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_set("match").alias(column))
        )
        joined_df = left_join_results(
            docs, materialize(matches_df), document_key_columns()
        )
    return joined_df.withColumn(column, sort_array(coalesce(column, array())))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the other rows unchanged."""
    matches_col = unique_column_name(docs, "_matches")
    return (
        find_contamination(docs, benchmark, column=matches_col, **kwargs)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


class _RandomWalk(NamedTuple):
    """Parameters of a random walk that starts at every word, or at every position if ``everywhere`` is set."""

    seed: int
    n_steps: int
    everywhere: bool


class _KeyTable(NamedTuple):
    """Sorted hash ``keys`` of one walk over a set of items, with each key's start position in ``places``."""

    walk: _RandomWalk
    keys: np.ndarray
    places: np.ndarray


class ItemIndex:
    """Hash index over a block of benchmark items, with enough random walks to reach the target recall."""

    def __init__(
        self,
        ids: Sequence[int | None],
        texts: Sequence[str],
        max_edit_rate: float,
        recall: float,
    ):
        self.ids = ids
        self.max_edit_rate = max_edit_rate
        self.folding = case_folding_table()
        self.items = Folded.of(texts, self.folding)
        self.lengths = self.items.ends - self.items.starts
        self.max_edits = self._edits_allowed(self.lengths)
        # Two hash bitmaps filter out most keys and most windows with one lookup each.
        self.shift = 32 - min(len(self.items.codes).bit_length() + 6, 26)
        self.has_key, self.has_gram = np.zeros((2, 2**32 >> self.shift), bool)
        self.has_gram[
            self._grams(
                self.items, self.items.starts, self.lengths, np.arange(len(texts))
            )
        ] = True
        n_words = np.bincount(
            self.items.text_at(self.items.walk_starts()), minlength=len(texts)
        )
        few_words_mask = n_words < np.maximum(
            self.lengths / _LONG_WORD_CHARS, _SHORT_ITEM_WORDS
        )
        length_classes = np.searchsorted(WALK_STEPS, self.lengths, "right")
        groups_by_walk: dict[_RandomWalk, list[np.ndarray]] = {}
        for length_class, has_few_words in np.unique(
            np.column_stack([length_classes, few_words_mask])[self.lengths > 0], axis=0
        ):
            word_start_configs = (
                [] if has_few_words else [(WALK_STEPS[length_class - 1], False)]
            )
            walk_configs = word_start_configs + [
                (n_steps, True) for n_steps in reversed(WALK_STEPS[:length_class])
            ]
            for groups in self._trial_groups(
                np.flatnonzero(
                    (length_classes == length_class) & (few_words_mask == has_few_words)
                ),
                n_words,
            ):
                for walk in self._calibrated(groups, walk_configs, recall):
                    groups_by_walk.setdefault(walk, []).extend(groups)
        # Item classes share one key table per walk, so each walk runs over the documents only once.
        self.tables = [
            self._table(walk, np.concatenate(item_groups))
            for walk, item_groups in groups_by_walk.items()
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark matches for each text."""
        results = []
        for batch in batch_slices(
            pc.binary_length(texts).to_numpy() + 1, _CHARS_PER_BATCH
        ):
            folded = Folded.of(texts[batch].to_pylist(), self.folding)
            best_matches = [{} for _ in folded.starts]
            for text_idx, item_idx, window_start, window_end in self._windows(folded):
                item_text = self.items.string(
                    self.items.starts[item_idx], self.items.ends[item_idx]
                )
                distance, start, end = find_best_match(
                    item_text, folded.string(window_start, window_end)
                )
                if distance <= self.max_edits[item_idx]:
                    start, last = (
                        folded.origins[[window_start + start, window_start + end - 1]]
                        - folded.original_starts[text_idx]
                    )
                    match = distance, start, last + 1
                    best_matches[text_idx][item_idx] = min(
                        match, best_matches[text_idx].get(item_idx, match)
                    )
            results += [
                list(
                    {
                        (self.ids[item_idx], *match)
                        for item_idx, match in by_item.items()
                    }
                )
                for by_item in best_matches
            ]
        fields = {
            "item_id": pa.int64(),
            "distance": pa.int32(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
        return pa.array(results, pa.list_(pa.struct(fields)))

    def _edits_allowed(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.max_edit_rate + 1e-9).astype(np.int64)

    def _trial_groups(
        self, item_indices: np.ndarray, n_words: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield calibration groups: the whole class, then each length band and its items with the fewest walk starts."""
        yield [item_indices]
        bands = np.searchsorted(_BAND_CHARS, self.lengths[item_indices], "right")
        for band in np.unique(bands):
            band_items = item_indices[bands == band]
            yield [
                band_items,
                *[
                    band_items[sizes <= _NEAR_MIN_FACTOR * sizes.min()]
                    for sizes in (self.lengths[band_items], n_words[band_items])
                ],
            ]

    def _calibrated(
        self,
        groups: list[np.ndarray],
        walk_configs: list[tuple[int, bool]],
        recall: float,
    ) -> list[_RandomWalk]:
        """Return the walks of the first configuration that reaches the target recall on edited items in every group."""
        rng = np.random.default_rng(0)
        sampled_items = np.concatenate(
            [rng.choice(group, _N_TRIALS) for group in groups]
        )
        trials = Folded.of(
            [self._edited(item_idx, rng) for item_idx in sampled_items], self.folding
        )
        for config in walk_configs:
            walks = []
            detected = np.zeros(len(sampled_items), bool)
            for seed in range(_MAX_WALKS):
                walks.append(_RandomWalk(seed, *config))
                for trial_indices, item_indices, _ in self._collisions(
                    trials, [self._table(walks[-1], sampled_items)]
                ):
                    detected[
                        trial_indices[item_indices == sampled_items[trial_indices]]
                    ] = True
                detected_by_group = detected.reshape(len(groups), _N_TRIALS)
                group_recalls = detected_by_group.mean(axis=1)
                if (
                    group_recalls - 2 * detected_by_group.std(axis=1) / _N_TRIALS**0.5
                    >= recall
                ).all():
                    return walks
        raise ValueError(
            f"The shortest walks reach a recall of {group_recalls.min():.2f}; ask for less, or for fewer edits."
        )

    def _edited(self, item_idx: int, rng: np.random.Generator) -> str:
        """Return a copy of an item with the maximum allowed number of random insertions, deletions and substitutions.

        Long items are truncated to a prefix, which can only underestimate their recall.
        """
        start = self.items.starts[item_idx]
        length = np.minimum(self.lengths[item_idx], _TRIAL_CHARS)
        text = original = self.items.string(start, start + length)
        for position_draw, char_draw, operation_draw in rng.random(
            (self._edits_allowed(length), 3)
        ):
            position = int(position_draw * len(text))
            char = original[int(char_draw * len(original))]
            text = (
                text[:position]
                + char * bool(operation_draw < 2 / 3)
                + text[position + bool(operation_draw > 1 / 3) :]
            )
        return text

    def _table(self, walk: _RandomWalk, item_indices: np.ndarray) -> _KeyTable:
        """Build a walk's key table from all start positions where the walk stays within its item."""
        starts = self.items.walk_starts(walk.everywhere)
        starts = starts[np.isin(self.items.text_at(starts), item_indices)]
        embeddings, moves = embed(self.items.symbols(), starts, walk.seed, walk.n_steps)
        in_bounds = _is_within_text_bounds(self.items, starts, moves)
        samples = list(sampled_keys(embeddings[:, in_bounds], walk.n_steps, walk.seed))
        keys = np.concatenate(samples)
        positions = np.tile(starts[in_bounds], len(samples))
        self.has_key[keys >> self.shift] = True
        order = np.argsort(keys)
        return _KeyTable(walk, keys[order], positions[order])

    def _collisions(
        self, folded: Folded, tables: Sequence[_KeyTable]
    ) -> Iterator[np.ndarray]:
        """Yield batches of hash collisions as (text index, item index, estimated match start) arrays."""
        symbols = folded.symbols()
        walk_starts = cache(folded.walk_starts)
        for table in tables:
            seed, n_steps, all_positions = table.walk
            for offset in range(0, len(walk_starts(all_positions)), _WALKS_PER_BATCH):
                starts = walk_starts(all_positions)[offset : offset + _WALKS_PER_BATCH]
                embeddings, moves = embed(symbols, starts, seed, n_steps)
                keys = np.concatenate(list(sampled_keys(embeddings, n_steps, seed)))
                hits = np.flatnonzero(self.has_key.take(keys >> self.shift))
                positions = starts[hits % len(starts)]
                in_bounds = _is_within_text_bounds(
                    folded, positions, moves[:, hits % len(starts)]
                )
                yield from self._look_up(
                    folded, table, keys[hits[in_bounds]], positions[in_bounds]
                )

    def _look_up(
        self, folded: Folded, table: _KeyTable, keys: np.ndarray, positions: np.ndarray
    ) -> Iterator[np.ndarray]:
        _, indexed_keys, indexed_positions = table
        lower_bounds = np.searchsorted(indexed_keys, keys)
        n_hits = np.searchsorted(indexed_keys, keys, "right") - lower_bounds
        for batch in batch_slices(n_hits, _CHARS_PER_BATCH):
            text_positions = positions[batch].repeat(n_hits[batch])
            item_positions = indexed_positions[
                concat_ranges(lower_bounds[batch], n_hits[batch])
            ]
            item_indices = self.items.text_at(item_positions)
            yield np.stack(
                [
                    folded.text_at(text_positions),
                    item_indices,
                    text_positions - (item_positions - self.items.starts[item_indices]),
                ]
            )

    def _windows(self, folded: Folded) -> Iterator[list[int]]:
        """Yield (text index, item index, start, end) for item-sized candidate windows, padded for edits and merged."""
        windows = np.empty((4, 0), np.int64)
        for text_indices, item_indices, match_starts in self._collisions(
            folded, self.tables
        ):
            starts = np.maximum(
                match_starts - self.max_edits[item_indices], folded.starts[text_indices]
            )
            ends = np.minimum(
                match_starts
                + self.lengths[item_indices]
                + self.max_edits[item_indices],
                folded.ends[text_indices],
            )
            windows = _merge_overlapping_windows(
                np.hstack([windows, [text_indices, item_indices, starts, ends]]),
                len(folded.codes),
            )
        for batch in batch_slices(windows[3] - windows[2], _CHARS_PER_BATCH):
            _, item_indices, starts, ends = windows[:, batch]
            # One edit changes at most _NGRAM_SIZE n-grams, so this count filter has no false negatives.
            in_item = self.has_gram[
                self._grams(folded, starts, ends - starts, item_indices)
            ]
            n_shared = np.add.reduceat(
                in_item, lengths_to_offsets(ends - starts)[:-1], dtype=np.int64
            )
            yield from windows.T[batch][
                n_shared
                > self.lengths[item_indices]
                - _NGRAM_SIZE * (self.max_edits[item_indices] + 1)
            ].tolist()

    def _grams(
        self,
        folded: Folded,
        starts: np.ndarray,
        lengths: np.ndarray,
        item_indices: np.ndarray,
    ) -> np.ndarray:
        """Hash the (item, n-gram) pair at each position of the given spans to an index into ``has_gram``."""
        positions = concat_ranges(starts, lengths)
        hashes = item_indices.astype(np.uint32).repeat(lengths)
        for offset in range(_NGRAM_SIZE):
            hashes = hashes * HASH_MULTIPLIER ^ folded.codes.take(
                positions + offset, mode="clip"
            )
        return hashes * HASH_MULTIPLIER >> self.shift


def _is_within_text_bounds(
    folded: Folded, starts: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Return a mask of the walks that stay within the text they start in."""
    return (
        starts + moves[:-1].sum(axis=0, dtype=np.int64)
        < folded.ends[folded.text_at(starts)]
    )


def _merge_overlapping_windows(windows: np.ndarray, n_positions: int) -> np.ndarray:
    """Merge overlapping windows of the same item, so that repetitive text is verified only once."""
    if not windows.size:
        return windows
    text_indices, item_indices, starts, ends = windows[
        :, np.argsort(windows[1] * n_positions + windows[2])
    ]
    running_max_end = np.maximum.accumulate(item_indices * n_positions + ends)
    run_offsets = np.flatnonzero(
        np.append(
            True, (item_indices * n_positions + starts)[1:] > running_max_end[:-1]
        )
    )
    return np.stack(
        [
            text_indices[run_offsets],
            item_indices[run_offsets],
            starts[run_offsets],
            np.maximum.reduceat(ends, run_offsets),
        ]
    )


def find_best_match(pattern: str, text: str) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the substring of ``text`` closest to ``pattern``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distance, end = _find_best_match_end(pattern, text)
    return distance, end - _find_best_match_end(pattern[::-1], text[:end][::-1])[1], end


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match, using Myers' bit-vector algorithm (1999).

    Each column of the distance matrix is encoded as bit vectors of its positive and negative vertical deltas.
    """
    char_masks = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, char in enumerate(text, 1):
        match_or_neg = char_masks.get(char, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
        best = min(best, (distance, end))
    return best
