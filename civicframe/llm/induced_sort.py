"""External-memory induced suffix sorting with longest common prefix (LCP) lengths (Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* (``rising``) if it sorts before the suffix at the next position, and *L-type* otherwise. A leftmost
S-type or *LMS* suffix (``valley``) is an S-type suffix that follows an L-type one. Given the sorted LMS suffixes, an
ascending scan induces the order of the L-type suffixes, and a descending scan that of the S-type suffixes: each suffix
popped from the priority queue pushes its predecessor in the text. The LMS suffixes are sorted by naming each LMS
substring by its rank and recursing on the reduced text, which is at most half as long.

A queue entry packs a position and its LCP with the previous entry. Entries are processed in blocks, so that the work
is vectorized with NumPy and only one block needs to be in memory.
"""

from collections.abc import Iterator

import numpy as np

from civicframe.llm.arrays import run_starts, sliding_uint64_view
from civicframe.llm.spill import BucketQueue, Scratch

PADDING = 8
_LCP_BITS = 16
MAX_DEPTH = 2**_LCP_BITS - 2

SuffixBlock = tuple[np.ndarray, np.ndarray]


def sorted_suffixes(
    padded: np.ndarray, depth: int, scratch: Scratch
) -> Iterator[SuffixBlock]:
    """Iterate over the suffixes of a byte text in descending order, in blocks of positions and LCP lengths.

    Each LCP is measured against the previous suffix and capped at ``depth``. The last ``PADDING`` bytes of ``padded``
    are not part of the text.
    """
    return _Level(padded, np.arange(257), depth, scratch).suffixes()


class _Level:
    """One recursion level. Queue bucket ``i`` holds the symbols in ``[bounds[i], bounds[i + 1])``.

    A bucket covers either one symbol, or several that together start at most about one block of suffixes.
    """

    def __init__(
        self, padded: np.ndarray, bounds: np.ndarray, depth: int, scratch: Scratch
    ):
        self.text = padded[:-PADDING]
        self.words = sliding_uint64_view(padded)
        self.bounds = bounds
        self.depth = depth
        self.scratch = scratch
        self.rising = scratch.array(len(self.text), bool)
        for block in reversed(scratch.blocks(len(self.text) - 1)):
            symbols = self.text[block]
            next_symbols = self.text[block.start + 1 : block.stop + 1]
            changes = np.flatnonzero(symbols != next_symbols)
            is_s_type = np.append(
                (symbols < next_symbols)[changes], self.rising[block.stop]
            )
            self.rising[block] = is_s_type.repeat(
                np.diff(changes, prepend=-1, append=len(symbols) - 1)
            )

    def suffixes(self) -> Iterator[SuffixBlock]:
        if not len(self.text):
            return
        lms_positions, lms_indices = self._valleys()
        seeds = BucketQueue(self.scratch)
        for order, reduced_lcp in self._named(lms_positions, lms_indices).suffixes():
            positions = lms_positions[order]
            lcp = np.minimum(lms_positions[order + reduced_lcp] - positions, self.depth)
            lcp[1:] = self._compare(positions[:-1], positions[1:], lcp[1:], self.depth)
            self._push_reversed(seeds, positions, lcp)
        yield from self._induce(seeds, self.depth)

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return self.rising[positions] & ~self.rising[positions - 1] & (positions > 0)

    def _valleys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS positions followed by the text length, and a lookup from ``position // 2`` to LMS index."""
        lms_positions, lms_indices = (
            self.scratch.array(len(self.text) // 2 + 1, np.int64) for _ in range(2)
        )
        count = 0
        for block in self.scratch.blocks(len(self.text) - 1):
            positions = (
                np.flatnonzero(self.rising[1:][block] & ~self.rising[block])
                + block.start
                + 1
            )
            lms_positions[count : count + len(positions)] = positions
            lms_indices[positions >> 1] = np.arange(count, count + len(positions))
            count += len(positions)
        lms_positions[count] = len(self.text)
        return lms_positions[: count + 1], lms_indices

    def _named(self, lms_positions: np.ndarray, lms_indices: np.ndarray) -> "_Level":
        """Build the reduced text, in which each LMS substring is replaced by its rank."""
        n_lms = len(lms_positions) - 1
        seeds = BucketQueue(self.scratch)
        for block in self.scratch.blocks(n_lms):
            self._push(
                seeds,
                lms_positions[block][_stable_argsort(self.text[lms_positions[block]])],
                0,
            )
        reduced_text = self.scratch.array(n_lms + PADDING, np.uint32)
        rank, bounds, n_since_bound = n_lms, {n_lms}, 0
        prev_index = np.array([n_lms - 1])
        for positions, _ in self._induce(seeds, 0):
            order = np.concatenate(
                [prev_index, lms_indices[positions[self._is_valley(positions)] >> 1]]
            )
            if len(order) == 1:
                continue
            starts = lms_positions[order]
            ends = lms_positions[order + 1]
            # The LMS substring that reaches the end of the text is always unique.
            lengths = np.where(ends < len(self.text), ends - starts + 1, 0)
            match_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            differs = (match_lengths == 0) | (
                self._compare(starts[:-1], starts[1:], 0, match_lengths) < match_lengths
            )
            reduced_text[order[1:]] = ranks = rank - np.cumsum(differs)
            rank = int(ranks[-1])
            prev_index = order[-1:]
            n_since_bound = n_since_bound + len(ranks)
            if n_since_bound >= self.scratch.block_length // 2:
                bounds = bounds | {rank, rank + 1}
                n_since_bound = 0
        return _Level(
            reduced_text, np.array(sorted(bounds | {rank})), self.depth, self.scratch
        )

    def _induce(self, lms_queue: BucketQueue, depth: int) -> Iterator[SuffixBlock]:
        """Induce the descending order of all suffixes from the order of the LMS suffixes."""
        l_type_queue = BucketQueue(self.scratch)
        for positions, lcp in self._sweep(lms_queue, False, depth):
            l_type_indices = np.flatnonzero(~self.rising[positions])
            self._push_reversed(
                l_type_queue, positions[l_type_indices], lcp[l_type_indices]
            )
        return self._sweep(l_type_queue, True, depth)

    def _sweep(
        self, seeds: BucketQueue, descending: bool, depth: int
    ) -> Iterator[SuffixBlock]:
        """Merge the seeds with the suffixes they induce: L-type in an ascending scan, S-type in a descending one."""
        queue = BucketQueue(self.scratch)
        last_position = len(self.text)
        if not descending:
            self._push(queue, np.array([len(self.text) - 1]), 0)
        for priority in range(len(self.bounds) - 1)[:: -1 if descending else 1]:
            low, high = self.bounds[priority : priority + 2].tolist()
            blocks = (
                block
                for source in (queue, seeds)
                for block in source.pop_joined(priority)
            )
            if high - low > 1:
                induced, seeded = (
                    [np.empty(0, np.int64), *source.pop(priority)]
                    for source in (queue, seeds)
                )
                blocks = [
                    self._settle(
                        np.concatenate(induced),
                        np.concatenate(seeded),
                        low,
                        high,
                        descending,
                    )
                ]
            for entries in filter(len, blocks):
                positions = entries >> _LCP_BITS
                lcp = entries.astype(np.uint16)
                if depth:
                    # Entries pushed without a neighbour have a placeholder LCP of 0, so compute theirs here.
                    unknown = np.flatnonzero(lcp == 0)
                    previous = np.where(
                        unknown > 0, positions[unknown - 1], last_position
                    )
                    lcp[unknown], last_position = (
                        self._compare(previous, positions[unknown], 0, depth),
                        positions[-1],
                    )
                yield positions, lcp
                inducing = self._induces(positions, descending)
                if high - low > 1:
                    inducing &= ~self._follows(positions, low, high)
                self._push_predecessors(
                    queue, positions, lcp, np.flatnonzero(inducing), depth
                )

    def _induces(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        return (self.rising[positions - 1] == descending) & (positions > 0)

    def _follows(self, positions: np.ndarray, low: int, high: int) -> np.ndarray:
        symbols = self.text[positions - 1]
        return (symbols >= low) & (symbols < high)

    def _settle(
        self,
        induced: np.ndarray,
        seeds: np.ndarray,
        low: int,
        high: int,
        descending: bool,
    ) -> np.ndarray:
        """Sort the entries of a multi-symbol bucket, including all entries they induce within the same bucket."""
        frontiers = [np.concatenate([induced, seeds])]
        parent_blocks = [np.arange(len(frontiers[0]))]
        offset = 0
        while len(positions := frontiers[-1] >> _LCP_BITS):
            in_bucket = np.flatnonzero(
                self._induces(positions, descending)
                & self._follows(positions, low, high)
            )
            frontiers.append((positions[in_bucket] - 1) << _LCP_BITS)
            parent_blocks.append(in_bucket + offset)
            offset += len(positions)
        entries = np.concatenate(frontiers)
        parent = np.concatenate(parent_blocks)
        symbols = self.text[entries >> _LCP_BITS].astype(np.int64)
        entry_type = np.repeat(
            [0, 2, 1], [len(induced), len(seeds), len(entries) - len(frontiers[0])]
        )
        keys = 3 * (high - symbols if descending else symbols - low) + entry_type
        order = _stable_argsort(keys)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        # New entries with the same symbol sort in their parents' order. Break ties by pointer doubling.
        slots = np.flatnonzero(entry_type[order] == 1)
        keys = keys[order[slots]]
        while len(slots):
            starts = run_starts(keys)
            n_tied = np.diff(starts, append=len(slots))
            rank[order[slots]] = slots[starts].repeat(n_tied)
            slots = slots[(n_tied > 1).repeat(n_tied)]
            tied = order[slots]
            keys = rank[tied] * len(order) + rank[parent[tied]]
            parent[tied] = parent[parent[tied]]
            by_key = np.argsort(keys)
            order[slots], keys = tied[by_key], keys[by_key]
        return entries[order]

    def _push_predecessors(
        self,
        queue: BucketQueue,
        positions: np.ndarray,
        lcp: np.ndarray,
        indices: np.ndarray,
        depth: int,
    ) -> None:
        """Push the predecessors of the selected suffixes.

        For two with the same first symbol, the LCP is one plus the minimum LCP between the suffixes that induced them.
        """
        symbols = self.text[positions[indices] - 1]
        order = _stable_argsort(symbols)
        indices, induced_lcp = indices[order], np.zeros(len(indices), np.uint16)
        if depth and len(indices):
            induced_lcp[1:] = np.minimum(
                np.minimum.reduceat(np.roll(lcp, -1), indices)[:-1] + 1, depth
            )
            induced_lcp[run_starts(symbols[order])] = 0
        self._push(queue, positions[indices] - 1, induced_lcp)

    def _push_reversed(
        self, queue: BucketQueue, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        self._push(queue, positions[::-1], np.append(0, lcp[:0:-1]), in_front=True)

    def _push(
        self,
        queue: BucketQueue,
        positions: np.ndarray,
        lcp: np.ndarray | int,
        in_front=False,
    ) -> None:
        symbols = self.text[positions]
        priorities = (
            symbols
            if self.text.itemsize == 1
            else np.searchsorted(self.bounds, symbols, "right") - 1
        )
        queue.push_sorted(priorities, positions << _LCP_BITS | lcp, in_front)

    def _compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        known_lcp: np.ndarray | int,
        limit: np.ndarray | int,
    ):
        """Return the LCP of each suffix pair, capped at ``limit``, assuming the first ``known_lcp`` symbols match."""
        width = self.text.itemsize
        limit = np.minimum(len(self.text) - np.maximum(left, right), limit)
        lcp = np.zeros(len(left), np.int64) + known_lcp
        active = np.flatnonzero(lcp < limit)
        while len(active):
            n_matched = lcp[active]
            diff_bits = (
                self.words[(left[active] + n_matched) * width]
                ^ self.words[(right[active] + n_matched) * width]
            )
            lcp[active] = n_matched = n_matched + np.bitwise_count(
                ~diff_bits & (diff_bits - 1)
            ) // (8 * width)
            active = active[(diff_bits == 0) & (n_matched < limit[active])]
        return np.minimum(lcp, limit)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    if keys.itemsize == 1:
        return np.argsort(keys, kind="stable")
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )
