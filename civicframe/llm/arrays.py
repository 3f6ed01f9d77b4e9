"""Small NumPy and Arrow steps that several operators take inside their tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd multipliers with well-spread bits, from the SplitMix64 generator.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """An unsigned 64-bit hash of each integer."""
    hashes = values.astype(np.uint64)
    hashes *= HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 32
    hashes *= HASH_MULTIPLIERS[2]
    return hashes


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where a run of rows that are equal in all columns begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive slices of some items that have about ``size`` in all, or more if the last item is long."""
    firsts = run_starts(lengths_to_offsets(lengths)[:-1] // size)
    return (
        slice(first, stop) for first, stop in pairwise([*firsts.tolist(), len(lengths)])
    )


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of the eight bytes that start at each byte of an array, as little-endian integers."""
    return np.ndarray(max(data.nbytes - 7, 0), "<u8", data, strides=(1,))
