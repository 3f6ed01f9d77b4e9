"""Locality-sensitive hashing for edit distance, using the CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk along a string. Each step emits the current
character, then advances or stays based on a hash of the step and the character. Walks on two strings misaligned by an
insertion or deletion soon realign, so a small edit distance maps to a small Hamming distance. A key is the hash of
the characters at sampled positions. Multiple walks with multiple samples each raise the collision probability.

The expected Hamming distance grows quadratically with the edit distance. A window is therefore embedded as a series
of short walks, one per word, and each sample stays within one walk. This also lets overlapping windows of any size
share walks. A string with few words would produce too few keys, so its walks start at every character.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from civicframe.llm.arrays import lengths_to_offsets

# Available walk lengths. Each string uses the longest one that is guaranteed to fit.
WALK_STEPS = (1, 3, 6, 12, 24, 40)
SAMPLES_PER_WALK = 4
_POSITIONS_PER_SAMPLE = 20
# Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
# Scripts from this code point on are mostly written without spaces, so a word may start at any character.
_UNSPACED_SCRIPTS_START = 0x0E00


def case_folding_table() -> np.ndarray:
    """Build a Basic Multilingual Plane lookup table that lowercases alphanumerics and maps the rest to a space."""
    return np.array(
        [
            ord(char.lower()[0]) if char.isalnum() else _SPACE
            for char in map(chr, range(2**16))
        ],
        np.uint32,
    )


@dataclass(frozen=True)
class Folded:
    """Concatenated, lowercased texts with the separators between words collapsed to a single space.

    Text ``i`` is ``codes[starts[i]:ends[i]]``. ``origins`` maps each code point to its offset before normalization.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    original_starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], folding_table: np.ndarray) -> "Folded":
        raw_codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        codes = np.where(
            raw_codes < len(folding_table),
            folding_table.take(raw_codes, mode="clip"),
            raw_codes,
        )
        in_word = codes != _SPACE
        origins = np.flatnonzero(in_word | np.roll(in_word, 1))
        original_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        bounds = np.searchsorted(origins, original_starts)
        return cls(
            codes[origins],
            bounds[:-1],
            np.maximum(bounds[1:] - 1, bounds[:-1]),
            origins,
            original_starts[:-1],
        )

    def string(self, start: int, end: int) -> str:
        """Decode ``codes[start:end]`` to a string."""
        return self.codes[start:end].tobytes().decode("utf-32-le")

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def walk_starts(self, every_char: bool = False) -> np.ndarray:
        """Return walk start positions: the first character of each word, or all of them if ``every_char`` is set."""
        in_word = self.codes != _SPACE
        is_word_start = in_word & ~np.roll(in_word, 1) | (
            self.codes >= _UNSPACED_SCRIPTS_START
        )
        return np.flatnonzero(in_word if every_char else is_word_start)

    def symbols(self) -> np.ndarray:
        """Hash each character to one byte, padding the array so that the last walk stays in bounds."""
        return np.pad(
            (self.codes + 37 * (self.codes >> 8)).astype(np.uint8), (0, WALK_STEPS[-1])
        )


def embed(
    symbols: np.ndarray,
    starts: np.ndarray,
    walk_seed: int,
    n_steps: int = WALK_STEPS[-1],
) -> tuple[np.ndarray, np.ndarray]:
    """Run a CGK walk from each start position, returning the emitted symbol and advance flag for every step."""
    hash_params = np.random.default_rng([walk_seed, 0]).integers(
        0, 256, (n_steps, 3), np.uint8
    )
    embedding, advances = np.empty((2, n_steps, len(starts)), np.uint8)
    positions = starts.copy()
    for step, (mask, multiplier_a, multiplier_b) in enumerate(hash_params):
        mixed = (symbols.take(positions, out=embedding[step], mode="wrap") ^ mask) * (
            multiplier_a | 1
        )
        advances[step] = (mixed ^ mixed >> 4) * (multiplier_b | 1) >> 7
        positions += advances[step]
    return embedding, advances


def sampled_keys(
    embedding: np.ndarray, n_steps: int, walk_seed: int
) -> Iterator[np.ndarray]:
    """For each random sample of the first ``n_steps`` steps, yield an array with one 32-bit key per start position."""
    rng = np.random.default_rng([walk_seed, n_steps])
    for _ in range(SAMPLES_PER_WALK if n_steps > _POSITIONS_PER_SAMPLE else 1):
        keys = np.full(embedding.shape[1], rng.integers(2**32), np.uint32)
        for step in rng.permutation(n_steps)[:_POSITIONS_PER_SAMPLE]:
            keys ^= embedding[step]
            keys *= HASH_MULTIPLIER
        yield keys
