"""Order MinHash sketches (Marcais et al., 2019) over word shingles."""

from dataclasses import dataclass

import numpy as np

from camtally.arguments import require_positive, require_fraction
from camtally.llm.hashing import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    places,
)

# Keeps a similarity that equals the threshold from being rounded below it.
ROUNDING_TOLERANCE = 1e-9

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch parameters and similarity threshold for near-duplicate detection.

    A text is represented as a sequence of shingles of ``shingle_words`` words. The similarity of
    two texts is the fraction of matches in their best alignment using insertions and deletions. It
    equals their Jaccard similarity if the shared shingles are in the same order, else it is lower.

    Each of ``n_keys`` hash functions selects the ``picks`` shingles with the lowest hashes, which
    are combined in text order into one key. Texts with similarity s share a given key with
    probability about ``s ** picks``. The default false negative rate is 3 in 100,000 pairs at
    similarity 0.8, and 1 in a billion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 4
    n_keys: int = 20

    def __post_init__(self):
        for name in ("shingle_words", "picks", "n_keys"):
            require_positive(name, getattr(self, name))
        require_fraction("threshold", self.threshold)

    def matches_needed(self, size, other_size):
        """Return the matches needed to meet the threshold. Accepts numbers, arrays or columns."""
        return (size + other_size) * (
            self.threshold / (1 + self.threshold)
        ) - ROUNDING_TOLERANCE

    def shingles(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and their per-text offsets.

        A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
        """
        padding = self.shingle_words - 1
        lengths = np.diff(offsets)
        padded = np.insert(words, np.repeat(offsets[1:], padding), 0).astype(np.uint64)
        rolling_hashes = np.zeros(max(0, len(padded) - padding), np.uint64)
        for i in range(self.shingle_words):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[i : i + len(rolling_hashes)]
        shingle_offsets = lengths_to_offsets(np.maximum(lengths - padding, lengths > 0))
        text_starts = offsets[:-1] + padding * np.arange(len(lengths))
        shingle_starts = np.repeat(text_starts, np.diff(shingle_offsets)) + places(
            shingle_offsets
        )
        return mix64(rolling_hashes[shingle_starts]), shingle_offsets

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of ``n_keys`` sketch keys for each text with at least one shingle."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        labelled = label_occurrences(shingles, offsets)
        positions = np.arange(len(shingles), dtype=np.uint64)
        seeds = mix64(np.arange(1, self.n_keys + 1))
        min_positions = np.empty((self.picks, len(starts), self.n_keys), np.int64)
        for key_idx, seed in enumerate(seeds):
            # Pack the position into the low 32 bits so that the minimum hash also gives the argmin.
            hashes = (labelled * (seed | np.uint64(1))) & _HIGH_32_BITS_MASK | positions
            for selected in min_positions:
                selected[:, key_idx] = (
                    np.minimum.reduceat(hashes, starts) & ~_HIGH_32_BITS_MASK
                )
                hashes[selected[:, key_idx]] |= _HIGH_32_BITS_MASK
        keys = seeds
        for selected in np.sort(min_positions, axis=0):
            keys = mix64(keys + shingles[selected])
        return keys.view(np.int64)


def label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its occurrence index within its text.

    This makes a text's shingles distinct, so repeated shingles are weighted by their frequency.
    """
    text_shingle_keys = (
        shingles + parent_indices(offsets).astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(text_shingle_keys, kind="stable")
    run_starts = np.flatnonzero(np.diff(text_shingle_keys[order])) + 1
    occurrence_idx = np.empty(len(shingles), np.uint64)
    occurrence_idx[order] = places(np.concatenate([[0], run_starts, [len(shingles)]]))
    return mix64(shingles + occurrence_idx * GOLDEN_GAMMA)
