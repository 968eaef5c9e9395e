"""Vectorized hashing of words and phrases, deterministic across tasks and runs.

Per-document sequences are concatenated into one flat array. The values of document ``i`` run from
``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from camtally.llm.texts import to_byte_buffer

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash of each byte span, reading the entire span in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        offsets = lengths_to_offsets((lengths[long_spans] - 1) // 8)
        span_idx = long_spans[parent_indices(offsets)]
        consumed = 8 * places(offsets) + 8
        tail_hashes = hash_chunks(
            starts[span_idx] + consumed, lengths[span_idx] - consumed
        )
        hashes[long_spans] += np.add.reduceat(tail_hashes, offsets[:-1])
    return (hashes >> 32).astype(np.uint32)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased words in order, and each text's offsets into them.

    Words are delimited by non-alphanumeric ASCII characters.
    """
    data, starts, lengths, offsets = _word_spans(texts)
    return hash_spans(data, starts, lengths), offsets


def hash_terms(
    texts: pa.Array, stem_bytes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and stem hashes, per-text offsets and per-text word counts.

    A word has one prefix stem for each length in ``stem_bytes`` that it exceeds. A stem has the
    same hash as a word with the same spelling.
    """
    data, starts, lengths, offsets = _word_spans(texts)
    cutoffs = np.array([0, *stem_bytes])
    word_idx, cutoff_idx = np.nonzero(lengths[:, None] > cutoffs)
    hashes = hash_spans(
        data,
        starts[word_idx],
        np.where(cutoff_idx, cutoffs[cutoff_idx], lengths[word_idx]),
    )
    return hashes, np.searchsorted(word_idx, offsets), np.diff(offsets)


def count_distinct_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sequence's distinct 32-bit hashes in ascending order, with counts and offsets."""
    keys, counts = np.unique(parent_indices(offsets) << 32 | hashes, return_counts=True)
    return (
        keys.astype(np.uint32),
        counts,
        np.searchsorted(keys, np.arange(len(offsets)) << 32),
    )


def _word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased byte buffer, word starts, word lengths and per-text word offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(pc.utf8_lower(texts), empty, space)
    )
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return data, starts, ends - starts, np.searchsorted(starts, offsets)
