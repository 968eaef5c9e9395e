"""A compact count table indexed by a minimal perfect hash (Limasset et al., 2017)."""

from typing import Self

import numpy as np

from camtally.llm.hashing import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


class CountTable:
    """Counts of 128-bit keys, each given as a 64-bit ``hash`` and a 64-bit ``fingerprint``.

    Each level is a bit array. A key sets the bit it hashes to unless it collides with another key,
    in which case it falls through to the next level. Its slot is the rank of its bit among all set
    bits, so n keys fill exactly n slots at about 3.3 bits per key. An unknown key may also map to
    a slot, but is rejected by the fingerprint check.
    """

    SCHEMA = "level_bits array<long>, bits binary, fingerprints binary, counts binary"

    def __init__(
        self, level_bits: list[int], bits: bytes, fingerprints: bytes, counts: bytes
    ):
        self._level_bits = level_bits
        self._bits = np.frombuffer(bits, "<u8")
        self._ranks = lengths_to_offsets(np.bitwise_count(self._bits))
        self._fingerprints = np.frombuffer(fingerprints, "<i8")
        self._counts = np.frombuffer(counts, "<u4")

    @classmethod
    def build(
        cls, hashes: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray
    ) -> Self:
        """Build a table from distinct keys. Counts are clamped to the uint32 maximum."""
        levels, pending = [], np.arange(len(hashes))
        while len(pending):
            n_bits = -(-_BITS_PER_KEY * len(pending) // 64) * 64
            bit_indices = _bit_index(
                hashes[pending], fingerprints[pending], len(levels), n_bits
            )
            levels.append(np.bincount(bit_indices, minlength=n_bits) == 1)
            pending = pending[~levels[-1][bit_indices]]
        level_bits = [len(level) for level in levels]
        bits = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        order = np.argsort(cls(level_bits, bits, b"", b"").slots(hashes, fingerprints))
        clamped = np.minimum(counts[order], 2**32 - 1).astype("<u4")
        return cls(
            level_bits,
            bits,
            fingerprints[order].astype("<i8").tobytes(),
            clamped.tobytes(),
        )

    def as_row(self) -> dict:
        """Serialize the table to a ``SCHEMA`` row whose fields are the constructor's arguments."""
        arrays = {
            "bits": self._bits,
            "fingerprints": self._fingerprints,
            "counts": self._counts,
        }
        return {"level_bits": self._level_bits} | {
            k: v.tobytes() for k, v in arrays.items()
        }

    def slots(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 for an unknown key that maps to no set bit."""
        slots = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        level_offset = 0
        for level, n_bits in enumerate(self._level_bits):
            bit = level_offset + _bit_index(
                hashes[pending], fingerprints[pending], level, n_bits
            )
            word = self._bits[bit >> 6]
            mask = np.uint64(1) << (bit & 63).astype(np.uint64)
            is_set = word & mask != 0
            rank = self._ranks[bit >> 6] + np.bitwise_count(
                word & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_bits
        return slots

    def counts(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 for an unknown key."""
        slots = self.slots(hashes, fingerprints)
        is_known = (slots >= 0) & (self._fingerprints[slots] == fingerprints)
        return np.where(is_known, self._counts[slots], 0)


def _bit_index(
    hashes: np.ndarray, fingerprints: np.ndarray, level: int, n_bits: int
) -> np.ndarray:
    mixed = mix64(mix64(hashes + level) + fingerprints.astype(np.uint64))
    return (mixed % np.uint64(n_bits)).astype(np.int64)
