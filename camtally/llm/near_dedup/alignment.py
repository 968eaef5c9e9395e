"""Candidate verification using banded alignment of the texts within a cell."""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from camtally.llm.hashing import parent_indices
from camtally.llm.near_dedup.sketch import OrderMinHash, label_occurrences

EDGE_SCHEMA = "left long, right long"

_INITIAL_BAND_WIDTH = 32
_MATRIX_ENTRIES = 1 << 21


def find_cell_edges(cell: pa.Table, sketch: OrderMinHash) -> pa.Table:
    """Return the edges that connect a cell's components, given each text's ``words`` and ``keys``.

    Two texts are aligned only if they share a key, have enough shingles in common and are not yet
    connected. A cell of n near duplicates thus takes about n alignments and yields under n edges.
    """
    words = cell["words"].combine_chunks()
    keys = cell["keys"].combine_chunks()
    shingles, offsets = sketch.shingles(
        words.flatten().to_numpy().view(np.uint32), _list_offsets(words)
    )
    sizes = np.diff(offsets)
    min_matches = sketch.matches_needed(sizes[:, None], sizes)
    is_candidate = (
        _pairwise_intersection_sizes(keys.flatten().to_numpy(), _list_offsets(keys)) > 0
    )
    is_candidate &= (
        _pairwise_intersection_sizes(label_occurrences(shingles, offsets), offsets)
        >= min_matches
    )
    is_candidate = np.triu(is_candidate, 1)

    texts = np.split(shingles, offsets[1:-1])
    component = cell["component"].to_numpy().copy()
    edges = []
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (component != component[i])):
            edge = component[i], component[j]
            if edge[0] != edge[1] and has_alignment(
                texts[i], texts[j], min_matches[i, j]
            ):
                edges.append(edge)
                component[component == edge[1]] = edge[0]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"left": left, "right": right})


def has_alignment(left: np.ndarray, right: np.ndarray, min_matches: float) -> bool:
    """Return whether two sequences have an alignment with at least ``min_matches`` matches.

    Such an alignment has few gaps, so it stays in a band around the diagonal. Narrow bands are
    tried first, but only the full-width band can rule out an alignment.
    """
    left, right = left[np.isin(left, right)], right[np.isin(right, left)]
    min_matches = math.ceil(min_matches)
    for _ in ("starts", "ends"):
        n_common = _common_prefix_length(left, right)
        left = left[n_common:][::-1]
        right = right[n_common:][::-1]
        min_matches = min_matches - n_common
    deletions = len(left) - min_matches
    insertions = len(right) - min_matches
    if min_matches <= 0 or min(deletions, insertions) < 0:
        return min_matches <= 0
    width = _INITIAL_BAND_WIDTH
    while (
        count_matches_in_band(
            left, right, min(width, deletions), min(width, insertions)
        )
        < min_matches
    ):
        if width >= max(deletions, insertions):
            return False
        width *= 8
    return True


def count_matches_in_band(
    left: np.ndarray, right: np.ndarray, behind: int, ahead: int
) -> int:
    """Return the length of the longest common subsequence within a diagonal band.

    ``left[i]`` may only match ``right[i - behind]`` through ``right[i + ahead]``. Each row of the
    band is an integer bit vector whose zero bits mark where the score increases (Hyyro, 2004).
    """
    width = behind + ahead + 1
    codes = np.unique(np.concatenate([left, right]), return_inverse=True)[1].astype(
        np.int32
    )
    rows = codes[: len(left), None]
    columns = np.pad(
        codes[len(left) :], (behind, len(left) + width), constant_values=-1
    )
    bands = sliding_window_view(columns, width)[: len(left)]
    band_mask = (1 << width) - 1
    row_bits, base_score = band_mask, 0
    chunk_size = max(1, _MATRIX_ENTRIES // width)
    for start in range(0, len(left), chunk_size):
        is_match = bands[start : start + chunk_size] == rows[start : start + chunk_size]
        for packed_row in np.packbits(is_match, axis=1, bitorder="little"):
            match_bits = row_bits & int.from_bytes(packed_row.tobytes(), "little")
            row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & band_mask
            base_score += ~row_bits & 1
            row_bits = row_bits >> 1 | 1 << (width - 1)
    return base_score + width - row_bits.bit_count()


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_length] != right[:min_length], True)))


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def _pairwise_intersection_sizes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of sets. Only off-diagonal entries are valid."""
    n_sets = len(offsets) - 1
    _, codes, frequencies = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = frequencies > 1
    mask = is_shared[codes]
    row = parent_indices(offsets)[mask]
    column = (np.cumsum(is_shared) - 1)[codes[mask]]
    counts = np.zeros((n_sets, n_sets))
    n_columns = int(is_shared.sum())
    chunk_size = max(1, min(n_columns, _MATRIX_ENTRIES // n_sets))
    for start in range(0, n_columns, chunk_size):
        in_chunk = (start <= column) & (column < start + chunk_size)
        incidence = np.zeros((n_sets, chunk_size), np.float32)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        counts += incidence @ incidence.T
    return counts
