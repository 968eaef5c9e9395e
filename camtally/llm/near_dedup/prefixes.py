"""Prefix filtering: select a few shingles per text such that near duplicates must share one.

The filter is exact under any global ordering of the shingles. Frequencies can therefore be
estimated with a fixed number of hashed counters, and shingles outside the prefix are never shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from camtally.llm.hashing import lengths_to_offsets, parent_indices, places
from camtally.llm.near_dedup.sketch import (
    ROUNDING_TOLERANCE,
    OrderMinHash,
    label_occurrences,
)
from camtally.llm.texts import to_list_array

_TEXTS_PER_BATCH = 256
_NUM_COUNTERS = 1 << 20
_NUM_SLICES = 64
_SLICE_SCHEMA = (
    "slice long, counter array<long>, count array<long>, shortest array<long>"
)


def select_prefix_shingles(texts: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Return, as ``key``, each shingle that could be the rarest a text shares with a near duplicate.

    ``room`` counts the text's shingles that are no rarer, which is an upper bound on the overlap.
    It must be enough to match the shortest text that may contain the shingle, so texts that only
    share boilerplate do not become candidates.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = _ShingleCounters()
        for _, keys, offsets in _shingle_keys(batches, sketch):
            counters.add(
                keys % _NUM_COUNTERS, 1, np.diff(offsets)[parent_indices(offsets)]
            )
        yield counters.as_slices()

    def merge_counters(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _ShingleCounters(slices).as_slices()

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, min_sizes = broadcast_counters.value
        for rows, keys, offsets in _shingle_keys(batches, sketch):
            text_idx = parent_indices(offsets)
            keys = keys[np.lexsort((keys, counts[keys % _NUM_COUNTERS], text_idx))]
            counter_idx = keys % _NUM_COUNTERS
            size = np.diff(offsets)[text_idx]
            max_overlap = size - places(offsets)
            mask = (counts[counter_idx] > 1) & (
                max_overlap >= size * sketch.threshold - ROUNDING_TOLERANCE
            )
            mask &= max_overlap >= sketch.matches_needed(size, min_sizes[counter_idx])
            columns = [
                *rows.take(text_idx[mask]).columns,
                size[mask],
                max_overlap[mask],
                keys[mask],
            ]
            yield pa.record_batch(
                columns, names=["node", "seats", "size", "room", "key"]
            )

    texts = texts.select("node", "seats", "words")
    merged = (
        texts.mapInArrow(count_shingles, _SLICE_SCHEMA)
        .groupBy("slice")
        .applyInArrow(merge_counters, _SLICE_SCHEMA)
    )
    totals = _ShingleCounters(merged.toArrow().to_batches())
    broadcast_counters = texts.sparkSession.sparkContext.broadcast(
        (totals.counts, totals.shortest)
    )
    return texts.mapInArrow(
        extract_prefixes, "node long, seats long, size long, room long, key long"
    )


class _ShingleCounters:
    """The shingle count and minimum text size for each hash bucket."""

    def __init__(self, slices: Iterable[pa.RecordBatch] = ()):
        self.counts = np.zeros(_NUM_COUNTERS, np.int64)
        self.shortest = np.full(_NUM_COUNTERS, np.iinfo(np.int32).max, np.int64)
        for batch in slices:
            self.add(*(column.flatten().to_numpy() for column in batch.columns[1:]))

    def add(
        self, counter_idx: np.ndarray, count: np.ndarray | int, size: np.ndarray
    ) -> None:
        np.add.at(self.counts, counter_idx, count)
        np.minimum.at(self.shortest, counter_idx, size)

    def as_slices(self) -> pa.RecordBatch:
        """Return the nonzero counters, split into ranges that tasks can merge in parallel."""
        nonzero = np.flatnonzero(self.counts)
        slice_ids, starts = np.unique(
            nonzero * _NUM_SLICES // _NUM_COUNTERS, return_index=True
        )
        offsets = np.append(starts, len(nonzero))
        columns = {
            "counter": nonzero,
            "count": self.counts[nonzero],
            "shortest": self.shortest[nonzero],
        }
        list_columns = {
            name: to_list_array(values, offsets) for name, values in columns.items()
        }
        return pa.record_batch({"slice": slice_ids, **list_columns})


def _shingle_keys(
    batches: Iterator[pa.RecordBatch], sketch: OrderMinHash
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small batches of texts with their occurrence-labelled shingles and shingle offsets."""
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            texts = batch.slice(start, _TEXTS_PER_BATCH)
            words = texts["words"].flatten().to_numpy().view(np.uint32)
            lengths = texts["words"].value_lengths().to_numpy()
            shingles, offsets = sketch.shingles(words, lengths_to_offsets(lengths))
            keys = label_occurrences(shingles, offsets).view(np.int64)
            yield texts.select(["node", "seats"]), keys, offsets
