"""Document columns, text cleaning and Arrow helpers for processing text on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.arguments import ColumnOrName, as_column

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SLICE_BYTES = 1 << 20


def clean_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def select_clean_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the cleaned ``text`` to avoid collisions with output columns."""
    return docs.select(F.col("doc_id").cast("long"), clean_text("text").alias("text"))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of at most ``target_bytes`` plus one text, to bound task memory."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // target_bytes, return_index=True)[1]
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
