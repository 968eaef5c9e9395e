"""Exact token counts. Large documents are split into overlapping chunks encoded in parallel."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Encoding

from camtally.arguments import require_positive
from camtally.llm.texts import split_batches, select_clean_text
from camtally.llm.tokenizing import ENCODE_BYTES, Encoder, SharedEncoder
from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import (
    reduce_output_partitions,
    materialize,
    materialize_with_cleanup,
)

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 96

_OVERLAP_GROWTH_FACTOR = 8
# Number of pre-tokens at each edge of a chunk that splitting may have altered.
_UNSAFE_PRETOKENS = 2

# Maps a boundary key to the number of tokens dropped from the chunk when splicing there.
_BOUNDARIES_TYPE = pa.map_(pa.string(), pa.int64())
_ENCODED_CHUNK_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "core_start": pa.int64(),
        "n_tokens": pa.int64(),
        "head": _BOUNDARIES_TYPE,
        "tail": _BOUNDARIES_TYPE,
    }
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, as if encoded without chunking.

    A text longer than ``chunk_chars`` is split into chunks that extend ``overlap_chars`` into each
    neighbour. Adjacent chunks are spliced at a pre-token boundary that both have at the same
    offset, with the same surrounding token ids and away from their edges. The splice is exact: the
    left chunk is correct up to that boundary, the pre-tokenizer restarts there, and no token spans
    it. If two adjacent chunks share no such boundary, the text is retried with a larger overlap, at
    worst as a single chunk. ``n_chunks`` and ``overlap_chars`` describe the final attempt.

    Null text is treated as empty. Duplicate rows are counted separately, null ids pass through and
    extra columns are ignored. Empty input produces empty output.
    """
    require_positive("chunk_chars", chunk_chars)
    require_positive("overlap_chars", overlap_chars)
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file)
    texts = select_clean_text(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    is_large = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)

    def count_small_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODE_BYTES):
            _, offsets = encoder.in_task().encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    def count_large_docs() -> DataFrame:
        numbered = texts.where(is_large).withColumn(
            "row", F.monotonically_increasing_id()
        )
        large_docs = materialize(numbered, "huge")
        counts = _count_in_chunks(
            large_docs.select("row", "text"), encoder, chunk_chars, overlap_chars
        )
        return reduce_output_partitions(
            large_docs.drop("text").join(counts, "row").drop("row")
        )

    schema = "doc_id long, n_bytes long, n_tokens long"
    small_counts = texts.where(~is_large).mapInArrow(count_small_docs, schema)
    small_counts = small_counts.withColumns(
        {"n_chunks": F.lit(1), "overlap_chars": F.lit(0)}
    )
    return small_counts.unionByName(
        materialize_with_cleanup(docs.sparkSession, count_large_docs, "token-counts")
    )


def _count_in_chunks(
    texts: DataFrame, encoder: SharedEncoder, chunk_chars: int, overlap: int
) -> DataFrame:
    completed, pending = [], texts
    while True:
        # A core of at least twice the overlap keeps a chunk's two splice points in order.
        encoded = _encode_chunks(
            pending, encoder, max(chunk_chars, 2 * overlap), overlap
        )
        counts = _merge_chunk_counts(encoded).withColumn(
            "overlap_chars", F.lit(overlap).cast("long")
        )
        counts = materialize(reduce_output_partitions(counts), "counts")
        completed.append(counts.where("n_tokens IS NOT NULL"))
        failed = counts.where("n_tokens IS NULL")
        if failed.isEmpty():
            return reduce(DataFrame.union, completed)
        pending = texts.join(failed, "row", "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _encode_chunks(
    texts: DataFrame, encoder: SharedEncoder, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's ``n_tokens`` and its candidate ``head`` and ``tail`` splice points."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chunks = [
                {
                    "row": row_id,
                    "at": start,
                    "text": text[max(0, start - overlap) : start + stride + overlap],
                }
                for row_id, text in zip(
                    batch["row"].to_pylist(), batch["text"].to_pylist()
                )
                for start in range(0, len(text), stride)
            ]
            yield pa.RecordBatch.from_pylist(chunks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODE_BYTES):
            rows = _iter_encoded_chunks(batch, encoder.in_task(), stride, overlap)
            yield pa.RecordBatch.from_pylist(list(rows), _ENCODED_CHUNK_SCHEMA)

    return (
        texts.mapInArrow(split_into_chunks, "row long, at long, text string")
        .repartition(get_shuffle_partitions(texts.sparkSession), "row", "at")
        .mapInArrow(encode_batches, from_arrow_schema(_ENCODED_CHUNK_SCHEMA))
    )


def _iter_encoded_chunks(
    chunks: pa.RecordBatch, encoder: Encoder, stride: int, overlap: int
) -> Iterator[dict]:
    """Encode each chunk. Only overlaps need offsets, so the interior can use the fast path."""
    # A chunk edge may split a special token, so splice at least that token's length from the edge.
    added_tokens = encoder.tokenizer.get_added_tokens_decoder().values()
    max_distance = overlap - max(
        (len(token.content) for token in added_tokens), default=0
    )
    row_ids, starts, texts = (column.to_pylist() for column in chunks.columns)
    by_word = encoder.encodes_by_word
    interiors = [
        _interior_slice(text, 2 * overlap) if by_word else slice(0, 0) for text in texts
    ]
    _, token_offsets = encoder.encode(
        pa.array([text[interior] for text, interior in zip(texts, interiors)])
    )
    for row_id, start, text, interior, n_interior_tokens in zip(
        row_ids, starts, texts, interiors, np.diff(token_offsets)
    ):
        edge_text = text[: interior.start] + text[interior.stop :]
        edge_tokens = encoder.tokenizer.encode(edge_text, add_special_tokens=False)
        char_offsets = np.array(edge_tokens.offsets, np.int64).reshape(-1, 2)
        char_offsets[char_offsets[:, 0] >= interior.start] += (
            interior.stop - interior.start
        )
        head, tail = _find_splice_boundaries(
            edge_tokens,
            char_offsets + max(0, start - overlap),
            (start, start + stride),
            max_distance,
        )
        tail = {
            boundary: len(edge_tokens) - n_before for boundary, n_before in tail.items()
        }
        yield dict(
            zip(
                _ENCODED_CHUNK_SCHEMA.names,
                (row_id, start, len(edge_tokens) + n_interior_tokens, head, tail),
            )
        )


def _interior_slice(text: str, margin: int) -> slice:
    """Return the longest slice between two spaces that is at least ``margin`` from both ends."""
    end = max(0, len(text) - margin)
    start = text.find(" ", margin, end)
    return slice(start, text.rfind(" ", margin, end)) if start >= 0 else slice(0, 0)


def _find_splice_boundaries(
    encoding: Encoding,
    char_offsets: np.ndarray,
    split_points: tuple[int, int],
    max_distance: int,
) -> Iterator[dict[str, int]]:
    """For each split point, map safe boundaries within ``max_distance`` to their token index.

    A boundary is keyed by its document offset and the token ids of the pre-tokens on both sides.
    """
    ids = encoding.ids
    token_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).tolist()
    char_starts = char_offsets[token_starts, 0]
    safe_words = range(_UNSAFE_PRETOKENS + 1, len(token_starts) - _UNSAFE_PRETOKENS)
    for split_point in split_points:
        yield {
            f"{char_starts[word]}{ids[prev_start:start]}{ids[start:next_start]}": start
            for word in np.flatnonzero(
                abs(char_starts - split_point) <= max_distance
            ).tolist()
            if word in safe_words
            for prev_start, start, next_start in [token_starts[word - 1 : word + 2]]
            if char_offsets[start - 1][1] <= char_offsets[start][0]
        }


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return each text's ``n_chunks`` and ``n_tokens`` (null if neighbours share no boundary)."""
    next_head = F.lead("head").over(Window.partitionBy("row").orderBy("core_start"))
    splice_key = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("following"))
    )
    overlap_tokens = F.try_element_at("tail", splice_key) + F.try_element_at(
        "following", splice_key
    )
    net_tokens = F.col("n_tokens") - F.when(F.isnull("following"), 0).otherwise(
        overlap_tokens
    )
    spliced = chunks.withColumn("following", next_head).select(
        "row", net_tokens.alias("own")
    )
    total = F.when(F.count("own") == F.count("*"), F.sum("own"))
    return spliced.groupBy("row").agg(
        total.alias("n_tokens"), F.count("*").alias("n_chunks")
    )
