"""Pack examples into training sequences under multiple capacity constraints."""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, astuple, dataclass
from itertools import accumulate, islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from camtally.arguments import require_positive
from camtally.llm.texts import clean_text, slice_by_bytes
from camtally.llm.tokenizing import ENCODE_BYTES, Encoder, SharedEncoder

POOL_PIECES = 1024

_ID_TYPE = np.dtype("<u4")
_SEGMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset", "loss_tokens")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "segments": pa.list_(pa.struct(dict.fromkeys(_SEGMENT_FIELDS, pa.int64()))),
    }
)
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int
    segments: int
    loss_tokens: int

    def __post_init__(self):
        for name, value in asdict(self).items():
            require_positive(name, value)


class Piece(NamedTuple):
    """A slice of an example's token ids, beginning at ``start``.

    The first ``prompt_tokens`` tokens are excluded from the loss.
    """

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    prompt_tokens: int

    @property
    def demand(self) -> tuple[int, int, int]:
        """The tokens, segments and loss tokens this piece counts against ``SequenceLimits``."""
        return len(self.ids), 1, len(self.ids) - self.prompt_tokens

    def cut(self, length: int) -> tuple[Self, Self]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        head_prompt_len = min(length, self.prompt_tokens)
        head = self._replace(ids=self.ids[:length], prompt_tokens=head_prompt_len)
        tail = self._replace(
            ids=self.ids[length:], prompt_tokens=self.prompt_tokens - head_prompt_len
        )
        return head, tail._replace(start=self.start + length)


def pack_sequences(
    examples: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: SequenceLimits,
    prompt_col: str | None = None,
    max_padding: int | None = None,
) -> DataFrame:
    """Tokenize and pack examples into rows of ``sequence_id``, ``token_ids`` and ``segments``.

    An example consists of the tokens of ``prompt_col``, which are excluded from the loss, followed
    by the tokens of ``text`` and ``eos_id``. It is split only if it exceeds a limit by itself or to
    fill a gap larger than ``max_padding``, if set. ``token_ids`` holds unpadded little-endian uint32
    ids. Each segment has its ``doc_id``, ``start`` within the example, ``length``, the example's
    ``doc_tokens``, ``offset`` within the sequence, and the number of trailing ``loss_tokens``.

    Each task packs its own partition, so there is no shuffle and no source can become a hot key.
    Rows are processed in id order, so task retries are deterministic. Sequence ids are unique but
    not consecutive.

    A null text or prompt is treated as empty, so each row yields at least ``eos_id``. Duplicate
    rows are kept, null ids pass through, extra columns are ignored, and empty input produces empty
    output.
    """
    shared_encoder = SharedEncoder(examples.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_examples(batches, shared_encoder.in_task(), eos_id)
        first_id = TaskContext.get().partitionId() << 32
        sequences = enumerate(pack_pieces(encoded, limits, max_padding), first_id)
        while rows := [
            _build_sequence_row(*sequence)
            for sequence in islice(sequences, _SEQUENCES_PER_BATCH)
        ]:
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    cleaned_examples = examples.select(
        F.col("doc_id").cast("long"),
        clean_text(prompt_col or F.lit("")).alias("prompt"),
        clean_text("text").alias("text"),
    )
    sorted_examples = cleaned_examples.sortWithinPartitions(*cleaned_examples.columns)
    return sorted_examples.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per segment, each with its own slice of ``token_ids``."""
    id_bytes = _ID_TYPE.itemsize
    token_ids = F.substring(
        "token_ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    segments = sequences.select("sequence_id", "token_ids", F.inline("segments"))
    return segments.withColumn("token_ids", token_ids)


def pack_pieces(
    examples: Iterable[Piece], limits: SequenceLimits, max_padding: int | None = None
) -> Iterator[list[Piece]]:
    """Fill sequences using the dot-product bin packing heuristic (Panigrahy et al., 2011).

    Among the pending pieces that fit, select the one whose demand has the largest dot product with
    the remaining capacity, both normalized by the limits. A sequence with little loss-token
    capacity left therefore favours long prompts, and vice versa. Ties are broken by input order.
    """
    pieces = (
        piece for example in examples for piece in _split_example(example, limits)
    )
    capacity = np.array(astuple(limits), float)
    pool: list[Piece] = []
    demands = np.empty((3, 0))
    while True:
        new_pieces = list(islice(pieces, POOL_PIECES - len(pool)))
        pool += new_pieces
        if not pool:
            return
        demands = np.column_stack([demands, *(piece.demand for piece in new_pieces)])
        is_pending = np.ones(len(pool), bool)
        remaining, sequence = capacity.copy(), []
        while (fits := is_pending & (demands <= remaining[:, None]).all(axis=0)).any():
            best = int(((remaining / capacity**2) @ demands * fits).argmax())
            sequence.append(pool[best])
            remaining -= demands[:, best]
            is_pending[best] = False

        free_tokens, free_segments, free_loss_tokens = remaining
        if max_padding is not None and free_tokens > max_padding and free_segments:
            head_lengths = (
                np.minimum(free_tokens, demands[0] - demands[2] + free_loss_tokens)
                * is_pending
            )
            best = int(head_lengths.argmax())
            if head_lengths[best]:
                head, pool[best] = pool[best].cut(int(head_lengths[best]))
                demands[:, best] = pool[best].demand
                sequence.append(head)
        yield sequence
        for packed_idx in np.flatnonzero(~is_pending)[::-1]:
            del pool[packed_idx]
        demands = demands.compress(is_pending, axis=1)


def _split_example(example: Piece, limits: SequenceLimits) -> Iterator[Piece]:
    """Split an example into the fewest pieces that each fit in an empty sequence."""
    while True:
        max_length = min(limits.tokens, example.prompt_tokens + limits.loss_tokens)
        if len(example.ids) <= max_length:
            yield example
            return
        head, example = example.cut(max_length)
        yield head


def _encode_examples(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    eos = np.array([eos_id], _ID_TYPE)

    def tokenize(texts: pa.Array) -> list[np.ndarray]:
        if not pc.max(pc.binary_length(texts)).as_py():
            return [eos[:0]] * len(texts)
        ids, offsets = encoder.encode(texts)
        return np.split(ids, offsets[1:-1])

    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], ENCODE_BYTES):
            doc_ids, prompts, texts = batch[row_slice].columns
            for doc_id, prompt, text in zip(
                doc_ids.to_pylist(), tokenize(prompts), tokenize(texts)
            ):
                ids = np.concatenate([prompt, text, eos], dtype=_ID_TYPE)
                yield Piece(doc_id, len(ids), 0, ids, len(prompt))


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
    offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "token_ids": b"".join(piece.ids.tobytes() for piece in pieces),
        "segments": [
            (
                piece.doc_id,
                piece.start,
                len(piece.ids),
                piece.doc_tokens,
                offset,
                piece.demand[2],
            )
            for piece, offset in zip(pieces, offsets)
        ],
    }
