"""Text fingerprints based on Lempel-Ziv phrases (Raff and Nicholas, 2017).

Texts that compress well together produce the same phrases. The Jaccard similarity of their phrase
sets is therefore a proxy for compression distance, and can be estimated from small signatures.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from camtally.arguments import ColumnOrName, require_positive
from camtally.llm.hashing import (
    lengths_to_offsets,
    count_distinct_hashes,
    hash_spans,
    places,
)
from camtally.llm.texts import to_byte_buffer, clean_text, to_list_array, slice_by_bytes

SIGNATURE_SIZE = 128


def phrase_fingerprint(text: ColumnOrName, size: int = SIGNATURE_SIZE) -> Column:
    """Compute a bottom-k MinHash signature: the ``size`` smallest phrase hashes, sorted ascending.

    Phrases come from the text's UTF-8 bytes and no other column is used, so identical texts and
    duplicate rows get identical fingerprints. A text with fewer than ``size`` phrases keeps all its
    hashes; null or empty text gives an empty array. Long texts are not truncated.
    """
    require_positive("size", size)

    @F.arrow_udf("array<int>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_signatures(texts[row_slice], size)
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    return fingerprint(clean_text(text))


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given ``size``.

    The smallest hashes of the union are a uniform sample of it, and the estimate is the fraction of
    that sample found in both fingerprints. It is exact if the union has at most ``size`` elements.
    Two empty texts have similarity 1.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    common = F.array_intersect(left, right)
    sample_size = F.least(F.size(left) + F.size(right) - F.size(common), F.lit(size))
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(common, sample)), sample_size), F.lit(1.0)
    )


def extract_lz78_phrases(symbols: str) -> dict[str, None]:
    """Return the LZ78 phrases in order. Each is the shortest unseen prefix of the remaining input."""
    phrases, phrase = {}, ""
    for symbol in symbols:
        if (phrase := phrase + symbol) not in phrases:
            phrases[phrase], phrase = None, ""
    return phrases


def _compute_signatures(texts: pa.Array, size: int) -> pa.ListArray:
    data, text_offsets = to_byte_buffer(texts)
    # Decode to one character per byte: Python concatenates and looks up str faster than bytes.
    symbols = data.tobytes().decode("latin-1")
    lengths, starts = [], []
    for start, end in pairwise(text_offsets.tolist()):
        phrases = extract_lz78_phrases(symbols[start:end])
        lengths.append(np.fromiter(map(len, phrases), np.int64, len(phrases)))
        starts.append(start + lengths[-1].cumsum() - lengths[-1])
    hashes = hash_spans(data, np.concatenate(starts), np.concatenate(lengths)) >> 1
    sorted_hashes, _, offsets = count_distinct_hashes(
        hashes, lengths_to_offsets([len(x) for x in lengths])
    )
    min_hashes = sorted_hashes[places(offsets) < size].astype(np.int32)
    return to_list_array(
        min_hashes, lengths_to_offsets(np.minimum(np.diff(offsets), size))
    )
