import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from camtally.llm.hashing import count_distinct_hashes, hash_terms, hash_words
from camtally.llm.texts import slice_by_bytes


def compute_hashes(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    return [part.tolist() for part in np.split(hashes, offsets[1:-1])]


@given(st.lists(st.text("abAB1é -\n", max_size=40), min_size=1, max_size=6))
def test_hashes_match_iff_words_are_equal_ignoring_case(texts):
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    hashes = compute_hashes(texts)
    assert list(map(len, hashes)) == list(map(len, words))
    pairs = set(zip(sum(words, []), sum(hashes, [])))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_stem_hash_matches_hash_of_identical_word():
    hashes, offsets, n_words = hash_terms(
        pa.array(["Walkers walk on", "", "walker"]), (4, 6)
    )
    expanded_texts = ["walkers walk walker walk on", "", "walker walk"]
    assert [
        part.tolist() for part in np.split(hashes, offsets[1:-1])
    ] == compute_hashes(expanded_texts)
    assert n_words.tolist() == [3, 0, 1]


def test_every_byte_of_long_word_affects_hash():
    words = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(*compute_hashes([" ".join(words)]))) == 100


def test_counts_distinct_hashes_per_sequence():
    actual = count_distinct_hashes(
        np.uint32([9, 2**32 - 1, 9, 9]), np.array([0, 3, 3, 4])
    )
    assert [part.tolist() for part in actual] == [
        [9, 2**32 - 1, 9],
        [2, 1, 1],
        [0, 2, 2, 3],
    ]


def test_slice_by_bytes_covers_all_rows_in_bounded_batches():
    texts = pa.array(["", "abcdef", "a" * 50, "", "ab", "cd"])
    assert list(slice_by_bytes(texts, 8)) == [slice(0, 3), slice(3, 6)]
    assert list(slice_by_bytes(texts[:0])) == []
