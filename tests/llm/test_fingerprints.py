import pytest

from camtally.llm.fingerprints import (
    estimate_jaccard,
    phrase_fingerprint,
    extract_lz78_phrases,
)
from tests.build import table
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_random_words, prose


def extract_shingles(text):
    data = (text or "").encode()
    phrases = set()
    start = 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def jaccard(left, right):
    left = extract_shingles(left)
    right = extract_shingles(right)
    return len(left & right) / len(left | right) if left | right else 1.0


def compute_similarities(spark, pairs, size):
    pairs_df = table(spark, "one string, other string", pairs)
    fingerprints_df = pairs_df.select(
        *(phrase_fingerprint(name, size).alias(name) for name in pairs_df.columns)
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            estimate_jaccard("one", "other", size)
        ).collect()
    ]


def test_lz78_extracts_shortest_unseen_phrases():
    assert list(extract_lz78_phrases("abababaaa")) == ["a", "b", "ab", "aba", "aa"]


@pytest.mark.parametrize(("size", "error"), [(10_000, 1e-12), (256, 0.1)])
def test_estimate_approximates_jaccard_similarity_of_phrase_sets(spark, size, error):
    text = prose(1, 900)
    others = [
        text,
        replace_random_words(text, 1, 3),
        text[:2000],
        prose(2, 900),
        "汽车🚕" * 300,
        "",
        None,
    ]
    pairs = [*((text, other) for other in others), (None, "")]
    expected = [jaccard(*pair) for pair in pairs]
    assert compute_similarities(spark, pairs, size) == pytest.approx(
        expected, abs=error
    )


def test_fingerprint_is_deterministic_and_covers_full_text(spark):
    extended_row = (0, EDGE_CASE_ROWS[-1][1] + " ".join(map(str, range(20_000))))
    docs_df = documents(spark, [*EDGE_CASE_ROWS, extended_row])
    fingerprints = [
        value for (value,) in docs_df.select(phrase_fingerprint("text")).collect()
    ]
    assert fingerprints[0] == fingerprints[1] == []
    assert fingerprints[4] == fingerprints[5] != fingerprints[6]
    assert (
        fingerprints[-2] != fingerprints[-1] == sorted(fingerprints[-1])
        and len(fingerprints[-1]) == 128
    )
    assert_rows_equal(documents(spark, []).select(phrase_fingerprint("text")), [])
