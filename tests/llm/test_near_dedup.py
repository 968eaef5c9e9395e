import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from camtally.llm.hashing import hash_words
from camtally.llm.near_dedup.alignment import has_alignment, count_matches_in_band
from camtally.llm.near_dedup.classes import drop_near_duplicates, near_duplicate_classes
from camtally.llm.near_dedup.sketch import OrderMinHash
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    prose,
)

SEQUENCES = st.lists(st.integers(0, 4), max_size=30).map(np.array)


def reference_max_matches(left, right, max_lag=10**9, max_lead=10**9):
    current_row = [0] * (len(right) + 1)
    for i, left_symbol in enumerate(left):
        previous_row = current_row.copy()
        for j, right_symbol in enumerate(right):
            is_match = left_symbol == right_symbol and -max_lag <= j - i <= max_lead
            current_row[j + 1] = max(
                current_row[j], previous_row[j + 1], previous_row[j] + is_match
            )
    return current_row[-1]


def reference_duplicate_clusters(texts):
    shingles = [list(zip(*(text.split()[n:] for n in range(5)))) for text in texts]
    counts, cluster_ids = list(map(Counter, shingles)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        scaled_threshold = 4 * (len(shingles[a]) + len(shingles[b]))
        if (
            cluster_ids[a] != cluster_ids[b]
            and 9 * (counts[a] & counts[b]).total() >= scaled_threshold
        ):
            if 9 * reference_max_matches(shingles[a], shingles[b]) >= scaled_threshold:
                min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def generate_near_duplicate_texts():
    """Generate near-threshold variants, chained edits, shared passages and swapped halves."""
    texts = [replace_random_words(prose(n % 6), n, n % 4) for n in range(90)]
    edit_chain = [prose("chain")]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], f"step {step}", 2))
    shared_passage_texts = [
        f"{prose('passage', 90)} {prose(f'own {n // 2}', 8 + n)}" for n in range(40)
    ]
    halves = prose("first"), prose("second")
    texts += [
        *edit_chain,
        *shared_passage_texts,
        " ".join(halves),
        " ".join(halves[::-1]),
    ]
    random.Random(0).shuffle(texts)
    return texts


def key_collision_rate(left, right):
    sketch = OrderMinHash(n_keys=2000)
    keys = sketch.keys(*sketch.shingles(*hash_words(pa.array([left, "", right]))))
    return (keys[0] == keys[1]).mean()


@given(SEQUENCES, SEQUENCES, st.integers(0, 9), st.integers(0, 9))
def test_banded_match_count_equals_full_dp_result(left, right, max_lag, max_lead):
    assert count_matches_in_band(
        left, right, max_lag, max_lead
    ) == reference_max_matches(left, right, max_lag, max_lead)


@given(SEQUENCES, SEQUENCES)
def test_alignment_exists_only_up_to_lcs_length(left, right):
    lcs_length = reference_max_matches(left, right)
    assert has_alignment(left, right, lcs_length) and not has_alignment(
        left, right, lcs_length + 0.5
    )


def test_band_widens_for_shifted_passage():
    sequence = np.arange(3000)
    assert has_alignment(sequence, np.roll(sequence, 300), 2700)
    assert not has_alignment(sequence, np.roll(sequence, 300), 2701)


def test_key_collision_rate_matches_rate_predicted_by_similarity():
    text = prose("base", 404)
    extended_text = f"{text} {prose('more', 100)}"
    assert key_collision_rate(text, extended_text) == pytest.approx(0.41, abs=0.04)


def test_keys_are_sensitive_to_shingle_order_and_repetition():
    parts = [prose(n, 400) for n in range(8)]
    assert key_collision_rate(" ".join(parts), " ".join(parts[::-1])) < 0.02
    assert key_collision_rate(" ".join([parts[0]] * 2), " ".join([parts[0]] * 8)) < 0.02


@pytest.mark.parametrize("cell_seats", [256, 2], ids=["roomy cells", "crowded cells"])
def test_clusters_match_all_pairs_alignment(spark, cell_seats):
    texts = generate_near_duplicate_texts()
    clusters_df = near_duplicate_classes(
        documents(spark, enumerate(texts)), cell_seats=cell_seats
    )
    assert_rows_equal(clusters_df, reference_duplicate_clusters(texts))


def test_assigns_clusters_to_edge_case_rows(spark):
    long_near_duplicate = (9, replace_random_words(EDGE_CASE_ROWS[-1][1], 1, 300))
    rows = [*EDGE_CASE_ROWS, long_near_duplicate, (10, "ONE!"), (11, prose("no id"))]
    singletons = [(doc_id, doc_id, 1) for doc_id in (3, 5, -(2**63))]
    pairs = [(1, 2), (4, 10), (5, 5), (9, 2**63 - 1), (11, None)]
    expected = [
        *singletons,
        *((doc_id, pair[0], 2) for pair in pairs for doc_id in pair),
    ]
    assert_rows_equal(near_duplicate_classes(documents(spark, rows)), expected)


def test_clusters_heavily_duplicated_row_with_near_duplicate_without_broadcast(
    spark, no_broadcast
):
    rows = [
        *[(None, prose("hot"))] * 300,
        (1, replace_random_words(prose("hot"), 1, 1)),
        (2, prose("other")),
    ]
    expected = [*[(None, 1, 301)] * 300, (1, 1, 301), (2, 2, 1)]
    assert_rows_equal(near_duplicate_classes(documents(spark, rows)), expected)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [*EDGE_CASE_ROWS, (7, replace_random_words(prose("repeated"), 1, 1))]
        )
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (*row, *["kept"] * len(CONFLICTING_COLUMNS))
            for row in set(EDGE_CASE_ROWS) - {(2, "")}
        ],
    )


def test_drops_small_duplicate_set_without_shuffling_documents(spark):
    rows = [
        (None, prose("a")),
        (1, prose("b")),
        (2, replace_random_words(prose("b"), 1, 1)),
        (None, prose("b")),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert_rows_equal(deduplicated_df, rows[:2])


def test_keeps_same_rows_without_broadcast(spark, no_broadcast):
    near_duplicates = [(7, replace_random_words(prose("repeated"), 1, 1))] * 2
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *near_duplicates])
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), set(EDGE_CASE_ROWS) - {(2, "")}
    )


@pytest.mark.parametrize(
    "setting", [{"threshold": 0}, {"picks": 0}, {"shingle_words": 1.5}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        OrderMinHash(**setting)
