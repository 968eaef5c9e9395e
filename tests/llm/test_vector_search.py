import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from camtally.llm.mtree import MTree, BestFirstSearch
from camtally.llm.vector_search import build_forest, quantize, top_inner_products
from tests.build import table
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def brute_force_top_k(vectors, query_ids, k):
    """Return top-k (query id, rank, vector id, score) rows, using each vector's index as its id."""
    rows = []
    for query_id in query_ids:
        scores = enumerate((vectors @ vectors[query_id]).tolist())
        top_k = sorted(
            (-score, vec_id) for vec_id, score in scores if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def check_tree_search(vectors, query_ids, k, page_entries):
    tree = MTree.build(np.arange(len(vectors)), vectors, page_entries)
    assert np.bincount(tree.page).max() <= page_entries
    search = BestFirstSearch(tree, np.array(query_ids), vectors[query_ids], k)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, query_ids, k)
    ]
    assert list(zip(*search.run(skip_own_id=True))) == expected
    return search


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 90),
    st.sampled_from([0, 1, 9, 2**29]),
    st.integers(2, 9),
)
def test_tree_search_is_exact_with_ties_and_varying_norms(
    seed, size, max_value, page_entries
):
    vectors = np.random.default_rng(seed).integers(
        -max_value, max_value + 1, (size, 1 + seed % 4)
    )
    check_tree_search(vectors, list(range(0, size, 3)), 1 + seed % 7, page_entries)


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        centroids[rng.integers(40, size=8000)] + rng.normal(0, 8, (8000, 16))
    ).astype(int)
    search = check_tree_search(vectors, list(range(100)), 5, 64)
    assert search.products < 0.15 * 100 * 8000


def test_blocked_forest_search_matches_brute_force_with_duplicate_vectors(spark):
    raw_vectors = np.random.default_rng(2).normal(size=(300, 6)).astype(np.float32)
    raw_vectors[::3] = raw_vectors[0]
    vectors = quantize(embeddings(spark, enumerate(raw_vectors.tolist())), 4)
    forest = build_forest(vectors, tree_vectors=70, page_entries=8)
    actual = top_inner_products(
        forest, vectors.filter("vec_id < 40"), 5, block_queries=15
    )
    assert forest.n_trees == 5
    assert_rows_equal(
        actual, brute_force_top_k(np.floor(4.0 * raw_vectors).astype(int), range(40), 5)
    )


def test_handles_invalid_duplicate_and_empty_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("inf")], [1e30]]
    valid_rows = [(1, [1.0, -0.1]), (1, [1.0, -0.1]), (2, [3.0]), (2, [4.0]), (3, [])]
    vectors = quantize(
        embeddings(spark, [*valid_rows, (None, [1.0]), *enumerate(invalid_vectors, 4)]),
        2,
    )
    actual = top_inner_products(build_forest(vectors), vectors, 5)
    empty_vector_matches = [(1, 2, 3, 0), (2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]
    expected = [(1, 1, 2, 12), (2, 1, 1, 12), *empty_vector_matches]
    assert_rows_equal(actual, expected)


def test_rejects_page_entries_below_two():
    with pytest.raises(ValueError, match="page_entries"):
        build_forest(None, page_entries=1)
