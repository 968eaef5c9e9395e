import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from camtally.operators import ranking
from camtally.operators.ranking import (
    flatten_lists,
    compute_member_ranks,
    top_n,
    top_n_lists,
)
from camtally.session import overridden
from tests.build import table
from tests.compare import assert_rows_equal, get_physical_plan

SCHEMA = "key long, member string, score long"


def reference_top_n(rows, n):
    def sort_key(row):
        _, member, score = row
        return (score is None, -(score or 0), member is None, member or "")

    groups = [
        sorted((row for row in rows if row[0] == key), key=sort_key)
        for key in _distinct_keys(rows)
    ]
    return [(*row, rank) for group in groups for rank, row in enumerate(group[:n], 1)]


def _distinct_keys(rows):
    return {row[0] for row in rows}


def rank(spark, rows, n, key="key"):
    return top_n(table(spark, SCHEMA, rows), key, "member", "score", n)


def test_keeps_highest_scores_per_key(spark):
    rows = [(1, "oak", 8), (1, "elm", 3), (1, "ash", 6), (2, "fir", 1), (2, "yew", 4)]
    expected = [(1, "oak", 8, 1), (1, "ash", 6, 2), (2, "yew", 4, 1), (2, "fir", 1, 2)]
    assert_rows_equal(rank(spark, rows, 2), expected)


def test_returns_all_rows_when_group_is_smaller_than_n(spark):
    assert_rows_equal(rank(spark, [(1, "oak", 8)], 10), [(1, "oak", 8, 1)])


@pytest.mark.parametrize("step", [1, -1])
def test_tie_at_cutoff_keeps_smaller_member_regardless_of_input_order(spark, step):
    rows = [(1, "yew", 1), (1, "ash", 1), (1, "oak", 2)]
    assert_rows_equal(
        rank(spark, rows[::step], 2), [(1, "oak", 2, 1), (1, "ash", 1, 2)]
    )


def test_members_compare_by_code_point(spark):
    members = ["", "Z", "a", "é", "～", "\U0001f695"]
    ranked = rank(spark, [(1, member, 0) for member in reversed(members)], 9)
    assert_rows_equal(
        ranked, [(1, member, 0, position) for position, member in enumerate(members, 1)]
    )


def test_duplicate_members_are_ranked_separately(spark):
    ranked = rank(spark, [(1, "oak", 5), (1, "oak", 5), (1, "ash", 4)], 2)
    assert_rows_equal(ranked, [(1, "oak", 5, 1), (1, "oak", 5, 2)])


def test_empty_key_ranks_globally(spark):
    ranked = rank(spark, [(1, "oak", 1), (2, "ash", 3), (3, "elm", 2)], 2, key=[])
    assert_rows_equal(ranked, [(2, "ash", 3, 1), (3, "elm", 2, 2)])


@pytest.mark.parametrize("n", [0, -1, 2.5, True, None])
def test_rejects_invalid_n_before_reading_input(n):
    with pytest.raises(ValueError, match="at least 1"):
        top_n(None, "key", "member", "score", n)


@pytest.mark.parametrize("n", [1001, 10**12])
def test_large_n_returns_complete_ranking(spark, n):
    rng = random.Random(1)
    rows = [(i % 2, f"m{rng.randrange(900)}", rng.randrange(4)) for i in range(3000)]
    rows += [(0, "same", 2)] * 1200
    assert_rows_equal(rank(spark, rows, n), reference_top_n(rows, n))


def test_large_n_applies_limit_before_shuffle_and_merges_few_splits(spark, monkeypatch):
    materialize = ranking.materialize
    materialized_dfs = []

    def materialize_spy(df, purpose):
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*1500, Partial", get_physical_plan(df)
        )
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[0]

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    ids = spark.range(40_000, numPartitions=20)
    df = ids.selectExpr("id % 1 AS key", "id", "id % 9 AS score")
    assert top_n(df, "key", "id", "score", 1500).count() == 1500
    assert materialized_dfs[0].count() == 2 * 1500


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from([1, 2, None]),
            st.sampled_from(["a", "b", "", None]),
            st.sampled_from([0, 1, -1, None]),
        ),
        max_size=40,
    ),
    n=st.integers(1, 8),
    in_parts=st.booleans(),
)
def test_top_n_matches_reference_implementation(spark, rows, n, in_parts):
    conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": "0" if in_parts else "1000"
    }
    with overridden(spark, conf):
        assert_rows_equal(rank(spark, rows, n), reference_top_n(rows, n))


def test_top_n_lists_are_sorted_and_truncated(spark):
    df = table(
        spark, SCHEMA, [(1, "yew", 1), (1, "ash", 1), (1, "oak", 2), (2, "fir", 7)]
    )
    lists = top_n_lists(df, "key", "member", "score", 2)
    assert_rows_equal(lists, [(1, [("oak", 2), ("ash", 1)]), (2, [("fir", 7)])])


def test_flatten_lists_preserves_order_and_skips_empty_lists(spark):
    schema = "key long, ranked array<struct<member: string, score: long>>"
    lists = table(spark, schema, [(1, [("yew", 1), ("ash", 9)]), (2, []), (3, None)])
    assert_rows_equal(
        flatten_lists(lists, "key", "ranked", "member"), [(1, 1, "yew"), (1, 2, "ash")]
    )


def test_selected_member_ranks_match_full_ranking(spark):
    scores = [(key, f"m{i}", i * key % 13) for key in (1, 2) for i in range(200)]
    selected = [(1, "m0"), (1, "m77"), (2, "m199"), (2, "unscored"), (3, "m1")]
    ranks = compute_member_ranks(
        table(spark, "key long, member string", selected),
        table(spark, SCHEMA, scores),
        ["key"],
        "member",
        "score",
    )
    full_ranking = reference_top_n(scores, len(scores))
    assert_rows_equal(
        ranks,
        [(k, member, r) for k, member, _, r in full_ranking if (k, member) in selected],
    )
