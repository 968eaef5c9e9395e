import random
from collections import Counter

import pytest

from camtally.llm.mixing import (
    TemperatureSampling,
    mix_to_targets,
    with_tokens_and_topic,
)
from tests.build import table
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 0.25, 1: 0.25, 2: 0.5},
}


def compute_token_shares(rows, group_column, weight_column):
    token_totals = Counter()
    for row in rows:
        token_totals[row[group_column]] += row.n_tokens * row[weight_column]
    return {
        category: count / token_totals.total()
        for category, count in token_totals.items()
    }


def test_meets_all_marginal_targets_with_correlated_columns(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [14, 3, 3])[0]
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.5) else "de"
        rows.append((doc_id, source, lang, rng.randrange(3), rng.randrange(1, 200)))
    mixed_df = mix_to_targets(table(spark, SCHEMA, rows), TARGETS, 0.2, tolerance=0.005)
    assert "Python" not in get_physical_plan(mixed_df)

    mixed_rows = mixed_df.collect()
    expected_tokens = sum(row.n_tokens * row.probability for row in mixed_rows)
    assert expected_tokens == pytest.approx(
        0.2 * sum(row[-1] for row in rows), rel=0.002
    )
    for column, target in TARGETS.items():
        assert compute_token_shares(mixed_rows, column, "probability") == pytest.approx(
            target, abs=0.002
        )
        assert compute_token_shares(mixed_rows, column, "is_sampled") == pytest.approx(
            target, abs=0.03
        )


def test_temperature_sampling_upweights_small_sources_without_broadcast(
    spark, no_broadcast
):
    docs_df = table(
        spark, SCHEMA, [(1, "large", "en", 0, 900), (2, "small", "en", 0, 100)]
    )
    mixed_df = mix_to_targets(docs_df, {"source": TemperatureSampling(0.5)}, 0.36)
    assert_rows_equal(mixed_df.select("doc_id", "probability"), [(1, 0.3), (2, 0.9)])


def test_handles_edge_case_rows_and_categories_with_too_few_tokens(spark):
    rows = [
        *[(1, "web", None, None, 450)] * 2,
        (None, "web", None, None, None),
        (2, "rare", None, None, 10),
        (3, "unwanted", None, None, 90),
        (4, "blank", None, None, -1),
    ]
    docs_df = with_conflicting_columns(table(spark, SCHEMA, rows))
    mixed_df = mix_to_targets(
        docs_df, {"source": {"web": 9, "rare": 1, "absent": 5}}, 0.5
    )
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    probabilities = [0.5, 0.5, 0.5, 1.0, 0.0, 0.0]
    expected = [
        (row[0], probability, "kept") for row, probability in zip(rows, probabilities)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "probability", "rate"), expected)
    assert_rows_equal(
        mixed_df.filter("doc_id > 1 AND is_sampled").select("doc_id"), [(2,)]
    )


def test_counts_words_and_assigns_same_topic_to_identical_texts(spark):
    rows = with_tokens_and_topic(documents(spark, EDGE_CASE_ROWS), 8).collect()
    assert [row.n_tokens for row in rows] == [
        0,
        0,
        0,
        1,
        120,
        120,
        120,
        120,
        10,
        60_000,
    ]
    assert [row.topic for row in rows[:4]] == [None] * 4
    assert rows[4].topic == rows[5].topic in range(8)
    assert {row.words for row in rows} == {"kept"}
