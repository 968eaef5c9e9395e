"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from camtally.llm.recipe import URL_RULES
from camtally.llm.url_filter import Rule, entropy, classify_urls, train_url_model
from tests.build import table
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import WORDS, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs.

    Blocked URLs are identifiable either by lexical features or by their host suffix alone.
    """
    rng = random.Random(seed)
    for _ in range(count):
        url_type = rng.randrange(4)
        name = "".join(rng.choices(WORDS, k=2))
        if url_type == 0:
            yield f"http://{rng.getrandbits(64):x}.test/go?a={rng.random()}&b=1&c=2", True
        else:
            yield f"https://{name}.{'invalid' if url_type == 1 else 'example'}/news/{name}", url_type == 1


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        table(spark, "page_id long, url string", enumerate(urls))
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, True),
        ("http://unlabelled.test/", None),
        *[("", False)] * 3,
    ]
    labelled_df = with_conflicting_columns(
        table(
            spark,
            LABELLED_URL_SCHEMA,
            [*generate_labelled_urls(1, 400), *edge_case_rows],
        )
    )
    return train_url_model(labelled_df, max_examples=300, trees=4)


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(table(spark, LABELLED_URL_SCHEMA, []))


def test_classifies_held_out_urls_from_unseen_hosts(spark, model):
    urls, labels = zip(*generate_labelled_urls(2, 300))
    predictions = sorted(classify_urls(create_pages_df(spark, urls), model).collect())
    assert (
        sum(
            (row.verdict == "block") == blocked
            for row, blocked in zip(predictions, labels)
        )
        >= 294
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = {
        "https://A.Example.ORG/es/1?x=/": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#/": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "x://com/de/\n://y": ("com", "/de/\n://y", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(create_pages_df(spark, cases), untrained, URL_RULES)
    assert_rows_equal(
        classified_df, [(n, *case, 0.0) for n, case in enumerate(cases.values())]
    )


def test_block_rule_takes_precedence_on_tie(spark, untrained):
    rules = [Rule("allow", "test", "/"), Rule("block", "test", "/")]
    assert (
        classify_urls(create_pages_df(spark, ["a://test/"]), untrained, rules)
        .first()
        .verdict
        == "block"
    )


def test_classifies_edge_case_urls_without_shuffle(spark, model):
    urls = [
        None,
        "",
        "://",
        "http://a.test/" + "é1/" * 30_000,
        "http://a.test",
        "http://a.test",
    ]
    classified_df = classify_urls(create_pages_df(spark, urls), model)
    scores = [row.block_score for row in sorted(classified_df.collect())]
    assert len(scores) == 6 and scores[0] == scores[1] and scores[4] == scores[5]
    assert "hashpartitioning" not in get_physical_plan(classified_df)
    assert_rows_equal(classify_urls(create_pages_df(spark, []), model), [])


def test_entropy_is_in_bits_per_character(spark):
    expected = [("", 0.0), ("aaa", 0.0), ("a🚕a🚕", 1.0), ("aab\n", 1.5)]
    assert_rows_equal(
        table(spark, "url string", expected).select("url", entropy(F.col("url"))),
        expected,
    )
