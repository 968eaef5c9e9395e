import random
from itertools import pairwise

import pytest

from camtally.llm.licenses import scan_licenses
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


def reference_license_matches(rows, templates, threshold, stride):
    for doc_id, text in rows:
        bigrams = list(pairwise(text.split()))
        for start in range(0, len(bigrams), stride):
            for label, [template] in templates.items():
                template_bigrams = set(pairwise(template.split()))
                containment = len(
                    template_bigrams & set(bigrams[start : start + 2 * stride])
                ) / len(template_bigrams)
                if containment >= threshold:
                    yield doc_id, start, label, template, containment


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_filtered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(5)

    def generate_text(n_words):
        return " ".join(rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=n_words))

    templates = {f"made-up-{n}": [generate_text(4 + n)] for n in range(7)}
    rows = [(n, generate_text(n)) for n in range(90)]
    expected = list(reference_license_matches(rows, templates, threshold, 10))
    assert len(expected) > 100
    scan = scan_licenses(documents(spark, rows), templates, {}, threshold, 10)
    assert_rows_equal(scan.matches, expected)


def test_labels_phrases_and_reworded_notices_but_not_edge_case_rows(spark):
    # The second notice is deliberately reworded and wrapped.
    cases = {
        "MIT-license; the mit\nLICENSE, Apache license é": (
            8,
            3,
            0,
            5,
            *["apache,mit"] * 2,
            0.0,
        ),
        "ALL RIGHTS RESERVED. Émit license, mit licenses": (
            (7, 0, None, None, "", "proprietary", 1.0)
        ),
        "This is free and\nunencumbered software released\ninto the public realm.": (
            (11, 0, None, None, "", "unlicense", 0.9)
        ),
        f"{prose(1, 47_998)} Licensed under CC BY-NC 4.0 general public license": (
            (48_008, 1, 48_005, 48_005, "gpl", "cc-by-nc,gpl", 1.0)
        ),
    }
    scan = scan_licenses(documents(spark, [*EDGE_CASE_ROWS, *enumerate(cases, 10)]))
    word_counts = [0, 0, 0, 1, 120, 120, 120, 120, 10, 60_000]
    unlabelled_rows = [
        (row[0], n_words, 0, None, None, "", "", 0.0)
        for row, n_words in zip(EDGE_CASE_ROWS, word_counts)
    ]
    assert_rows_equal(
        scan.documents,
        [*unlabelled_rows, *((n, *case) for n, case in enumerate(cases.values(), 10))],
    )
    assert "Python" not in get_physical_plan(scan.documents)


def test_rejects_template_longer_than_stride():
    with pytest.raises(ValueError, match="stride"):
        scan_licenses(None, {"long": [prose(1, 49)]})
