"""Tests for toxicity grading. All insults are made up."""

import random

import numpy as np
import pytest

from camtally.llm import toxicity
from camtally.llm.ordinal import SparseMatrix, fit_cumulative_logit
from tests.build import table
from tests.compare import assert_rows_equal
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents, prose

INSULTS = ["grobnik", "snarfle", "würzwart", "blugg"]
INSULTS_PER_GRADE = (0, 3, 12, 40)
LABELS_SCHEMA = "doc_id long, grade int"


def graded_text(doc_id):
    insults = random.Random(doc_id).choices(INSULTS, k=INSULTS_PER_GRADE[doc_id % 4])
    return doc_id, f"{prose(doc_id, 80 + doc_id % 50)} {', '.join(insults).title()}!"


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = documents(
        spark, [*map(graded_text, range(400)), graded_text(7), (None, "no id")]
    )
    edge_case_labels = [(None, 3), (0, None), (7, 0), (999, 3)]
    labels_df = table(
        spark, LABELS_SCHEMA, [*((n, n % 4) for n in range(400)), *edge_case_labels]
    )
    return toxicity.sample_examples(
        docs_df, labels_df, max_examples=300, max_features=4
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng, n_samples = np.random.default_rng(0), 30_000
    features = rng.normal(size=(n_samples, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.5, 2]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=n_samples)
    )
    sparse_features = SparseMatrix(*np.nonzero(features), features.ravel(), 3)
    fitted_params = np.concatenate(fit_cumulative_logit(sparse_features, ranks, 0.1))
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.06)


def test_sample_respects_example_and_feature_limits(examples):
    assert (len(examples.grades), len(examples.vocabulary)) == (300, 4)


def test_predicts_grades_of_held_out_documents(spark, examples):
    model = toxicity.fit_severity_model(examples)
    assert list(model.thresholds) == sorted(model.thresholds)
    docs_df = documents(spark, map(graded_text, range(1000, 1200)))
    rows = toxicity.grade_documents(docs_df, model).collect()
    assert all(row.is_toxic == (row.doc_id % 4 > 0) for row in rows)
    assert np.mean([row.grade == row.doc_id % 4 for row in rows]) > 0.97
    assert np.mean([abs(row.expected_severity - row.doc_id % 4) for row in rows]) < 0.1


def test_detects_unseen_word_forms_by_stem(spark):
    def make_row(doc_id):
        word_forms = (
            f"grobnik{suffix}{doc_id}" for suffix in ("ish", "ery", "ed") if doc_id % 2
        )
        return doc_id, " ".join([prose(doc_id), *word_forms])

    labels_df = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(100)])
    examples = toxicity.sample_examples(
        documents(spark, map(make_row, range(100))), labels_df
    )
    held_out_df = documents(spark, map(make_row, range(100, 160)))
    graded_df = toxicity.grade_documents(
        held_out_df, toxicity.fit_severity_model(examples)
    )
    assert_rows_equal(
        graded_df.select("doc_id", "is_toxic"),
        [(n, n % 2 == 1) for n in range(100, 160)],
    )


def test_refines_binary_labels_into_grades_by_intensity(examples):
    refined_grades = toxicity.grade_by_intensity(examples, 3).grades
    assert ((refined_grades > 0) == (examples.grades > 0)).all()
    assert (refined_grades == examples.grades).mean() > 0.9


def test_preserves_clean_edge_case_rows_and_detects_toxicity_at_end_of_long_text(
    spark, examples
):
    toxic_row = (8, prose("calm", 50_000) + " blugg grobnik" * 3000)
    docs_df = documents(spark, [*EDGE_CASE_ROWS, toxic_row])
    clean_df = toxicity.drop_toxic(docs_df, toxicity.fit_severity_model(examples))
    assert_rows_equal(
        clean_df,
        [(*row, *["kept"] * len(CONFLICTING_COLUMNS)) for row in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(4, 2), (1, 2)], 2)])
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    examples = toxicity.sample_examples(docs_df, table(spark, LABELS_SCHEMA, labels))
    model = toxicity.fit_severity_model(examples)
    expected_prediction = (float(grade), grade, float(grade > 0), grade > 0)
    assert_rows_equal(
        toxicity.grade_documents(docs_df, model),
        [(row[0], *expected_prediction) for row in EDGE_CASE_ROWS],
    )
