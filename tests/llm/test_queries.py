"""Tests for the corpus queries and pipeline on sample, synthetic and empty tables."""

import zlib

import numpy as np
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from camtally.llm import queries, sql
from camtally.llm.texts import DOCUMENT_COLUMNS
from camtally.sources.workspace import materialize
from tests.build import save
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import reference_token_counts, reference_token_ids

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}


def write_tables(data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        save(
            data_dir / f"{name}.parquet",
            StructType.fromDDL(schema),
            rows_by_table.get(name, []),
        )
    return str(data_dir)


def load_sample_texts(data_dir):
    return dict(
        zip(
            *run_sql("SELECT doc_id, text FROM documents", data_dir)
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    ("query", "stated"),
    [
        (queries.nearest_vectors, sql.NEAREST_VECTORS),
        (queries.repeated_lines, sql.REPEATED_LINES),
    ],
    ids=["vectors", "lines"],
)
def test_results_match_reference_sql(spark, sample_folder, query, stated):
    assert_matches_sql(query(spark, sample_folder), stated, sample_folder)


def test_token_counts_match_reference_tokenizer(spark, sample_folder):
    expected_counts = reference_token_counts(load_sample_texts(sample_folder).items())
    actual_df = queries.token_counts(spark, sample_folder).drop(
        "n_chunks", "overlap_chars"
    )
    assert_rows_equal(actual_df, [(*row, row[2] > 2048) for row in expected_counts])


def test_packed_pieces_cover_documents_exactly_and_fill_sequences(spark, sample_folder):
    ids_by_doc = {
        n: [*reference_token_ids(text), 2]
        for n, text in load_sample_texts(sample_folder).items()
    }
    pieces = sorted(queries.packed_pieces(spark, sample_folder).collect())
    covered_tokens = dict.fromkeys(ids_by_doc, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (covered_tokens[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        covered_tokens[doc_id] += length
    assert covered_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sum(covered_tokens.values()) > 0.99 * 4096 * len(
        {piece.sequence_id for piece in pieces}
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.source_mixture,
        queries.toxicity_grades,
        queries.packed_pieces,
        queries.nearest_vectors,
        queries.repeated_lines,
        queries.token_counts,
        queries.license_labels,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    # The insults are made up.
    toxic_rows = [
        (n, f"{prose(n)} grobnik blugg snarfle grobnik") for n in range(100, 140)
    ]
    clean_rows = [(n, prose(n)) for n in range(200, 320)]
    rows_with_boilerplate = [
        (n, f"Accept cookies\n{text}" if n % 4 == 0 else text) for n, text in clean_rows
    ]
    duplicates = [(400, prose(200)), (401, replace_random_words(prose(201), 1, 1))]
    rows = [
        (n, text, "en", "web" if position % 5 else None, None)
        for position, (n, text) in enumerate(
            [*toxic_rows, *rows_with_boilerplate, *duplicates, *EDGE_CASE_ROWS]
        )
    ]
    labels = [
        *((n, 1) for n, _ in toxic_rows[:30]),
        *((n, 0) for n, _ in clean_rows[:90]),
    ]
    data_dir = write_tables(tmp_path, documents=rows, labels=labels)

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    stage_outputs = []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        result_df = materialize(stage(spark, docs_df, data_dir), name)
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        stage_outputs.append(result_df.select("doc_id", "text"))
        docs_df = with_conflicting_columns(result_df)

    normalized_edge_cases = [(n, text or "") for n, text in EDGE_CASE_ROWS]
    assert_rows_equal(
        stage_outputs[0], [*rows_with_boilerplate, *duplicates, *EDGE_CASE_ROWS]
    )
    assert_rows_equal(
        stage_outputs[1], [*clean_rows, *duplicates, *normalized_edge_cases]
    )
    assert_rows_equal(
        stage_outputs[2], {*clean_rows, *normalized_edge_cases} - {(2, "")}
    )
    sampled_rows = rows_of(stage_outputs[3])
    assert sampled_rows and sampled_rows < rows_of(stage_outputs[2])
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    first_pieces_df = (
        pack(spark, docs_df, data_dir)
        .filter("start = 0")
        .select("doc_id", "doc_tokens")
    )
    assert_rows_equal(
        first_pieces_df,
        [(n, len(reference_token_ids(text)) + 1) for n, text in sampled_rows],
    )
