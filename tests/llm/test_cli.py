"""End-to-end tests for the corpus CLI, from argument parsing to output tables."""

import pytest

from camtally.llm.cli import parse_arguments, run_command
from tests.compare import assert_rows_equal
from tests.llm.corpus import prose
from tests.llm.test_queries import write_tables
from tests.llm.test_token_counts import reference_token_ids

TEXTS = [(n, prose(n)) for n in range(12)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner whose input documents all start with the same boilerplate line."""
    (tmp_path / "tables").mkdir()
    rows = [(n, f"Accept cookies\n{text}", "en", "web", None) for n, text in TEXTS]
    data_dir = write_tables(tmp_path / "tables", documents=rows)
    return lambda *args: run_command(
        spark, parse_arguments([*args, "--tables", data_dir])
    )


def test_stage_reads_output_of_previous_stage(spark, run, tmp_path):
    trimmed_path = f"{tmp_path}/trimmed"
    packed_path = f"{tmp_path}/packed"
    run("stage", "remove_boilerplate", "--output", trimmed_path)
    run("stage", "pack", "--documents", trimmed_path, "--output", packed_path)
    assert_rows_equal(spark.read.parquet(trimmed_path).select("doc_id", "text"), TEXTS)
    expected_lengths = [(n, len(reference_token_ids(text)) + 1) for n, text in TEXTS]
    first_pieces_df = spark.read.parquet(packed_path).filter("start = 0")
    assert_rows_equal(first_pieces_df.select("doc_id", "doc_tokens"), expected_lengths)


def test_rerunning_report_overwrites_output(spark, run, tmp_path):
    for _ in range(2):
        run("report", "repeated_lines", "--output", f"{tmp_path}/lines")
    report_df = spark.read.parquet(f"{tmp_path}/lines")
    assert_rows_equal(
        report_df.select("doc_id", "n_dropped"), [(n, 1) for n, _ in TEXTS]
    )


@pytest.mark.parametrize("output", ["tables/documents.parquet", "trimmed"])
def test_rejects_output_path_that_overlaps_input(run, tmp_path, output):
    path_args = "--documents", f"{tmp_path}/trimmed", "--output", f"{tmp_path}/{output}"
    with pytest.raises(ValueError, match="overlaps"):
        run("stage", "pack", *path_args)
