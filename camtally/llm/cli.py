"""Command-line interface that runs one corpus stage or report and writes it to a given path."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from camtally.cli.options import add_command, add_group
from camtally.llm import queries, recipe
from camtally.session import get_session
from camtally.sources.sinks import check_output_path, replace_table
from camtally.sources.tables import Tables
from camtally.sources.workspace import discarding_intermediates

_STAGES = (
    recipe.remove_toxic,
    recipe.remove_boilerplate,
    recipe.remove_near_duplicates,
    recipe.sample_mixture,
    recipe.pack,
)
_REPORTS = (
    queries.near_duplicates,
    queries.source_mixture,
    queries.toxicity_grades,
    queries.packed_pieces,
    queries.nearest_vectors,
    queries.repeated_lines,
    queries.token_counts,
    queries.license_labels,
)
_PATHS = {
    "tables": "the folder of TABLE.parquet inputs",
    "output": "the Parquet table to write",
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="camtally.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    stages = add_group(commands, "stage", "Apply one stage of the corpus pipeline.")
    for stage in _STAGES:
        add_command(stages, stage.__name__, stage, **_PATHS).add_argument(
            "--documents",
            metavar="PATH",
            help="an earlier stage's output; default: the folder's",
        )
    reports = add_group(commands, "report", "Describe a corpus without changing it.")
    for report in _REPORTS:
        add_command(reports, report.__name__, report, **_PATHS)
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the command, overwrite any existing output and clean up intermediate tables."""
    documents_path = vars(args).get("documents") or Tables(spark, args.tables).path(
        "documents"
    )
    check_output_path(spark, args.output, [args.tables, documents_path])
    inputs = [spark.read.parquet(documents_path)] if args.command == "stage" else []
    with discarding_intermediates(spark):
        replace_table(args.run(spark, *inputs, args.tables), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a Spark session scoped to that command."""
    args = parse_arguments(argv)
    with get_session(f"camtally.llm {args.run.__name__}") as spark:
        run_command(spark, args)
