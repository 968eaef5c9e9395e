"""Command-line interface. Each module registers subcommands and sets ``run`` to their handlers."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from camtally.cli import archive, batch, detector, stream
from camtally.session import get_session

DEFAULT_COMMAND = "rank"


def parse_arguments(argv: Sequence[str]) -> argparse.Namespace:
    """Parse command-line arguments, defaulting to ``rank`` if they start with an option."""
    parser = argparse.ArgumentParser(
        prog="camtally", description="Count, rank, audit and archive camera detections."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for module in (batch, stream, archive, detector):
        module.add_commands(subparsers)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv = [DEFAULT_COMMAND, *argv]
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, or in a new one that is stopped afterwards."""
    args = parse_arguments(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("camtally").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    spark = active_session or get_session(f"camtally {args.command}")
    try:
        args.run(spark, args)
    finally:
        if active_session is None:
            spark.stop()
