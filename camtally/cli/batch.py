"""Commands for the batch jobs."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from camtally.catalog import Reader, discover_queries
from camtally.cli.options import add_command, add_group, add_parameters, positive
from camtally.model import DETECTIONS, LOCATION_UPDATES, LOCATIONS
from camtally.operators.skew import DEFAULT_SALT_BUCKETS
from camtally.plans.locations.directory import LocationStore
from camtally.plans.ranking.core import DEFAULT_TOP_N
from camtally.plans.ranking.incremental import IncrementalRanking
from camtally.plans.ranking.job import PREVIEW_ROWS, preview, run_job
from camtally.sources.sinks import check_output_path, replace_table
from camtally.sources.synthetic import generate_detections, generate_locations
from camtally.sources.tables import Tables, read_table
from camtally.sources.versions import read_current
from camtally.sources.workspace import discarding_intermediates


def add_commands(subparsers) -> None:
    parser = add_command(
        subparsers, "rank", _rank, output="the ranking; earlier output is replaced"
    )
    parser.add_argument("--detections", "--input-a", required=True, metavar="PATH")
    parser.add_argument("--locations", "--input-b", required=True, metavar="PATH")
    parser.add_argument(
        "--top", "--top-x", required=True, type=positive, help="items per location"
    )
    parser.add_argument(
        "--hot-locations", nargs="+", type=int, default=(), metavar="ID"
    )
    parser.add_argument(
        "--splits", type=positive, default=DEFAULT_SALT_BUCKETS, help="per hot location"
    )

    parser = add_command(subparsers, "preview", _preview, ranking="a written ranking")
    parser.add_argument("--rows", type=positive, default=PREVIEW_ROWS)

    parser = add_command(
        subparsers,
        "update",
        _update,
        detections="the new load",
        locations="the location table",
        store="the stored detections, counts and ranking",
    )
    parser.add_argument(
        "--load", required=True, help="the load's name; each is applied once"
    )
    parser.add_argument(
        "--top", type=positive, default=DEFAULT_TOP_N, help="items per location"
    )

    add_command(
        subparsers,
        "refresh-locations",
        _refresh_locations,
        locations="the starting table, used the first time only",
        updates="additions, renames and removals",
        store="the versions of the merged table",
        output="the locations that exist now; earlier output is replaced",
    )

    parser = add_command(
        subparsers, "show", _show, table="a table that a stream or update keeps"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="write here instead of printing"
    )

    parser = add_command(subparsers, "generate", _generate)
    parser.add_argument("--output-dir", required=True, metavar="PATH")
    parser.add_argument(
        "--num-detections", type=positive, default=2000, help="distinct ids"
    )
    parser.add_argument("--num-locations", type=positive, default=20)
    parser.add_argument("--num-cameras", type=positive, default=50)
    parser.add_argument("--duplicate-rate", type=float, default=0.1)
    parser.add_argument("--seed", type=int, default=42)

    query_subparsers = add_group(
        subparsers, "query", "Run a named job over a folder of tables."
    )
    for name, query in discover_queries().items():
        parser = add_command(
            query_subparsers, name, query.run, tables="a folder of NAME.parquet tables"
        )
        parameter_names = add_parameters(parser, query.run)
        if "output" not in parameter_names:
            parser.add_argument(
                "--output", metavar="PATH", help="write here instead of printing"
            )
        parser.set_defaults(run=_query, query=query.run, parameters=parameter_names)


def _rank(spark: SparkSession, given: Namespace) -> None:
    """Write the top N detected items for each known location."""
    paths = given.detections, given.locations, given.output
    run_job(spark, *paths, given.top, given.hot_locations, given.splits)


def _preview(spark: SparkSession, given: Namespace) -> None:
    """Print the first rows of a ranking in sorted order."""
    preview(spark.read.parquet(given.ranking), given.rows).show(
        given.rows, truncate=False
    )


def _update(spark: SparkSession, given: Namespace) -> None:
    """Incrementally update a stored ranking with a new batch of detections."""
    detections_df = read_table(spark, given.detections, DETECTIONS)
    locations_df = read_table(spark, given.locations, LOCATIONS)
    IncrementalRanking(spark, given.store, given.top).apply(
        detections_df, locations_df, given.load
    )


def _refresh_locations(spark: SparkSession, given: Namespace) -> None:
    """Merge updates into the stored location table and publish the result."""
    check_output_path(
        spark, given.output, [given.locations, given.updates, given.store]
    )
    store = LocationStore(spark, given.store)
    store.start_from(read_table(spark, given.locations, LOCATIONS))
    store.merge(read_table(spark, given.updates, LOCATION_UPDATES))
    replace_table(store.read(), given.output)


def _generate(spark: SparkSession, given: Namespace) -> None:
    """Generate synthetic detection and location tables."""
    sizes = given.num_detections, given.num_locations, given.num_cameras
    sample_tables = {
        "detections": generate_detections(
            spark, *sizes, given.duplicate_rate, given.seed
        ),
        "locations": generate_locations(spark, given.num_locations),
    }
    for name, df in sample_tables.items():
        path = Tables(spark, given.output_dir).path(name)
        print(f"{path}: {replace_table(df, path).count()} rows")


def _show(spark: SparkSession, given: Namespace) -> None:
    """Print or export the current version of a stored table."""
    _show_or_export(spark, read_current, given.table, given.output)


def _query(spark: SparkSession, given: Namespace) -> None:
    query = partial(
        given.query, **{name: getattr(given, name) for name in given.parameters}
    )
    with discarding_intermediates(spark):
        if given.output and "output" in given.parameters:
            # The query writes to the output path itself, using its own layout.
            check_output_path(spark, given.output, [given.tables])
            query(spark, given.tables)
        else:
            _show_or_export(spark, query, given.tables, given.output)


def _show_or_export(
    spark: SparkSession, read: Reader, source: str, output: str | None
) -> None:
    if output is None:
        read(spark, source).show(PREVIEW_ROWS, truncate=60)
    else:
        check_output_path(spark, output, [source])
        replace_table(read(spark, source), output)
