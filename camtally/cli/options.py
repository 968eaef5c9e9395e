"""Shared argparse helpers for defining commands and parsing option values."""

import argparse
import inspect
from collections.abc import Callable
from datetime import UTC, date, datetime


def add_group(subparsers, name: str, summary: str):
    """Add a command group and return its subparsers."""
    parser = subparsers.add_parser(name, help=summary, description=summary)
    return parser.add_subparsers(required=True, metavar="JOB")


def add_command(
    subparsers, name: str, run: Callable, **path_options: str
) -> argparse.ArgumentParser:
    """Add a command with required path options, using ``run``'s first docstring line as help."""
    summary = run.__doc__.splitlines()[0]
    parser = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    parser.set_defaults(run=run)
    for option, help_text in path_options.items():
        parser.add_argument(
            f"--{option}", required=True, metavar="PATH", help=help_text
        )
    return parser


def add_parameters(parser: argparse.ArgumentParser, function: Callable) -> list[str]:
    """Add an option for each function parameter with a default and return the parameter names."""
    type_converters = {int: int, date: date.fromisoformat, datetime: instant}
    names = []
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.default is not parameter.empty:
            names.append(name)
            is_path = parameter.default is None
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=type_converters.get(parameter.annotation, str),
                default=parameter.default,
                metavar="PATH" if is_path else None,
                help=None if is_path else "default: %(default)s",
            )
    return names


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be at least 1, not {text}")
    return int(text)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
