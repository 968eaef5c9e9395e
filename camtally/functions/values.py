"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Build a struct of the columns that sorts like ``ORDER BY ... NULLS LAST``.

    Taking its ``min`` selects one whole row and can be combined with other aggregates.
    """
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)


def has_multiple_values(name: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    is_partially_null = F.count(name).between(1, F.count("*") - 1)
    return is_partially_null | ~F.min(name).eqNullSafe(F.max(name))


def required(name: str) -> Column:
    """Return the column unchanged, failing the job if it contains a null."""
    return F.coalesce(name, F.raise_error(f"column {name} must not hold null")).alias(
        name
    )


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one output row per mapping of column names to values."""
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return F.inline(F.array(*structs))
