"""Argument validation and conversion helpers shared by operators and jobs."""

from collections.abc import Sequence
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Columns = ColumnOrName | Sequence[ColumnOrName]


def require_positive(name: str, value: int) -> None:
    """Raise ``ValueError`` unless ``value`` is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {value!r}")


def require_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` is in the range (0, 1]."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, not {value!r}")


def as_list(columns: Columns) -> list[ColumnOrName]:
    """Convert a single column or a sequence of columns to a list."""
    return [columns] if isinstance(columns, (str, Column)) else list(columns)


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, leaving column expressions unchanged."""
    return F.col(column) if isinstance(column, str) else column
