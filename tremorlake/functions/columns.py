"""Helpers for columns of any data type."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row when selected.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    a message once per filtered field. A generator acts as an optimizer barrier that prevents this.
    """
    return explode_outer(array(expression))
