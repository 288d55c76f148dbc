"""Helpers for referencing and evaluating columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(name: ColumnOrName) -> Column:
    """Reference a column by its exact name, escaping dots and backticks. A Column is returned unchanged."""
    return F.col("`" + name.replace("`", "``") + "`") if isinstance(name, str) else name


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row. Select the result as its own column.

    Spark inlines a plain projection into every filter that uses it, but it does not inline a generator.
    """
    return F.explode(F.array(expr))
