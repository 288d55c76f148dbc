"""Column expressions for parsing and transforming monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ColumnOrName, column
from ledgerflow.functions.predicates import is_finite

_NUMBER_PATTERN = (
    r"\A(?: *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+|NaN|-?Inf)\z"
)


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation, NaN, Inf or -Inf. Unlike a cast, return null for ``5f`` and ``0x1p3``."""
    return F.when(column(text).rlike(_NUMBER_PATTERN), column(text).try_cast("double"))


def finite_or_null(amount: ColumnOrName) -> Column:
    """Replace NaN and infinite amounts with null so that aggregates skip them."""
    return F.when(is_finite(amount), column(amount))


def credit(amount: ColumnOrName) -> Column:
    """Return the amount if it is positive, otherwise 0."""
    return F.when(column(amount) > 0, column(amount)).otherwise(0.0)


def debit(amount: ColumnOrName) -> Column:
    """Return the absolute value of the amount if it is negative, otherwise 0."""
    return F.when(column(amount) < 0, -column(amount)).otherwise(0.0)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round the amount to two decimal places."""
    return F.round(column(amount), 2)
