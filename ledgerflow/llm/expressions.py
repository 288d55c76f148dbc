"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ColumnOrName, column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(column(text).cast("string"), F.lit(""))


def extract_words(text: ColumnOrName) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def assign_fold(key: ColumnOrName, num_folds: int) -> Column:
    """Assign a key to a fold using the CRC-32 of its string value modulo ``num_folds``. Null keys go to fold 0."""
    return F.crc32(text_or_empty(key).cast("binary")) % num_folds
