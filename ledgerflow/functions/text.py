"""Normalization of manually entered text. IDs are never normalized: their case and whitespace are significant."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ColumnOrName, column


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase a name or category."""
    return F.lower(F.trim(column(text)))


def normalize_email(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address, or return null if it has no @."""
    return F.when(column(text).contains("@"), normalize_text(text))


def normalize_phone(text: ColumnOrName) -> Column:
    """Strip non-digit characters from a phone number, or return null if it has no digits."""
    return F.nullif(F.regexp_replace(column(text), "[^0-9]+", ""), F.lit(""))


def mask_digits(text: ColumnOrName) -> Column:
    """Replace every digit with 9, so ``03/05/2024`` becomes ``99/99/9999``."""
    return F.translate(column(text), "012345678", "9" * 9)


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase letter sequences. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(column(text), F.lit(""))), F.lit(r"\p{L}+"), 0
    )
