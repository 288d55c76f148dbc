"""Skew-aware equi-joins that salt hot keys.

Each returns the same result as a regular join: null keys never match, and the join keys appear once, as the
leading columns. A right side read from small files is broadcast, which avoids shuffling the left side regardless
of skew. Otherwise hot keys are salted; if there are none, a regular join is used.

Detecting hot keys evaluates a side one extra time. When that side is expensive, pass as ``probe`` a cheaper
DataFrame with the same keys, such as the table before deduplication, or the hot keys themselves if known.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import not_null
from ledgerflow.operators.skew import HotKeys, find_hot_keys, estimate_input_bytes
from ledgerflow.sources.scratch import materialize

SkewProbe = DataFrame | HotKeys | None

_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"
_FOUND = "_found"


class SaltedJoin(NamedTuple):
    """Both sides of a join, salted so that neither is skewed on the join columns ``on``."""

    left: DataFrame
    right: DataFrame
    on: list[str]

    def join(self, how: str) -> DataFrame:
        return self.left.join(self.right, self.on, how).drop(_LEFT_SALT, _RIGHT_SALT)


def salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys | None = None,
) -> SaltedJoin:
    """Salt each side's hot keys and replicate the other side's matching rows across all salt buckets."""
    join_keys = left_hot_keys.keys
    if left_hot_keys:
        left = left_hot_keys.scatter(left, _LEFT_SALT)
        right = left_hot_keys.replicate(right, _LEFT_SALT)
        join_keys.append(_LEFT_SALT)
    if right_hot_keys:
        left = right_hot_keys.replicate(left, _RIGHT_SALT)
        right = right_hot_keys.scatter(right, _RIGHT_SALT)
        join_keys.append(_RIGHT_SALT)
    return SaltedJoin(left, right, join_keys)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: SkewProbe = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if can_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salt_join_sides(rows, table, _resolve_hot_keys(rows, keys, probe)).join(how)


def materialize_for_join(table: DataFrame, label: str) -> DataFrame:
    """Materialize a table so that joins see its actual size, unless it can already be broadcast.

    Intended for tables that are usually much smaller than their inputs.
    """
    return table if can_broadcast(table) else materialize(table, label)


def pair(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_probe: SkewProbe = None,
    right_probe: SkewProbe = None,
) -> DataFrame:
    """Perform a many-to-many join. A key that is hot on both sides is spread over all combinations of both salts.

    In a left join, ``right_probe`` must only contain keys that are present in ``right``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A pairing cannot be a {how} join")
    if can_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)
    left_hot_keys = _resolve_hot_keys(left, keys, left_probe)
    right_hot_keys = _resolve_hot_keys(right, keys, right_probe, with_null=False)
    salted = salt_join_sides(left, right, left_hot_keys, right_hot_keys)
    if how == "inner" or not right_hot_keys:
        return salted.join(how)
    # A right-side hot key always has matches, so a left row replicated to an empty salt bucket is not unmatched.
    joined_df = salted.left.join(
        salted.right.withColumn(_FOUND, F.lit(True)), salted.on, how
    )
    keep_unmatched = (F.col(_RIGHT_SALT) == 0) & ~(
        right_hot_keys.holds_row() & not_null(*keys)
    )
    return joined_df.filter(F.col(_FOUND) | keep_unmatched).drop(
        _LEFT_SALT, _RIGHT_SALT, _FOUND
    )


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], probe: SkewProbe = None
) -> DataFrame:
    """Return the ``rows`` whose key occurs in ``other``, preserving column order."""
    return lookup(
        rows, other.select(*keys).distinct(), keys, "left_semi", probe
    ).select(*rows.columns)


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], probe: SkewProbe = None
) -> DataFrame:
    """Return the ``rows`` whose key is null or does not occur in ``other``, preserving column order."""
    return lookup(
        rows, other.select(*keys).distinct(), keys, "left_anti", probe
    ).select(*rows.columns)


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the join keys in ``rows``, if those keys can be broadcast.

    The filter scans the table without shuffling it, so a later join only processes the matching rows.
    The table is returned unchanged if it can already be broadcast or there are too many keys.
    """
    if can_broadcast(table):
        return table
    keys_df = materialize(rows.select(*keys).distinct(), "wanted-keys")
    return (
        materialize(lookup(table, keys_df, keys, "left_semi"), "narrowed")
        if can_broadcast(keys_df)
        else table
    )


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the total size of the table's input files is within the session's broadcast threshold."""
    return (
        estimate_input_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _resolve_hot_keys(
    df: DataFrame, keys: Sequence[str], probe: SkewProbe, with_null: bool = True
) -> HotKeys:
    if isinstance(probe, HotKeys):
        return probe
    probe_df = df if probe is None else probe
    return find_hot_keys(
        probe_df if with_null else probe_df.filter(not_null(*keys)), keys
    )
