"""Tests for upserts, batch backlogs and merge validation."""

import math
from functools import reduce

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from ledgerflow.operators.batches import PendingBatches, build_version_history
from ledgerflow.operators.merge import (
    AmbiguousMerge,
    build_change_log,
    find_new_keys,
    upsert,
)
from ledgerflow.operators.schemas import SchemaMismatch
from ledgerflow.operators.validation import (
    MAX_PAIRED_TARGET_ROWS,
    find_changed_keys,
    check_inserted,
    check_merged,
    check_updated,
)
from tests.support import assert_rows

KEY = ["key"]
ROWS = "key string, value int"
BATCHES = "key string, value int, batch int"
TARGET = [
    ("kept", 1),
    ("changed", 1),
    ("twice", 1),
    ("twice", 2),
    (None, 1),
    ("Case", 1),
]
SOURCE = [
    ("changed", None),
    ("twice", 9),
    ("new", 1),
    ("new", 1),
    (None, 2),
    ("case", 2),
]

_rows = st.lists(
    st.tuples(st.sampled_from([None, *"abcdef"]), st.sampled_from([None, 1, 2])),
    min_size=2,
    max_size=10,
)


def merged_by_hand(target, source, update=True, insert=True):
    source_by_key = {row[0]: row for row in source if row[0] is not None}
    target_keys = {key for key, _ in target} - {None}
    return [source_by_key.get(row[0], row) if update else row for row in target] + [
        row for row in source if insert and row[0] not in target_keys
    ]


@pytest.mark.parametrize(
    ("update", "insert"), [(True, True), (True, False), (False, True), (False, False)]
)
def test_upsert_updates_matched_and_inserts_unmatched_rows(
    frame, either_size, update, insert
):
    merged = upsert(
        frame(TARGET, ROWS),
        frame(SOURCE, ROWS).select("value", "key"),
        KEY,
        update,
        insert,
    )
    assert_rows(merged, merged_by_hand(TARGET, SOURCE, update, insert))


def test_identical_source_rows_make_update_ambiguous(frame):
    target = frame(TARGET, ROWS)
    source = frame([("kept", 5)] * 2, ROWS)
    with pytest.raises(AmbiguousMerge, match="for 1 values of key, such as kept"):
        upsert(target, source, KEY)
    assert_rows(upsert(target, source, KEY, update=False), TARGET)


def test_upsert_rejects_mismatched_column_types(frame):
    with pytest.raises(SchemaMismatch, match="mistyped columns: value"):
        upsert(frame(TARGET, ROWS), frame(SOURCE, "key string, value long"), KEY)


@given(target=_rows, batches=st.lists(_rows, min_size=1, max_size=4))
@example(target=[("a", 0)], batches=[[("a", 1), ("a", 1)], [("a", 2), ("a", None)]])
def test_backlog_merge_matches_sequential_batch_merges(frame, target, batches):
    def get_valid_rows(batch):
        return [
            row
            for row in set(batch)
            if row[0] is not None and [key for key, _ in set(batch)].count(row[0]) == 1
        ]

    rows = [(*row, batch_id) for batch_id, batch in enumerate(batches) for row in batch]
    backlog = PendingBatches(frame(rows, BATCHES), KEY, ["batch"])
    expected = reduce(merged_by_hand, map(get_valid_rows, batches), target)
    assert_rows(upsert(frame(target, ROWS), backlog.winners(), KEY), expected)
    rejected = [
        (key, value, batch_id)
        for key, value, batch_id in rows
        if (key, value) not in get_valid_rows(batches[batch_id])
    ]
    assert_rows(backlog.set_aside().drop("reason"), rejected)


def test_reverting_to_earlier_values_creates_new_version(frame, either_size):
    df = frame(
        [
            ("a", None, 1),
            ("a", None, 2),
            ("a", 5, 4),
            ("a", 6, 5),
            ("a", 7, 5),
            ("a", None, 6),
        ]
        * 9,
        BATCHES,
    )
    assert_rows(
        build_version_history(df, KEY, "batch"),
        [("a", None, 1, 4), ("a", 5, 4, 6), ("a", None, 6, None)],
    )


def test_null_key_is_always_new(frame):
    assert_rows(
        find_new_keys(frame(SOURCE, ROWS), frame(TARGET, ROWS), KEY),
        [("new",), ("case",), (None,)],
    )


def test_change_log_distinguishes_updates_from_unchanged_rows(frame):
    changes = build_change_log(
        frame(TARGET, ROWS), frame([("twice", 2), ("new", 1)], ROWS), KEY
    )
    expected = [
        ("twice", "update", "value"),
        ("twice", "unchanged", None),
        ("new", "insert", None),
    ]
    assert_rows(changes.select("key", "change_type", "changed_columns"), expected)


def test_find_changed_keys_detects_value_and_row_count_changes(frame, either_size):
    old = frame(
        [("same", None), ("gone", 1), ("copied", 1), ("edited", 1)] + [(None, 1)] * 30,
        ROWS,
    )
    new = frame(
        [("same", None), ("new", 1), ("copied", 1), ("copied", 1), ("edited", 2)]
        + [(None, 1)] * 29,
        ROWS,
    )
    changed = [
        ("copied", "changed", 1, 2),
        ("edited", "changed", 1, 1),
        (None, "changed", 30, 29),
    ]
    assert_rows(
        find_changed_keys(old, new, KEY),
        [("gone", "removed", 1, 0), ("new", "added", 0, 1), *changed],
    )


def test_validation_checks_before_and_after_merge(frame):
    source, target, merged = (
        frame(rows, ROWS) for rows in (SOURCE, TARGET, merged_by_hand(TARGET, SOURCE))
    )
    assert_rows(check_merged(source, target, KEY), [(2, 2, 1, 2)])
    assert_rows(check_merged(source, merged, KEY), [(4, 0, 1, 0)])
    assert_rows(check_inserted(source, merged, KEY), [(4, 0, 1, False)])
    assert_rows(
        check_inserted(source.filter("key IS NOT NULL"), merged, KEY), [(4, 0, 0, True)]
    )


def test_value_shifted_to_adjacent_column_is_reported_as_stale(frame):
    schema = "key string, one string, other string"
    assert (
        check_merged(
            frame([("a", "x", None)], schema), frame([("a", None, "x")], schema), KEY
        )
        .first()
        .stale_keys
    )


def test_hot_keys_are_compared_without_pairwise_join(frame):
    schema = "key string, value double"
    copies = MAX_PAIRED_TARGET_ROWS
    staged = frame(
        [("crowded", math.nan), ("crowded", None), ("crowded", 7.0), ("few", -0.0)],
        schema,
    )
    target = frame(
        [("crowded", math.nan), ("crowded", None)] * copies
        + [("few", 0.0), ("few", 1.0)],
        schema,
    )
    assert_rows(
        check_updated(staged, target, KEY), [("value", 6 * copies + 2, 4 * copies + 1)]
    )
