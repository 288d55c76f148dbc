"""Similarity self-join that finds all string pairs within edit distance 2 without a cross join.

The shorter string is split into segments. Two edits affect at most two segments, so the others occur unchanged
in the longer string, at positions known to within one character (the pigeonhole filter of Li et al., "Pass-Join",
VLDB 2011). Strings are joined on a hash of all but two segments, and Levenshtein distance is computed only for
those candidates. There are no false negatives.

More segments mean more signatures per string but fewer false positives, so larger blocks use more segments.
"""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup, salt_join_sides
from ledgerflow.operators.skew import (
    before_fan_out,
    find_hot_keys_in_sample,
    sample_for_skew,
)
from ledgerflow.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
# Maps the minimum row count of a block to the number of segments per string.
PIECES_BY_BLOCK_SIZE = {0: 3, 1_000: 4, 20_000: 6, 1_000_000: 8}


class _Alignment(NamedTuple):
    """The two segments that may contain edits, the length difference, and the offset of the text between them."""

    first: int
    second: int
    growth: int
    shift: int


def find_similar_text_pairs(rows: DataFrame, block: str, text: str) -> DataFrame:
    """Return the unique pairs of distinct strings that share a blocking key and are within edit distance 2.

    An edit inserts, deletes or replaces a code point. Output columns: ``block``, text_a, text_b and distance.
    """
    texts = rows.select(block, F.col(text).alias("text")).distinct()
    num_segments = F.greatest(
        *(
            F.when(F.count("*") >= size, count)
            for size, count in PIECES_BY_BLOCK_SIZE.items()
        )
    )
    blocks = rows.groupBy(block).agg(num_segments.alias("pieces"))
    texts = materialize(lookup(texts, blocks, [block], "inner", probe=rows), "texts")

    # A string's longer-side signatures include its shorter-side ones, so one hot key search covers both join sides.
    hot_keys = find_hot_keys_in_sample(
        _build_signatures(sample_for_skew(texts), block, as_longer=True),
        ["signature", block],
    )
    texts = before_fan_out(texts)
    # Spark's size estimate misses the dozens of signatures per string, so without the hint it might broadcast them.
    shorter = (
        _build_signatures(texts, block, as_longer=False)
        .withColumnRenamed("text", "text_a")
        .hint("merge")
    )
    longer = _build_signatures(texts, block, as_longer=True).withColumnRenamed(
        "text", "text_b"
    )
    in_order = F.struct(F.length("text_a"), "text_a") < F.struct(
        F.length("text_b"), "text_b"
    )
    return (
        salt_join_sides(longer, shorter, hot_keys, hot_keys)
        .join("inner")
        .filter(in_order)
        .select(
            block,
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )


def _build_signatures(texts: DataFrame, block: str, as_longer: bool) -> DataFrame:
    """Build one signature per string and alignment by hashing all but two of the string's segments."""
    map_entries_sql = ", ".join(
        f"{num_segments}, array({', '.join(f'struct{tuple(alignment)}' for alignment in _enumerate_alignments(num_segments, as_longer))})"
        for num_segments in sorted(set(PIECES_BY_BLOCK_SIZE.values()))
    )
    alignments = texts.select(
        "*",
        F.inline(F.expr(f"map({map_entries_sql})[pieces]")).alias(*_Alignment._fields),
    )
    text, first, second, length_diff, shift = map(F.col, ("text", *_Alignment._fields))
    length = F.length(text) - length_diff

    def segment_start(segment: Column) -> Column:
        return (length * segment / F.col("pieces")).cast("int")

    prefix = F.substr(text, F.lit(1), segment_start(first))
    middle = F.substr(
        text,
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.substr(text, segment_start(second + 1) + length_diff + 1)
    return alignments.select(
        F.xxhash64(length, first, second, prefix, middle, suffix).alias("signature"),
        block,
        text,
    )


def _enumerate_alignments(num_segments: int, as_longer: bool) -> list[_Alignment]:
    alignments = []
    for first, second in combinations(range(num_segments), 2):
        for length_diff in range(MAX_EDIT_DISTANCE + 1) if as_longer else [0]:
            # Two edits in one segment are covered by adjacent segment pairs, which have no middle. Otherwise there
            # is one edit on each side of the middle, and each changes the length by at most one.
            has_middle = as_longer and second > first + 1
            shifts = (
                [shift for shift in (-1, 0, 1) if abs(length_diff - shift) <= 1]
                if has_middle
                else [0]
            )
            alignments += [
                _Alignment(first, second, length_diff, shift) for shift in shifts
            ]
    return alignments
