"""Tests for the FM-index, and for substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.arrays import lengths_to_offsets
from ledgerflow.llm.fm_index import FmIndex, WaveletTree
from ledgerflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    has_conflicting_columns_intact,
    make_edge_case_documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows

SEQUENCES = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=25), st.booleans()),
    min_size=1,
    max_size=5,
)


def remove_repeats_reference(documents, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in documents for ngram in get_ngrams(split(text))
    )
    for doc_id, text in documents:
        words = split(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


@settings(max_examples=150)
@given(SEQUENCES, st.integers(1, 6))
def test_backward_search_finds_longest_repeat_ending_at_each_position(
    sequences, min_length
):
    text = "".join(seq for seq, _ in sequences)
    symbols = np.unique(list(text), return_inverse=True)[1]
    offsets = lengths_to_offsets([len(seq) for seq, _ in sequences])
    index = FmIndex(
        symbols, offsets, np.array([is_duplicate for _, is_duplicate in sequences])
    )

    def is_repeated(substring):
        return (
            sum(
                seq.startswith(substring, pos) * (1 + is_duplicate)
                for seq, is_duplicate in sequences
                for pos in range(len(seq) + 1)
            )
            > 1
        )

    min_starts = np.repeat(offsets[:-1], np.diff(offsets))
    ends = np.arange(1, len(text) + 1)
    starts = [
        next(pos for pos in range(lo, hi + 1) if is_repeated(text[pos:hi]))
        for lo, hi in zip(min_starts, ends, strict=True)
    ]
    assert (
        ends - index.matching_statistics(symbols, min_starts, ends, 2)
    ).tolist() == starts
    maximal_matches = {
        start: end
        for start, end in zip(starts, ends, strict=True)
        if end - start >= min_length
    }
    assert (
        dict(index.long_matches(symbols, offsets, min_length, 2).T.tolist())
        == maximal_matches
    )


def test_wavelet_tree_computes_rank_in_less_space_than_fixed_width_codes():
    sequence = np.unique(
        np.random.default_rng(3).zipf(1.6, 50_000), return_inverse=True
    )[1]
    tree = WaveletTree(sequence)
    positions = np.arange(0, len(sequence), 97)
    expected_ranks = [(sequence[:pos] == sequence[pos]).sum() for pos in positions]
    assert tree.rank(sequence[positions], positions[None])[0].tolist() == expected_ranks
    assert 8 * tree.bit_vector_bytes < 0.8 * len(sequence) * np.log2(sequence.max())


@pytest.mark.parametrize(
    "shaping",
    [{}, {"pieces_per_shard": 50, "crowded_pieces": 3}],
    ids=["plain", "crowded"],
)
def test_removes_exactly_the_words_in_repeated_ngrams(frame, shaping):
    passage = generate_text("shared", 80).split()
    overlapping_docs = [
        (
            doc_id,
            f"{generate_text(f'before {doc_id}', doc_id * 3)}\t{' '.join(passage[start:end])}\n{generate_text(-doc_id, 45)}",
        )
        for doc_id, (start, end) in enumerate(
            [(0, 60), (0, 35), (10, 44), (20, 80), (46, 80), (3, 70)], 3
        )
    ]
    intra_doc_repeat = generate_text("own", 36)
    documents = [
        *overlapping_docs,
        (20, f"{intra_doc_repeat} and {intra_doc_repeat}"),
        (21, " ".join(passage).upper()),
        *make_edge_case_documents(),
    ]
    deduplicated = remove_repeated_passages(
        with_conflicting_columns(frame(documents, DOCUMENT_SCHEMA)), **shaping
    ).collect()
    assert_rows(
        [(r.doc_id, r.n_words, r.n_removed, split(r.text)) for r in deduplicated],
        remove_repeats_reference(documents, 35),
    )
    assert all(
        (row.doc_id, row.text) in documents for row in deduplicated if not row.n_removed
    )
    assert has_conflicting_columns_intact(deduplicated)


def test_matches_reference_on_two_word_vocabulary(frame, as_if_large):
    rng = random.Random(4)
    documents = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(40)
    ]
    deduplicated = remove_repeated_passages(
        frame(documents, DOCUMENT_SCHEMA), 14, pieces_per_shard=20, crowded_pieces=100
    ).collect()
    assert_rows(
        [(r.doc_id, r.n_words, r.n_removed, split(r.text)) for r in deduplicated],
        remove_repeats_reference(documents, 14),
    )


def test_preserves_whitespace_in_remaining_text(frame):
    result_df = remove_repeated_passages(
        frame([(1, "a\n\nb x y\tz c  d"), (2, "x y z")], DOCUMENT_SCHEMA), 2
    )
    expected = [
        (1, "a\n\nb c  d", 7, 3, [{"start": 2, "end": 5}]),
        (2, "", 3, 3, [{"start": 0, "end": 3}]),
    ]
    assert_rows(result_df, expected)


def test_empty_input_returns_no_rows(frame):
    assert_rows(remove_repeated_passages(frame([], DOCUMENT_SCHEMA)), [])
