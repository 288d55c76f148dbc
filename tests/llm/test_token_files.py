"""Tests that range-coded token IDs round-trip losslessly and in order, and that corruption is detected."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm import range_coder
from ledgerflow.llm.queries import TOKENIZER_FILE
from ledgerflow.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from ledgerflow.llm.vocabulary import TOKEN_IDS_TYPE, resolve_tokenizer_path
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def bits_per_id(ids, vocab_size):
    stream = range_coder.encode(ids, vocab_size)
    assert (range_coder.decode(stream, len(ids), vocab_size) == ids).all()
    return 8 * len(stream) / len(ids)


@settings(max_examples=25)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=40), st.integers(1, 30))
def test_arbitrary_ids_round_trip(pattern, repeats):
    bits_per_id(np.array(pattern * repeats), max(pattern) + 1)


def test_random_ids_have_low_encoding_overhead_at_max_vocab_size():
    ids = np.random.default_rng(1).integers(range_coder.MAX_VOCAB_SIZE, size=20_000)
    assert bits_per_id(ids, range_coder.MAX_VOCAB_SIZE) < 20.5


def test_compression_uses_each_context_order():
    rng = np.random.default_rng(2)
    order0_ids = rng.choice(1000, 100_000, p=[0.9, *[0.1 / 999] * 999])
    order1_ids = np.resize(rng.permutation(1000), 100_000)
    order2_ids = np.resize(rng.integers(200, size=1500), 100_000)
    entropy = -0.9 * np.log2(0.9) - 0.1 * np.log2(0.1 / 999)
    assert bits_per_id(order0_ids, 1000) < entropy + 0.4
    assert bits_per_id(order1_ids, 1000) < 0.6
    assert bits_per_id(order2_ids, 1000) < 1.2


def test_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError, match="vocabulary"):
        range_coder.encode(np.array([5]), 5)


def test_detects_corruption_or_truncation_at_any_byte():
    doc_ids = pa.array([None, -(2**63), 2**63 - 1])
    token_lists = pa.array([[2], [7, 8, 2], [9, 2]], TOKEN_IDS_TYPE)
    block = pack_block(doc_ids, token_lists)
    assert unpack_block(block) == (doc_ids, token_lists)
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupted)


def test_token_files_contain_all_documents_sorted_by_id(
    spark, frame, tmp_path, as_if_large
):
    documents = [
        *make_edge_case_documents(),
        *((i * 37 % 101 - 50, generate_text(i, i)) for i in range(60)),
    ]
    input_df = with_conflicting_columns(frame(documents, DOCUMENT_SCHEMA))
    write_token_files(
        input_df,
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=2,
        block_ids=400,
    )
    doc_ids, offsets, counts, token_lists = zip(
        *sorted(
            collect_rows(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
        )
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in documents
    ]
    assert_rows(zip(doc_ids, token_lists, strict=True), expected)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(counts) == list(map(len, token_lists)) and list(offsets) == [
        0,
        *accumulate(counts[:-1]),
    ]
    packed_df = read_token_files(spark, str(tmp_path), packed=True).select("ids")
    assert_rows(packed_df, [(np.array(ids, "<u4").tobytes(),) for ids in token_lists])


def test_empty_input_round_trips(spark, frame, tmp_path):
    write_token_files(
        frame([], DOCUMENT_SCHEMA),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=2,
    )
    assert_rows(read_token_files(spark, str(tmp_path)), [])
