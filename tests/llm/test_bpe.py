"""Test byte-pair encoding and decoding against the tokenizers library."""

import json
import random
from functools import cache
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm.bpe import BpeCodec, BpeTokenizer
from ledgerflow.llm.queries import TOKENIZER_FILE
from ledgerflow.llm.vocabulary import (
    WordCache,
    supports_word_cache,
    is_plain,
    library_encoder,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

VOCABULARIES = [TOKENIZER_FILE, "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "'s",
    "aaaa",
    "Word",
    ".",
    ",",
    "!!!",
    "<|endoftext|>",
    "\u0301",
    "J\u030c",
]
TEXT_FRAGMENTS = st.one_of(st.text(max_size=12), st.sampled_from(EDGE_CASE_FRAGMENTS))


class CallCounter:
    def __init__(self, function):
        self.function, self.calls = function, 0

    def __call__(self, *args):
        self.calls += 1
        return self.function(*args)


@cache
def library_and_codec(name):
    tokenizer_json = read_tokenizer_json(resolve_tokenizer_path(name))
    return Tokenizer.from_str(tokenizer_json), BpeCodec(
        tokenizer_json, supports_word_cache(tokenizer_json)
    )


def assert_matches_reference_tokenizer(name, texts):
    reference, codec = library_and_codec(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=150)
@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=8).map("".join), max_size=5))
def test_codec_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_codec_matches_reference_on_long_words_and_unicode(name):
    long_word = "".join(
        random.Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=20_000)
    )
    unicode_text = " ".join(
        chr(code_point)
        for code_point in range(0, 0x20000, 11)
        if not 0xD800 <= code_point < 0xE000
    )
    assert_matches_reference_tokenizer(
        name,
        [
            long_word,
            generate_text(6, 800).replace(" ", ""),
            "." * 5001,
            unicode_text,
            *EDGE_CASE_TEXTS[1:],
        ],
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_text_without_spaces_needs_few_merge_passes(name):
    reference, codec = library_and_codec(name)
    plain_tokens = sorted(filter(is_plain, reference.get_vocab()))
    long_text = "e".join(random.Random(7).choices(plain_tokens, k=20_000))
    with patch.object(
        codec.merges, "_best_merges", CallCounter(codec.merges._best_merges)
    ) as merge_spy:
        assert_matches_reference_tokenizer(
            name, [long_text, "".join(random.Random(8).choices("acgt", k=30_000))]
        )
    assert merge_spy.calls < 200


def test_splits_words_only_at_pairs_absent_from_all_tokens():
    code_points = np.array([ord(char) for char in "cat7dog"])
    starts = library_and_codec(TOKENIZER_FILE)[1].merges.fragment_starts(
        code_points, np.array([0])
    )
    assert np.flatnonzero(starts).tolist() == [0, 3, 4]


def test_word_cache_requires_tokenizer_that_drops_whitespace():
    assert [
        supports_word_cache(read_tokenizer_json(resolve_tokenizer_path(name)))
        for name in VOCABULARIES
    ] == [True, False]


def test_cache_eviction_preserves_encoding():
    uncached_encoder = library_encoder(
        read_tokenizer_json(resolve_tokenizer_path(TOKENIZER_FILE)), word_by_word=False
    )
    cached_encoder = WordCache(uncached_encoder, max_bytes=2000)
    for seed in range(6):
        texts = pa.array([generate_text(seed, 200), "", generate_text(seed + 1, 50)])
        assert cached_encoder(texts).to_pylist() == uncached_encoder(texts).to_pylist()


def test_every_row_is_encoded_and_decoded(spark, frame):
    reference = library_and_codec(TOKENIZER_FILE)[0]
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(TOKENIZER_FILE))
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in make_edge_case_documents()
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    documents_df = with_conflicting_columns(
        frame(make_edge_case_documents(), DOCUMENT_SCHEMA)
    )
    assert_rows(tokenizer.encode(documents_df, decode=True), expected)
    assert_rows(
        tokenizer.decode(tokenizer.encode(documents_df)),
        [(doc_id, text) for doc_id, _, text in expected],
    )
    assert_rows(tokenizer.encode(frame([], DOCUMENT_SCHEMA)), [])

    invalid_ids_df = frame(
        [(1, None), (2, [320, None, -1, 999_999, 321])], "doc_id long, ids array<int>"
    )
    assert_rows(tokenizer.decode(invalid_ids_df), [(1, ""), (2, "a</w> b</w>")])


def test_rejects_tokenizer_with_dropout(spark, tmp_path):
    config = json.loads(read_tokenizer_json(resolve_tokenizer_path(TOKENIZER_FILE)))
    config["model"] = {"type": "BPE", "dropout": 0.1}
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeTokenizer(spark, str(tmp_path / "dropout.json"))
