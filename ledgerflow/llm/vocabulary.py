"""Load tokenizer files and cache token ids to avoid re-encoding repeated words."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerflow.llm.arrays import (
    to_list_array,
    flatten_lists,
    lookup_indices,
    split_words,
)

# Maps an array of non-null texts to one list of token ids per text.
Encoder = Callable[[pa.Array], pa.ListArray]

TOKEN_IDS_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 36 << 20

_TRAILING_PUNCTUATION = ".,"
_PROBE_TEXT = (
    f" It's  A\tprobe,\n\n42 é\r\x0b\x0c! camelCase... {string.ascii_letters}. "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. It is read on the driver and shipped to the executors."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, regardless of its definition."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_word_cache(definition: str) -> bool:
    """Check that the tokenizer drops whitespace, ignores case and splits off punctuation, as ``WordCache`` requires."""
    tokenizer = load_tokenizer(definition)
    probe = pa.array([_PROBE_TEXT])
    return WordCache(_make_encoder(tokenizer, is_plain))(probe) == _make_encoder(
        tokenizer
    )(probe)


def is_plain(word: str) -> bool:
    """Return whether a word contains only a-z, so a ``WordCache``-compatible tokenizer need not preprocess it."""
    return word.isascii() and word.isalpha() and word.islower()


def library_encoder(definition: str, word_by_word: bool) -> Encoder:
    """Build an encoder backed by the tokenizers library that adds no special tokens."""
    tokenizer = load_tokenizer(definition)
    return (
        WordCache(_make_encoder(tokenizer, is_plain))
        if word_by_word
        else _make_encoder(tokenizer)
    )


def _make_encoder(
    tokenizer: Tokenizer, is_pretokenized: Callable[[str], bool] = lambda text: False
) -> Encoder:
    tokenize_word = tokenizer.model.tokenize

    def encode_text(text: str) -> list[int]:
        if is_pretokenized(text):
            return [token.id for token in tokenize_word(text)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return lambda texts: pa.array(
        map(encode_text, texts.to_pylist()), TOKEN_IDS_TYPE, size=len(texts)
    )


class WordCache:
    """An ``Encoder`` that caches token ids per word and calls the wrapped encoder only for cache misses.

    Alphabetic words are cached in lowercase, separately from trailing periods and commas. When the cache
    exceeds ``max_bytes``, the least frequently used half of its entries is evicted.
    """

    def __init__(self, encode_words: Encoder, max_bytes: int = CACHE_BYTES):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._ids_by_parts(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(ids, id_offsets[word_offsets])

    def _ids_by_parts(self, distinct_words: pa.Array) -> pa.ListArray:
        stripped = pc.ascii_rtrim(distinct_words, _TRAILING_PUNCTUATION)
        is_alpha = pc.ascii_is_alpha(stripped)
        base_words = pc.if_else(is_alpha, pc.ascii_lower(stripped), distinct_words)
        punctuation = pc.if_else(
            is_alpha, pc.ascii_ltrim(distinct_words, string.ascii_letters), ""
        )
        parts = pa.concat_arrays([base_words, punctuation]).dictionary_encode()
        ids, offsets = flatten_lists(
            self._ids_of(parts.dictionary).take(
                parts.indices.to_numpy().reshape(2, -1).T.ravel()
            )
        )
        return to_list_array(ids, offsets[::2])

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        cache_indices = lookup_indices(self._words, distinct_words)
        cache_misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )

        self._ids = pa.concat_arrays([self._ids, self._encode_words(cache_misses)])
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._uses = np.pad(self._uses, (0, len(cache_misses)))
        self._uses[cache_indices] += 1
        token_lists = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            keep_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) // 2
            ]
            self._words, self._ids, self._uses = (
                self._words.take(keep_indices),
                self._ids.take(keep_indices),
                self._uses[keep_indices],
            )
        return token_lists
