"""Byte-pair encoding (BPE) and decoding, with words split at unmergeable boundaries before merging.

If two bytes are never adjacent in any vocabulary token, no merge can join them. A word can safely be split there
and its fragments encoded independently. The resulting short fragments are merged in vectorized passes: each pass
applies the best-ranked merge of every fragment. A fragment that needs many passes, such as a page of text without
spaces, is split again wherever no merge can join its current tokens.

The token ids match those of the tokenizers library. Its normalizer and pre-tokenizer, as configured in the
tokenizer file, are used for preprocessing; its BPE model and its decoder are not used.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ledgerflow.functions.columns import column
from ledgerflow.llm.arrays import (
    WorkerSingleton,
    to_list_array,
    slice_by_size,
    flatten_lists,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from ledgerflow.llm.expressions import text_or_empty
from ledgerflow.llm.frames import prepare_for_python_workers
from ledgerflow.llm.vocabulary import (
    WordCache,
    supports_word_cache,
    is_plain,
    load_tokenizer,
    read_tokenizer_json,
)

_TEXT_BYTES_PER_BATCH = 3 << 20
_IDS_PER_BATCH = 1 << 18
_TYPICAL_WORD_MERGE_PASSES = 32


class BpeTokenizer:
    """Encodes and decodes DataFrames with the byte-level BPE defined in a tokenizers JSON file.

    Each input row produces one output row with the same ``key``, even if the key is null or duplicated. Other
    columns are dropped. Null text is treated as empty. Texts are never truncated and no special tokens are added.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = read_tokenizer_json(path)
        _validate_tokenizer_config(json.loads(tokenizer_json))
        self._codec = WorkerSingleton(
            spark, BpeCodec, tokenizer_json, supports_word_cache(tokenizer_json)
        )

    def encode(
        self,
        documents: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        decode: bool = False,
    ) -> DataFrame:
        """Return ``key`` and the token ``ids``. If ``decode`` is set, add the round-tripped text as ``decoded``."""
        input_df = prepare_for_python_workers(
            documents.select(column(key).alias("id"), text_or_empty(text).alias("text"))
        )
        schema = StructType([input_df.schema["id"]]).add(
            "ids", ArrayType(IntegerType())
        )
        shared_codec = self._codec

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
                encoded = pa.record_batch(
                    {"id": batch["id"], "ids": shared_codec.get().encode(batch["text"])}
                )
                yield from (
                    _append_decoded_column(encoded, shared_codec.get())
                    if decode
                    else [encoded]
                )

        result_df = input_df.mapInArrow(
            encode_batches, schema.add("decoded", StringType()) if decode else schema
        )
        return result_df.withColumnRenamed("id", key)

    def decode(
        self, encoded: DataFrame, key: str = "doc_id", ids: str = "ids"
    ) -> DataFrame:
        """Return ``key`` and the ``decoded`` text. Special tokens are included; null and unknown ids are skipped."""
        input_df = encoded.select(
            column(key).alias("id"),
            F.array_compact(column(ids)).cast("array<int>").alias("ids"),
        )
        shared_codec = self._codec

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    chunk.drop_columns("ids")
                    for chunk in _append_decoded_column(batch, shared_codec.get())
                )

        result_df = input_df.mapInArrow(
            decode_batches,
            StructType([input_df.schema["id"]]).add("decoded", StringType()),
        )
        return result_df.withColumnRenamed("id", key)


class BpeCodec:
    """Worker-side codec that converts between Arrow arrays of texts and lists of token ids."""

    def __init__(self, tokenizer_json: str, word_by_word: bool):
        config = json.loads(tokenizer_json)
        model = config["model"]
        self.merges = MergeRules(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )

        preprocessor = load_tokenizer(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self._decodes_to_bytes = config["decoder"] is not None
        self._word_by_word = word_by_word
        self.encode = WordCache(self._encode) if word_by_word else self._encode

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        if not self._decodes_to_bytes:
            return pc.binary_join(to_list_array(tokens, offsets), " ")
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        byte_level_texts = pc.binary_join(
            to_list_array(tokens, offsets), ""
        ).to_pylist()
        texts = [
            text.translate(char_to_byte).encode("latin-1").decode(errors="replace")
            for text in byte_level_texts
        ]
        return pa.array(texts, pa.string())

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = []
        text_offsets = [0]
        added_token_ids = {}
        for text in texts.to_pylist():
            for i, segment in enumerate(self._split_at_added(text)):
                if i % 2:
                    # A one-byte piece encodes to exactly one id, which serves as a placeholder for the added token.
                    added_token_ids[len(pieces)] = self._added[segment]
                    pieces.append("!")
                elif self._word_by_word and is_plain(segment):
                    pieces.append(segment)
                else:
                    pieces += [
                        piece
                        for piece, _ in self._pre_tokenize(self._normalize(segment))
                    ]
            text_offsets.append(len(pieces))
        ids, offsets = self.merges.encode(pieces)
        ids[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        return to_list_array(ids, offsets[text_offsets])


class MergeRules:
    """Applies a vocabulary's BPE merge rules to words encoded in the ``byte_alphabet``."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list, end_of_word_suffix: str
    ):
        self._vocabulary = vocabulary
        alphabet = byte_alphabet()
        code_points = _code_points(alphabet)
        self._inner_ids, self._final_ids = np.zeros(
            (2, code_points.max() + 1), np.int64
        )
        self._inner_ids[code_points] = [vocabulary[char] for char in alphabet]
        self._final_ids[code_points] = [
            vocabulary[char + end_of_word_suffix] for char in alphabet
        ]

        # The alphabet has no space character, so pairs that include the token separator are never looked up.
        vocab_code_points = _code_points(
            " ".join(token.removesuffix(end_of_word_suffix) for token in vocabulary)
        )
        self._joinable = np.zeros(
            (max(code_points.max(), vocab_code_points.max()) + 1,) * 2, bool
        )
        self._joinable[vocab_code_points[:-1], vocab_code_points[1:]] = True

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs]
        )
        self._merged = np.array([vocabulary[left + right] for left, right in pairs])

    def fragment_starts(
        self, code_points: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a word or follow an unmergeable boundary."""
        is_start = np.ones(len(code_points), bool)
        is_start[1:] = ~self._joinable[code_points[:-1], code_points[1:]]
        is_start[word_starts] = True
        return is_start

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all words, and each word's offset into it."""
        code_points = _code_points("".join(words))
        word_offsets = lengths_to_offsets([len(word) for word in words])
        ids = self._inner_ids[code_points]
        ids[word_offsets[1:] - 1] = self._final_ids[code_points[word_offsets[1:] - 1]]
        # Each token id is stored at the position of the token's first character.
        output_ids = np.full(len(code_points), -1, np.int32)
        positions = np.arange(len(code_points))
        is_start = self.fragment_starts(code_points, word_offsets[:-1])
        passes = 0
        while len(ids):
            if (passes := passes + 1) > _TYPICAL_WORD_MERGE_PASSES:
                is_start[1:] |= (
                    self._joinable_tokens.get_indexer(ids[:-1] << 32 | ids[1:]) < 0
                )
            merge_indices, ranks, is_active = self._best_merges(ids, is_start)
            output_ids[positions[~is_active]] = ids[~is_active]
            ids[merge_indices] = self._merged[ranks]
            is_active[merge_indices + 1] = False
            ids = ids[is_active]
            positions = positions[is_active]
            is_start = is_start[is_active]
        return (
            output_ids[output_ids >= 0],
            lengths_to_offsets(output_ids >= 0)[word_offsets],
        )

    @cached_property
    def _joinable_tokens(self) -> pd.Index:
        """Token pairs made of a suffix of some merge's left side and a prefix of its right side."""
        id_to_token = {token_id: token for token, token_id in self._vocabulary.items()}

        def lookup_ids(tokens: Iterable[str]) -> list[int]:
            return [
                self._vocabulary[token] for token in tokens if token in self._vocabulary
            ]

        def get_boundary_pairs(left: str, right: str) -> list[int]:
            suffix_ids = lookup_ids(left[start:] for start in range(len(left)))
            prefix_ids = lookup_ids(right[: last + 1] for last in range(len(right)))
            return [
                suffix_id << 32 | prefix_id
                for suffix_id in suffix_ids
                for prefix_id in prefix_ids
            ]

        merges = (map(id_to_token.get, divmod(pair, 1 << 32)) for pair in self._pairs)
        return pd.Index(
            np.fromiter(
                (pair for merge in merges for pair in get_boundary_pairs(*merge)),
                np.int64,
            )
        ).unique()

    def _best_merges(
        self, ids: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and ranks of each fragment's best merge, and a mask of ids in mergeable fragments."""
        no_merge_rank = len(self._merged)
        ranks = np.append(
            self._pairs.get_indexer(ids[:-1] << 32 | ids[1:]), no_merge_rank
        )
        ranks[(ranks < 0) | np.roll(is_start, -1)] = no_merge_rank
        best_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
        merge_indices = np.flatnonzero(
            (ranks == best_ranks) & (best_ranks < no_merge_rank)
        )
        # Pairs overlap in a run of identical tokens, so merge every other pair, starting from the left.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(merge_indices, prepend=-2) > 1, merge_indices, 0)
        )
        merge_indices = merge_indices[(merge_indices - run_starts) % 2 == 0]
        return merge_indices, ranks[merge_indices], best_ranks < no_merge_rank


def byte_alphabet() -> str:
    """Return the byte-level character for each byte: itself if visible, else the next code point from U+0100."""
    chars = map(chr, range(256))
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-16-le"), "<u2")


def _append_decoded_column(
    batch: pa.RecordBatch, codec: BpeCodec
) -> Iterator[pa.RecordBatch]:
    for row_slice in slice_by_size(
        batch["ids"].value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
    ):
        yield batch[row_slice].append_column(
            "decoded", codec.decode(batch["ids"][row_slice])
        )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    violations = {
        "is not a byte-level BPE": model.get("type") != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"]),
        "uses dropout, subword prefixes or whole-word shortcuts": any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "has a decoder other than ByteLevel": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        "has added tokens that are not matched literally": any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
    }
    if reasons := [reason for reason, applies in violations.items() if applies]:
        raise ValueError(f"The tokenizer {' and '.join(reasons)}")
