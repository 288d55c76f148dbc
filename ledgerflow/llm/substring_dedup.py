"""Substring deduplication: remove passages that occur more than once in a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size. Shards are therefore partitioned by
content, so that all occurrences of a window of words land in the same shard:

1. A window's *anchor* is the minimum hash of its shorter n-grams (a minimizer). Adjacent windows usually share
   an anchor, and together form one *chunk* of their document (``piece`` in column and parameter names).
2. A chunk whose anchor occurs only once cannot contain a duplicate and is filtered out. Identical chunks are
   deduplicated before being shuffled to their shard.
3. Chunks are partitioned into shards by anchor. Each shard is indexed, then queried with its own chunks to find
   the spans that occur at least twice.
4. The spans are joined back to every document that contains the chunk.

Word hashes only determine the shard. The index detects duplicates by comparing the words themselves.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import evaluate_once
from ledgerflow.llm.arrays import (
    concat_ranges,
    split_words,
    rebatch_by_text_size,
    to_utf8_bytes,
    rebatch_by_key,
)
from ledgerflow.llm.expressions import WORD_PATTERN, let, extract_words
from ledgerflow.llm.fm_index import FmIndex
from ledgerflow.llm.frames import (
    ROW_COLUMN,
    ROW_KEY,
    prepare_for_python_workers,
    pack_rows,
    repartition_if_small,
    stored,
    unpack_rows,
)
from ledgerflow.operators.joins import lookup

CHUNKS_PER_SHARD = 8192
# One in this many distinct chunks flags its anchor as hot, and a hot anchor's windows are sharded individually to
# avoid skew. An anchor with thirty times this many distinct chunks goes undetected with probability below 10^-13.
HOT_ANCHOR_THRESHOLD = 256

_WINDOWS_PER_CHUNK = 64
_HASH_BASE = 0x9E3779B97F4A7C15
_RUNS_SCHEMA = "id_hash long, text_hash long, start int, windows int, anchor long, places int, marks boolean"
_WORD_AND_WHITESPACE_RE = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*".encode())
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    key: str = "doc_id",
    text: str = "text",
    pieces_per_shard: int = CHUNKS_PER_SHARD,
    crowded_pieces: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed, including the first. Rows are
    returned with the remaining ``text``, in which each word keeps its trailing whitespace, plus ``n_words`` (before
    removal), ``n_removed`` and ``removed_spans`` (zero-based word offsets, end exclusive). Existing columns with
    those names are overwritten. ``pieces_per_shard`` and ``crowded_pieces`` tune sharding and never affect the result.

    Null, empty and short texts are unchanged. Duplicate rows count as repeats of each other. Ids may be null.
    """
    if window < 1:
        raise ValueError(f"A window holds at least one word, not {window}")
    packed_df = pack_rows(documents, key, text)
    texts_df = packed_df.select(*ROW_KEY, "text")
    chunks_df = stored(
        _extract_chunks(
            texts_df, _find_candidate_runs(texts_df, window, crowded_pieces), window
        ),
        "pieces",
    )

    distinct_df = chunks_df.groupBy("route", "piece", "text").agg(
        (F.count("*") > 1).alias("twice")
    )
    search = partial(_search_shards, window=window, pieces_per_shard=pieces_per_shard)
    shards_df = distinct_df.repartition("route").sortWithinPartitions("route")
    matches_df = stored(
        shards_df.mapInArrow(search, "route long, piece long, skip int, length int"),
        "matches",
    )

    start = F.col("start") + F.col("skip")
    span = F.struct(start.alias("start"), (start + F.col("length")).alias("end"))
    matched_chunks_df = lookup(
        chunks_df.drop("text"), matches_df, ["route", "piece"], "inner"
    )
    spans_df = stored(
        matched_chunks_df.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_set(span)).alias("spans")
        ),
        "repeats",
    )

    removal = evaluate_once(
        _apply_span_removal(
            F.col(ROW_COLUMN).getField(text).cast("binary"), F.col("spans")
        )
    )
    result_df = lookup(
        prepare_for_python_workers(packed_df.select(*ROW_KEY, ROW_COLUMN)),
        spans_df,
        ROW_KEY,
        probe=packed_df,
    ).select(ROW_COLUMN, removal.alias("cut"))
    count_cols = {name: F.col("cut")[name] for name in ("n_words", "n_removed")}
    return unpack_rows(
        result_df,
        {
            text: F.col("cut.text").cast("string"),
            **count_cols,
            "removed_spans": F.col("cut.spans"),
        },
    )


def _find_candidate_runs(
    texts_df: DataFrame, window: int, crowded_pieces: int
) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs more than once.

    Runs with a hot anchor are split into single windows with a null anchor.
    """
    find_runs = partial(_iter_anchor_runs, window=window, crowded_pieces=crowded_pieces)
    runs_df = stored(
        prepare_for_python_workers(texts_df).mapInArrow(find_runs, _RUNS_SCHEMA),
        "anchors",
    )
    anchors_df = runs_df.groupBy("anchor").agg(
        F.sum("places").alias("places"), F.bool_or("marks").alias("crowded")
    )
    candidates_df = lookup(
        runs_df,
        anchors_df.filter(F.col("places") > 1).drop("places"),
        ["anchor"],
        "inner",
    )

    is_hot = F.col("crowded")
    last_start = F.col("start") + F.when(is_hot, F.col("windows") - 1).otherwise(0)
    exploded_df = candidates_df.select(
        *ROW_KEY,
        F.explode(F.sequence("start", last_start)).alias("start"),
        F.when(is_hot, 1).otherwise(F.col("windows")).alias("windows"),
        F.when(~is_hot, F.col("anchor")).alias("anchor"),
    )
    document_runs_df = exploded_df.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "windows", "anchor")).alias("runs")
    )
    return stored(document_runs_df, "shared-runs")


def _extract_chunks(texts_df: DataFrame, runs_df: DataFrame, window: int) -> DataFrame:
    """Return each run's text, its shard key (``route``) and a hash that identifies it within the shard (``piece``)."""

    def build_chunk(words: Column, run: Column) -> Column:
        content = F.concat_ws(
            " ", F.slice(words, run["start"] + 1, run["windows"] + (window - 1))
        )
        return F.struct(
            run["start"].alias("start"),
            run["anchor"].alias("anchor"),
            content.alias("text"),
        )

    chunks = let(
        extract_words("text"),
        lambda words: F.transform("runs", lambda run: build_chunk(words, run)),
    )
    chunks_df = lookup(
        repartition_if_small(texts_df), runs_df, ROW_KEY, "inner", probe=texts_df
    ).select(*ROW_KEY, F.inline(chunks))
    # The two hashes are independent because a single 64-bit hash would collide among tens of billions of windows.
    shard_key = F.coalesce("anchor", F.xxhash64(F.lit("route"), "text"))
    chunk_hash = F.xxhash64("text")
    return chunks_df.select(
        *ROW_KEY, "start", shard_key.alias("route"), chunk_hash.alias("piece"), "text"
    )


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, crowded_pieces: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows that share an anchor. ``places`` is 2 if the anchor recurs within the run."""
    ngram_size = (window + 2) // 3
    for batch in rebatch_by_text_size(batches):
        words, offsets = split_words(batch["text"])
        window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
        if not window_counts.any():
            continue
        word_bytes, byte_offsets = to_utf8_bytes(words)
        span_hashes = _SpanHashes(
            _SpanHashes(word_bytes).of(byte_offsets[:-1], byte_offsets[1:])
        )
        ngram_starts = np.arange(len(words) - ngram_size + 1)
        ngram_hashes = span_hashes.of(ngram_starts, ngram_starts + ngram_size)

        starts, doc_indices = concat_ranges(offsets[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )
        anchor_positions = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[
            starts
        ]
        anchors = ngram_hashes[anchor_positions]
        boundaries = np.flatnonzero(
            np.r_[
                True,
                (anchors[1:] != anchors[:-1]) | (doc_indices[1:] != doc_indices[:-1]),
            ]
        )
        offsets_in_run = concat_ranges(
            np.zeros_like(boundaries), np.diff(boundaries, append=len(starts))
        )
        first_windows = np.flatnonzero(offsets_in_run % _WINDOWS_PER_CHUNK == 0)
        last_windows = np.r_[first_windows[1:], len(starts)] - 1
        yield pa.record_batch(
            {name: batch[name].take(doc_indices[first_windows]) for name in ROW_KEY}
            | {
                "start": (
                    starts[first_windows] - offsets[doc_indices[first_windows]]
                ).astype(np.int32),
                "windows": (last_windows - first_windows + 1).astype(np.int32),
                "anchor": anchors[first_windows].view(np.int64),
                "places": 1
                + (
                    anchor_positions[first_windows] != anchor_positions[last_windows]
                ).astype(np.int32),
                "marks": span_hashes.of(
                    starts[first_windows], starts[last_windows] + window
                )
                % crowded_pieces
                == 0,
            }
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, pieces_per_shard: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_key(batches, "route", pieces_per_shard):
        words, offsets = split_words(shard["text"])
        symbols = words.dictionary_encode().indices.to_numpy()
        index = FmIndex(symbols, offsets, shard["twice"].to_numpy(zero_copy_only=False))
        # Every chunk matches itself, so a duplicate must occur at least twice in the index.
        starts, ends = index.long_matches(symbols, offsets, least=window, times=2)
        chunk_indices = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {name: shard[name].take(chunk_indices) for name in ("route", "piece")}
            | {
                "skip": (starts - offsets[chunk_indices]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
            }
        )


def _apply_span_removal(content: Column, spans: Column) -> Column:
    @F.arrow_udf(
        "text binary, n_words long, n_removed long, spans array<struct<start: int, end: int>>"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), span_list.as_py())
                for text, span_list in zip(texts, span_lists, strict=True)
            ],
            _REMOVAL_RESULT_TYPE,
        )

    return remove_spans_udf(content, spans)


def _remove_spans(content: bytes | None, spans: list[dict] | None) -> tuple:
    """Remove sorted word spans and return (remaining text, original word count, removed word count, merged spans)."""
    if not spans:
        return content, len((content or b"").split()), 0, []
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    words = _WORD_AND_WHITESPACE_RE.findall(content)
    gaps = zip(
        [0, *(span["end"] for span in merged)],
        [*(span["start"] for span in merged), None],
        strict=True,
    )
    remaining_text = b"".join(b"".join(words[start:end]) for start, end in gaps)
    return (
        remaining_text,
        len(words),
        sum(span["end"] - span["start"] for span in merged),
        merged,
    )


class _SpanHashes:
    """Position-independent polynomial hashes of arbitrary spans of a sequence."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._back = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._back
        )
        hashes = (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE)
        return hashes ^ hashes >> 29


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)
