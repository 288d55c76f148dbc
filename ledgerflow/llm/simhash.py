"""Near-duplicate detection with SimHash, matching fingerprints by the popcounts of their segments.

A fingerprint is split into segments, and each segment's popcount is one coordinate of a point. Flipping a bit
moves the point by one step, so the Manhattan distance between two points never exceeds the Hamming distance between
their fingerprints. A grid-based range join finds candidate pairs, which are then verified by Hamming distance.

A single grid over all axes would give every cell thousands of neighbours. Instead, several grids each cover a subset
of the axes, chosen so that any two points in range are at most one step apart in at least one grid. There they fall
in the same or adjacent cells, so a point only needs to probe the next lower cell along each axis.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ColumnOrName
from ledgerflow.llm.arrays import slice_by_size, concat_ranges, rebatch_by_key
from ledgerflow.llm.expressions import text_or_empty
from ledgerflow.llm.frames import (
    ROW_COLUMN,
    ROW_KEY,
    prepare_for_python_workers,
    pack_rows,
    stored,
    unpack_rows,
)
from ledgerflow.llm.tiles import UnionFind, assign_tiles, propagate_component_min
from ledgerflow.operators.joins import lookup

FINGERPRINT_BITS = 64
SEED = 42
# Narrow segments lose the least information when reduced to popcounts.
SEGMENT_BITS = 2
BLOCK_ROWS = 512
# Grid resolution is chosen so that at most about this many unrelated fingerprints share a home cell.
STRANGERS_PER_CELL = 16

_SEGMENT_MASK = (1 << SEGMENT_BITS) - 1
_AXES = range(FINGERPRINT_BITS // SEGMENT_BITS)
_EQUAL_POPCOUNT_PROBABILITY = (
    math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
)
_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 100_000, 250_000


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    is treated as a single shingle. Null text or text without words hashes to zero.
    """

    def compute_simhash(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        )
        hashes = b"".join(
            [xxhash.xxh64_digest(b" ".join(shingle), SEED) for shingle in shingles]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(compute_simhash(content.as_py()) for content in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash(text_or_empty(text).cast("binary"))


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``component_id`` (the lowest id in its cluster).

    Fingerprints that differ in at most ``max_distance`` bits are linked, and clusters are the connected components.
    Null and empty texts have fingerprint zero and are linked like any other. Duplicate rows are preserved. Rows with
    a null id are clustered too but never supply the ``component_id``, which is null if all ids in the cluster are.
    """
    clustered_df = _assign_clusters(documents, shingle_words, max_distance, key, text)
    return clustered_df.select(
        F.col("id").alias(key), "fingerprint", F.col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one full row per ``cluster_by_simhash`` cluster: the one with the lowest id, nulls last.

    Ties are broken by a content hash, so the result is deterministic.
    """
    is_canonical = F.struct(*ROW_KEY) == F.col("first.row_key")
    canonical_df = _assign_clusters(
        documents, shingle_words, max_distance, key, text
    ).filter(is_canonical)
    canonical_keys_df = stored(
        canonical_df.groupBy(*ROW_KEY).agg((F.count("*") > 1).alias("repeated")),
        "survivors",
    )
    deduplicated_df = lookup(
        pack_rows(documents, key, text).select(*ROW_KEY, ROW_COLUMN),
        canonical_keys_df,
        ROW_KEY,
        "inner",
    )
    if not canonical_keys_df.filter("repeated").isEmpty():
        deduplicated_df = deduplicated_df.groupBy(*ROW_KEY).agg(
            F.min_by(ROW_COLUMN, F.xxhash64(F.to_json(ROW_COLUMN))).alias(ROW_COLUMN)
        )
    return unpack_rows(deduplicated_df)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance`` would.

    The input ``fingerprint`` values must be distinct.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits, not {max_distance}"
        )
    cells = _grid_cells(
        F.col("fingerprint"), assign_grid_axes(max_distance, fingerprints.count())
    )
    cells_df = fingerprints.select("fingerprint", F.inline(cells))
    tiles_df = assign_tiles(
        cells_df.filter(F.col("cell").isNotNull()), "fingerprint", block_rows
    ).drop("cell")
    return tiles_df.mapInArrow(
        partial(_link_within_tiles, max_distance=max_distance), "one long, other long"
    )


def assign_grid_axes(max_distance: int, n_fingerprints: int) -> list[Sequence[int]]:
    """Choose each grid's axes so that points within ``max_distance`` are at most one step apart in some grid.

    Assigning axes round-robin to enough grids always guarantees this. Distances of two or three allow finer grids:
    two of any three steps fall in the same half of the axes, so it is enough to build one grid for each way of
    excluding two parts of a half. Smaller parts need more grids but keep cell occupancy low on a larger corpus.
    Every layout finds the same links.
    """
    if max_distance not in (2, 3):
        return [
            _AXES[grid :: max_distance // 2 + 1]
            for grid in range(max_distance // 2 + 1)
        ]
    for n_parts in range(2, len(_AXES) // 2 + 1):
        excluded_pairs = [
            pair
            for half in (0, 1)
            for pair in combinations(range(half, 2 * n_parts, 2), 2)
        ]
        grids = [
            [axis for axis in _AXES if axis % (2 * n_parts) not in pair]
            for pair in excluded_pairs
        ]
        if (
            n_fingerprints * _EQUAL_POPCOUNT_PROBABILITY ** min(map(len, grids))
            <= STRANGERS_PER_CELL
        ):
            break
    return grids


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> DataFrame:
    """Return each document's row key, id, fingerprint and ``first`` (its cluster's canonical id and row key)."""
    texts_df = prepare_for_python_workers(
        pack_rows(documents, key, text).drop(ROW_COLUMN)
    )
    fingerprints_df = stored(
        texts_df.select(
            *ROW_KEY, "id", fingerprint("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    sort_key = F.struct(
        F.isnull("id").alias("unnamed"), "id", F.struct(*ROW_KEY).alias("row_key")
    )
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "fingerprints",
    )
    clusters_df = propagate_component_min(
        distinct_df.toDF("node", "first"), link_fingerprints(distinct_df, max_distance)
    )
    return lookup(
        fingerprints_df,
        stored(clusters_df.toDF("fingerprint", "first"), "groups"),
        ["fingerprint"],
        "inner",
    )


def _grid_cells(bits: Column, grids: list[Sequence[int]]) -> Column:
    """Return a fingerprint's home cell (``at_home``) and probe cells in each grid. Out-of-bounds cells are null."""
    cells = []
    for grid, axes in enumerate(grids):
        segments = (
            F.shiftrightunsigned(bits, axis * SEGMENT_BITS).bitwiseAND(_SEGMENT_MASK)
            for axis in axes
        )
        popcounts = map(F.bit_count, segments)
        strides = [len(grids) * (SEGMENT_BITS + 1) ** i for i in range(len(axes))]
        cells.append(
            _cell_and_lower_neighbours(
                F.array(*popcounts), F.lit(strides).cast("array<long>"), grid
            )
        )
    return F.concat(*cells)


def _cell_and_lower_neighbours(point: Column, strides: Column, origin: int) -> Column:
    def build_cells(home_cell: Column) -> Column:
        lower_cells = F.zip_with(
            point,
            strides,
            lambda popcount, stride: F.when(popcount > 0, home_cell - stride),
        )
        cells = F.array_prepend(lower_cells, home_cell)
        return F.transform(
            cells,
            lambda cell, i: F.struct(cell.alias("cell"), (i == 0).alias("at_home")),
        )

    offsets = F.zip_with(point, strides, lambda popcount, stride: popcount * stride)
    return F.aggregate(
        offsets, F.lit(origin).cast("long"), lambda acc, x: acc + x, build_cells
    )


def _link_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile", _ROWS_AT_ONCE):
        fingerprints, row_to_node = np.unique(
            tiles["fingerprint"].to_numpy(), return_inverse=True
        )
        bits = fingerprints.view(np.uint64)
        popcounts = [
            np.bitwise_count(bits >> shift & _SEGMENT_MASK)
            for shift in range(0, FINGERPRINT_BITS, SEGMENT_BITS)
        ]
        points = np.stack(popcounts, axis=1).astype(np.int8)
        union_find = UnionFind(len(fingerprints))
        for row_pairs in _iter_candidate_pairs(tiles):
            pairs = row_to_node[row_pairs]
            pairs = pairs[:, union_find.root[pairs[0]] != union_find.root[pairs[1]]]
            pairs = pairs[
                :,
                np.abs(points[pairs[0]] - points[pairs[1]]).sum(axis=1) <= max_distance,
            ]
            union_find.link(
                *pairs[
                    :, np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]]) <= max_distance
                ]
            )
        is_non_root = fingerprints != fingerprints[union_find.root]
        yield pa.record_batch(
            {
                "one": fingerprints[is_non_root],
                "other": fingerprints[union_find.root[is_non_root]],
            }
        )


def _iter_candidate_pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield candidate row pairs within each tile, in bounded batches. Pairs of two probe rows are skipped."""
    tile = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    is_home_cell = tiles["at_home"].to_numpy(zero_copy_only=False)
    home_rows = np.flatnonzero(is_home_cell)
    starts = np.searchsorted(tile, tile[home_rows])
    sizes = np.searchsorted(tile, tile[home_rows], "right") - starts
    for chunk in slice_by_size(sizes, _PAIRS_AT_ONCE):
        left = np.repeat(home_rows[chunk], sizes[chunk])
        right = concat_ranges(starts[chunk], sizes[chunk])
        is_candidate = (side[left] + side[right] == 0) & (
            ~is_home_cell[right] | (left < right)
        )
        yield np.stack([left[is_candidate], right[is_candidate]])
