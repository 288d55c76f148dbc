"""Near-duplicate detection for embeddings, by pairwise comparison within spherical k-means cells.

Follows Abbas et al., "SemDeDup" (2023). All vectors with the same label start in one cell, and oversized cells are
split recursively with k-means, so cells stay small at any input size. Each vector is assigned to several nearest
cells so that cell boundaries rarely separate a similar pair, and a pair is counted only in its first shared cell.
Identical vectors are deduplicated before comparison. Dense clusters of near-duplicates, which k-means cannot split,
are processed in tiles across many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerflow.functions.columns import column
from ledgerflow.llm.arrays import to_list_array, lengths_to_offsets, rebatch_by_key
from ledgerflow.llm.frames import stored
from ledgerflow.llm.tiles import (
    BOTH_SIDES,
    UnionFind,
    assign_tiles,
    propagate_component_min,
)
from ledgerflow.operators.joins import lookup

_SAMPLES_PER_CELL = 16
_ASSIGNMENT_BATCH_SIZE = 8192


@dataclass(frozen=True)
class CellOptions:
    """Options for assigning vectors to cells. Every vector is assigned; sampling is only used to fit centroids.

    A cell with more than ``block_rows`` vectors is split using one centroid per ``cell_rows`` vectors, and each
    vector is assigned to up to ``probes`` child cells. Centroids are fitted on at most ``sample_rows`` vectors per
    cell, and their number is capped at ``sample_rows // 16``. A task compares about ``block_rows`` by ``block_rows``
    vectors at a time.
    """

    cell_rows: int = 128
    probes: int = 3
    sample_rows: int = 8192
    iterations: int = 8
    block_rows: int = 1024


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
    options: CellOptions = CellOptions(),
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``key``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Vectors in the same cell are linked if their double-precision cosine similarity is at least ``threshold``. If
    ``label`` is set, only vectors with the same label are compared. ``n_links`` counts the other directly linked
    rows, ``component_id`` is the lowest id in the connected component, and the row with that id is marked ``kept``.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has a null label.
    Vectors of different dimensions are never linked to each other. Duplicate rows are linked, and all of them are
    kept if their id is the lowest. A row with a null id can be linked, but never sets ``component_id`` and is never kept.
    """
    vector_col = column(vector).cast("array<double>")
    label_col = F.lit(0) if label is None else column(label)
    vector_hash = F.when(
        _is_finite_nonzero(vector_col) & label_col.isNotNull(),
        _hash_vector(label_col, vector_col),
    )
    input_df = embeddings.select(
        column(key).alias("id"),
        vector_hash.alias("node"),
        label_col.alias("label"),
        vector_col.alias("vector"),
    )

    grouped_by_vector = input_df.filter(F.isnotnull("node")).groupBy(
        "node", "label", "vector"
    )
    distinct_df = stored(
        grouped_by_vector.agg(F.count("*").alias("copies"), F.min("id").alias("first")),
        "vectors",
    )
    links_df = stored(
        _compare_in_cells(distinct_df, threshold, options), "vector-links"
    )
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = propagate_component_min(
        distinct_df.select("node", "copies", "first"), links_df.select("node", "root")
    )
    node_stats_df = lookup(components_df, degrees_df, ["node"], probe=distinct_df)
    component_id = F.coalesce("first", "id")
    return lookup(input_df.select("id", "node"), node_stats_df, ["node"]).select(
        F.col("id").alias(key),
        F.coalesce(F.zeroifnull("links") + F.col("copies") - 1, F.lit(0)).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def fit_centroids(
    sample: np.ndarray, num_cells: int, threshold: float, iterations: int
) -> np.ndarray:
    """Fit spherical k-means centroids. ``sample`` must contain unit vectors in random order.

    A centroid within twice the threshold angle of an earlier one is dropped. Multiple centroids inside one dense
    cluster of near-duplicates would spread its members across cells that they do not share.
    """
    max_similarity = math.cos(min(2 * math.acos(threshold), math.pi))
    centroids = sample[:num_cells]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        centroids = _l2_normalize(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= max_similarity, -1).any(axis=1)
        ]
    return centroids


def _compare_in_cells(
    distinct_df: DataFrame, threshold: float, options: CellOptions
) -> DataFrame:
    """Return each vector's linked row count and union-find root for every tile in which it has links."""
    root_cell = F.struct(
        "label",
        F.size("vector").alias("width"),
        F.array().cast("array<int>").alias("path"),
    )
    members_df = distinct_df.select(
        root_cell.alias("cell"), "node", "vector", "copies"
    ).withColumns(
        {"earlier": F.array().cast("array<int>"), "parent_rows": F.lit(math.inf)}
    )
    for level in count():
        cell_sizes_df = members_df.groupBy("cell", "parent_rows").agg(
            F.count("*").alias("rows")
        )
        # A cell that shrank too little to offset the replication is a dense cluster; splitting again would not help.
        shrank_enough = (options.probes + 1) * F.col("rows") < F.col("parent_rows")
        large_cells_df = stored(
            cell_sizes_df.filter(
                shrank_enough & (F.col("rows") > options.block_rows)
            ).drop("parent_rows"),
            "large-cells",
        )
        if large_cells_df.isEmpty():
            break
        child_members_df = _split_cells(
            lookup(members_df, large_cells_df, ["cell"], "inner"),
            level,
            threshold,
            options,
        )
        members_df = stored(
            lookup(members_df, large_cells_df, ["cell"], "left_anti").unionByName(
                child_members_df
            ),
            "cells",
        )
    tiles_df = assign_tiles(
        members_df.drop("parent_rows"), "node", options.block_rows
    ).drop("cell")
    return tiles_df.mapInArrow(
        partial(_link_within_tiles, threshold=threshold),
        "node string, root string, links long",
    )


def _split_cells(
    members_df: DataFrame, level: int, threshold: float, options: CellOptions
) -> DataFrame:
    """Split cells of size ``rows`` into child cells, appending each vector's preceding child cells to ``earlier``."""
    max_centroids = options.sample_rows // _SAMPLES_PER_CELL

    def fit_cell_centroids(sample: pa.Table) -> pa.Table:
        vectors = _l2_normalize(
            _to_matrix(
                sample.sort_by("lot")["vector"][: options.sample_rows].combine_chunks()
            )
        )
        num_cells = min(
            math.ceil(sample["rows"][0].as_py() / options.cell_rows), max_centroids
        )
        centroids = fit_centroids(vectors, num_cells, threshold, options.iterations)
        return sample.select(["group", "rows"])[:1].append_column(
            "centres", [[centroids.tobytes()]]
        )

    def assign_child_cells(members: pa.Table, centroid_table: pa.Table) -> pa.Table:
        vectors = _l2_normalize(_to_matrix(members["vector"].combine_chunks()))
        centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        centroid_ids, offsets = _find_nearest_centroids(
            vectors, centroids, options.probes, threshold
        )
        return members.append_column(
            "parts",
            to_list_array(
                (level * max_centroids + centroid_ids).astype(np.int32), offsets
            ),
        )

    node_hash = F.xxhash64("node", F.lit(level))
    num_slices = F.ceil(F.col("rows") / _ASSIGNMENT_BATCH_SIZE)
    keyed_df = members_df.withColumn("group", F.xxhash64("cell"))
    is_sampled = F.pmod(node_hash, "rows") < options.sample_rows
    sample_df = keyed_df.filter(is_sampled).select(
        "group", "rows", node_hash.alias("lot"), "vector"
    )
    centroids_df = sample_df.groupBy("group").applyInArrow(
        fit_cell_centroids, "group long, rows long, centres binary"
    )
    centroids_by_slice = centroids_df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    ).groupBy("group", "slice")
    salted_df = keyed_df.withColumn("slice", F.pmod(node_hash, num_slices))
    schema = StructType(
        [*salted_df.schema, StructField("parts", ArrayType(IntegerType()))]
    )
    assigned_df = (
        salted_df.groupBy("group", "slice")
        .cogroup(centroids_by_slice)
        .applyInArrow(assign_child_cells, schema)
    )
    return assigned_df.select(
        "*", F.posexplode("parts").alias("before", "part")
    ).select(
        F.col("cell")
        .withField("path", F.array_append("cell.path", F.col("part")))
        .alias("cell"),
        *("node", "vector", "copies"),
        F.concat("earlier", F.slice("parts", 1, "before")).alias("earlier"),
        F.col("rows").alias("parent_rows"),
    )


def _link_within_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for tile in rebatch_by_key(batches, "tile", 1):
        side = tile["side"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _l2_normalize(_to_matrix(tile["vector"]))
        earlier_cells = _to_matrix(tile["earlier"], padding=-1)
        left = np.flatnonzero(side <= BOTH_SIDES)
        right = np.flatnonzero(side >= BOTH_SIDES)
        adjacency = vectors[left] @ vectors[right].T >= threshold
        if side[0] == BOTH_SIDES:
            adjacency = np.triu(adjacency, 1)
        for other_cell in np.setdiff1d(earlier_cells[left[adjacency.any(axis=1)]], -1):
            in_other_cell = (earlier_cells == other_cell).any(axis=1)
            adjacency[in_other_cell[left]] &= ~in_other_cell[right]

        link_counts = np.zeros(len(side), np.int64)
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        union_find, (src, dst) = UnionFind(len(side)), np.nonzero(adjacency)
        union_find.link(left[src], right[dst])
        if len(linked := np.flatnonzero(link_counts)):
            nodes = tile["node"]
            yield pa.record_batch(
                {
                    "node": nodes.take(linked),
                    "root": nodes.take(union_find.root[linked]),
                    "links": link_counts[linked],
                }
            )


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _hash_vector(label: Column, vector: Column) -> Column:
    """Return a 128-bit hash of the label and vector, used as a join key so that joins need not carry the vector."""
    return F.concat_ws(
        "-", *(F.hex(F.xxhash64(F.lit(seed), label, vector)) for seed in range(2))
    )


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, probes: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of nearest centroid ids, in ascending order per vector, and each vector's offset into it.

    A centroid is skipped if it is so much farther than the nearest one that it cannot be nearest to a linked vector.
    """
    similarities = vectors @ centroids.T
    probes = min(probes, len(centroids))
    centroid_ids = np.sort(np.argpartition(similarities, -probes)[:, -probes:])
    similarity_gap = similarities.max(axis=1, keepdims=True) - np.take_along_axis(
        similarities, centroid_ids, axis=1
    )
    centroid_similarities = (centroids @ centroids.T)[
        similarities.argmax(axis=1, keepdims=True), centroid_ids
    ]
    is_candidate = (similarity_gap == 0) | (
        similarity_gap**2 <= (2 - 2 * threshold) * (2 - 2 * centroid_similarities)
    )
    return centroid_ids[is_candidate], lengths_to_offsets(is_candidate.sum(axis=1))


def _to_matrix(lists: pa.ListArray, padding: int = 0) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.full((len(lengths), lengths.max()), padding, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
