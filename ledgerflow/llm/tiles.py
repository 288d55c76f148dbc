"""Pairwise comparison of the rows within each cell, including cells too large for a single task.

An oversized cell is hash-partitioned into blocks, and each pair of blocks forms a tile processed by one task.
Other cells are a single tile. Tasks emit connectivity as a spanning forest, never as a list of all pairs.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import stored
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.joins import lookup
from ledgerflow.session import SHUFFLE_PARTITIONS

# A single-block tile compares all pairs of rows. A two-block tile only compares rows from opposite sides.
BOTH_SIDES = 0


def assign_tiles(members: DataFrame, id_col: str, block_rows: int) -> DataFrame:
    """Replicate each row to the tiles of its ``cell``, then partition and sort by tile.

    Adds ``tile`` and ``side`` (-1, 1 or ``BOTH_SIDES``). Any two rows of a cell have sides that sum to zero
    in exactly one tile. ``id_col`` must be unique within a cell.
    """
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    oversized_cells = stored(block_counts.filter(F.col("blocks") > 1), "crowded-cells")
    num_blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.col("own_block")
    other_block = F.col("other_block")
    replicated = lookup(members, oversized_cells, ["cell"]).select(
        *members.columns,
        F.pmod(F.xxhash64(id_col), num_blocks).alias("own_block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other_block"),
    )
    tiled = replicated.select(
        *members.columns,
        F.xxhash64(
            "cell", F.least(own_block, other_block), F.greatest(own_block, other_block)
        ).alias("tile"),
        F.signum(own_block - other_block).cast("byte").alias("side"),
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly: AQE would coalesce them by size.
    num_partitions = int(members.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return tiled.repartition(num_partitions, "tile").sortWithinPartitions("tile")


def propagate_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace ``first`` for each distinct ``node`` with the minimum over its connected component in ``edges``.

    Only nodes with edges are grouped by root. Both sides of that join are materialized so skewed components get split.
    """
    leaves = connected_components(edges)
    node_roots = leaves.unionByName(
        leaves.select(F.col("root").alias("node"), "root").distinct()
    )
    linked_nodes = stored(
        lookup(nodes.select("node", "first"), node_roots, ["node"], "inner"),
        "linked-nodes",
    )
    min_by_root = stored(
        linked_nodes.groupBy("root").agg(F.min("first").alias("lowest")), "group-firsts"
    )
    min_by_node = lookup(
        linked_nodes.drop("first"), min_by_root, ["root"], "inner"
    ).drop("root")
    return (
        lookup(nodes, min_by_node, ["node"])
        .withColumn("first", F.coalesce("lowest", "first"))
        .drop("lowest")
    )


class UnionFind:
    """Vectorized disjoint-set forest. ``root`` maps each node to the smallest node in its component."""

    def __init__(self, num_nodes: int):
        self.root = np.arange(num_nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[disjoint]]
            right = self.root[right[disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents
