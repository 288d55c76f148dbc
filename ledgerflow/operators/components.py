"""Connected components of an arbitrary graph.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), until every component is a star around its minimum node. The steps shorten paths geometrically and
never add edges. Each iteration also contracts edges locally within each partition, which avoids most iterations.
Every iteration is materialized, so losing an executor only reruns that executor's tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup
from ledgerflow.sources.scratch import materialize

EDGES_PER_CHUNK = 500_000


def connected_components(
    edge_list: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return (node, root) for a two-column edge list, where the root is the component's minimum node.

    Roots have no row of their own. A task holds about ``edges_per_chunk`` edges in memory at a time.
    """
    src, dst = map(F.col, edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        edges = materialize(
            _contract_local_components(edges.distinct(), edges_per_chunk), "edges"
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges), "edges"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if the neighbour is smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup(edges, min_neighbours, ["node"], "inner").select(
        new_node.alias("node"), F.col("lowest").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning that every non-root node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()


def _contract_local_components(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Replace each chunk of edges with star graphs that preserve its connectivity."""

    # Both functions are nested so that they are serialized with the task and executors need not import this package.
    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(chunk["node"].chunks + chunk["root"].chunks)
        nodes = endpoints.unique().sort()
        high, low = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            high, low = np.maximum(root[high], root[low]), np.minimum(
                root[high], root[low]
            )
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(leaves), "root": nodes.take(root[leaves])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while buffer.num_rows >= edges_per_chunk:
                yield contract_chunk(buffer.slice(0, edges_per_chunk))
                buffer = buffer.slice(edges_per_chunk)
        if buffer:
            yield contract_chunk(buffer)

    return edges.mapInArrow(contract_partition, edges.schema)
