"""Connected components of a graph given as a DataFrame of edges.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in the graph size, regardless of its diameter, and the edge
count never grows. Before each iteration, every task contracts the edges in its own partition, like a map-side combiner.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from ledgerloom.sources.scratch import checkpoint

EDGES_PER_CHUNK = 1_000_000


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return edges with the same components, with each node pointing directly to its component's minimum node."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["smaller"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("node", "smaller")
    )
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "smaller": nodes.take(root[leaves])}
    )


def _contract_partitions(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for start in range(0, len(batch), edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                if sum(map(len, chunk)) >= edges_per_chunk:
                    yield _to_star_edges(pa.Table.from_batches(chunk))
                    chunk = []
        if chunk:
            yield _to_star_edges(pa.Table.from_batches(chunk))

    return checkpoint(edges.mapInArrow(contract, edges.schema))


def _with_min_neighbour(edges: DataFrame, dst_col: str) -> DataFrame:
    """Add ``least``, the minimum of each node and its neighbours.

    Checkpointing the minima makes both sides of the join plain shuffles, so AQE can split the skewed partitions of
    high-degree nodes.
    """
    return edges.join(
        checkpoint(
            edges.groupBy("node").agg(F.min(least("node", dst_col)).alias("least"))
        ),
        "node",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, smaller, smaller, node) AS (node, neighbour)"
    )
    with_min = _with_min_neighbour(symmetric_edges, "neighbour").filter(
        "neighbour > node"
    )
    return checkpoint(
        with_min.selectExpr("neighbour AS node", "least AS smaller").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = _with_min_neighbour(edges, "smaller")
    return with_min.selectExpr(
        "if(smaller = least, node, smaller) AS node", "least AS smaller"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    ends = edges.selectExpr("stack(2, node, true, smaller, false) AS (node, points)")
    return (
        ends.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS chained"))
        .filter("chained")
        .isEmpty()
    )


def with_component(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Add ``component``, the minimum node in the component of ``node_col``. An isolated node maps to itself.

    ``edges`` has two columns of node ids. Edge direction is ignored, and duplicates are allowed.
    """
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("smaller")
    )
    stars = _contract_partitions(
        oriented.filter("node != smaller").distinct(), edges_per_chunk
    )
    while not _is_star_forest(stars):
        stars = _contract_partitions(_small_star(_large_star(stars)), edges_per_chunk)
    joined = df.join(stars.toDF(node_col, "component"), node_col, "left")
    return joined.withColumn("component", coalesce("component", node_col))
