"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length, and no step collects a node's full adjacency list
in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join
from tillstream.workspace import MeasuredFrame, materialize, materialize_to_parquet

# Arrow batches that a task contracts at a time: two million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 200


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest node in its component.

    ``links`` must have two bigint columns holding the endpoints of each edge.
    """
    # Orient each edge from the larger id (``node``) to the smaller (``other``).
    edges = (
        links.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    while True:
        edges = materialize_to_parquet(
            _contract_within_partitions(edges.distinct())
        ).frame
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        nodes = materialize(
            _aggregate_neighbours(edges),
            unsettled=F.expr("count_if(lowest < node AND degree > 1)"),
        )
        if not nodes.figures["unsettled"]:
            return edges.toDF("node", "root")
        edges = _small_star(materialize(_large_star(edges, nodes)).frame)


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("other", "node"))
    return symmetric_edges.groupBy("node").agg(
        F.min("other").alias("lowest"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: MeasuredFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.toDF("other", "node")
    joined = lookup_join(reversed_edges, nodes, ["node"], keys_from=reversed_edges)
    return joined.selectExpr("other AS node", "least(node, lowest) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("other").alias("lowest"))
    )
    joined = lookup_join(edges, min_neighbours, ["node"], keys_from=edges)
    return joined.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, shortening paths while preserving connectivity.

    The UDF references nothing else in this package, so the package need not be installed on executors.
    """
    batches_per_chunk = _BATCHES_PER_CHUNK

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, endpoints = np.unique(endpoints, return_inverse=True)
            left, right = np.split(endpoints, 2)
            root = np.arange(len(nodes))
            while not np.array_equal(root[left], root[right]):
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while not np.array_equal(root, root[root]):
                    root = root[root]
            is_non_root = nodes != nodes[root]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "other": nodes[root][is_non_root]}
            )

    return edges.mapInArrow(contract, "node bigint, other bigint")
