"""Connected components for graphs too large for one machine, where even a single component may not fit in a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from riskloom.operators.keyed import join_skew_safe
from riskloom.runtime import checkpoint

EDGES_AT_ONCE = 1 << 20


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration contracts the edges within a partition to stars, which
    merges the parents of a node, and then points every node at its grandparent (pointer jumping). Both steps
    preserve connectivity, and path lengths shrink geometrically.
    """
    edges = _contract_to_stars(edge_list.toDF("node", "root"))
    while True:
        edges = checkpoint(_contract_to_stars(edges.repartition("node")))
        unconverged = checkpoint(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        with_grandparents = join_skew_safe(
            edges, unconverged.toDF("root", "above"), ["root"], "left"
        )
        edges = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node that has multiple parents, or both a parent and a child."""
    endpoints = edges.union(edges.select("root", lit(None).cast("long")))
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("parent"), count("*").alias("edges")
    )
    return nodes.filter(isnotnull("parent") & (col("edges") > 1)).select(
        "node", "parent"
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract the edges of each partition to star graphs, in bounded chunks.

    Sorting makes task retries deterministic. Mixing the output of differing attempts could split a component.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
            )
            edge_count += len(batch)
            if edge_count >= EDGES_AT_ONCE:
                yield _build_star_edges(np.hstack(buffer))
                buffer, edge_count = [], 0
        if edge_count:
            yield _build_star_edges(np.hstack(buffer))

    return edges.sortWithinPartitions("node", "root").mapInArrow(
        contract_partition, "node long, root long"
    )


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )
