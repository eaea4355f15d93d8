"""Distributed connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from logsilt.llm.batches import Batches
from logsilt.llm.tables import Workspace

EDGES_PER_BLOCK = 1 << 19


def component_roots(
    edges: DataFrame, workspace: Workspace, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. In each iteration a node takes its
    smallest neighbour as its parent. The parent edge is redirected to the grandparent, and every other edge
    to the parents of its endpoints (Liu and Tarjan, 2019). The edge count never grows, paths shrink
    geometrically, and the graph converges to one star per component.

    Each iteration costs several shuffles, so tasks first compress paths locally in blocks of about
    ``edges_per_block`` edges. Sorting beforehand co-locates neighbours and splits up a hot node's edges.
    """
    edges = workspace.store(
        edges.select("high", "low").distinct().orderBy("low", "high")
    )
    edges = workspace.store(_contract_edges(edges, edges_per_block))
    while True:
        parents = workspace.store(
            edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        joined = edges.join(parents.toDF("high", "above_high"), "high")
        joined = joined.join(parents.toDF("low", "above_low"), "low", "left")
        src = when(col("low") == col("above_high"), col("high")).otherwise(
            col("above_high")
        )
        dst = coalesce("above_low", "low")
        changed = (src != col("high")) | (dst != col("low"))
        updated_edges = joined.select(
            greatest(src, dst), least(src, dst), changed
        ).toDF("high", "low", "moved")
        updated_edges = workspace.store(
            updated_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        if updated_edges.where("moved").count() == 0:
            return parents
        edges = updated_edges.where(col("high") > col("low")).drop("moved")


def _contract_edges(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Contract each block of edges into stars, preserving components without increasing the edge count."""

    def contract_partition(batches: Batches) -> Batches:
        block, n_edges = [], 0
        for batch in batches:
            block.append(batch)
            n_edges += len(batch)
            if n_edges >= edges_per_block:
                yield _to_star_edges(pa.concat_batches(block))
                block, n_edges = [], 0
        if block:
            yield _to_star_edges(pa.concat_batches(block))

    return edges.coalesce(edges.count() // edges_per_block + 1).mapInArrow(
        contract_partition, edges.schema
    )


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable from it within this batch."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["high"], edges["low"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = nodes != nodes[roots]
    return pa.record_batch({"high": nodes[non_root], "low": nodes[roots[non_root]]})
