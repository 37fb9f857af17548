"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.llm.frames import join_lookup

_EDGE_SCHEMA = "node long, root long"
_EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each ``node`` that has a neighbour with its ``root``, the lowest node id in its component.

    ``edges`` has two non-null integer columns, and ``checkpoint`` writes a DataFrame and reads it back. In each
    iteration, tasks contract their local edges into stars, one shuffle collects each node's candidate roots, and
    the node and all its candidates are attached to the lowest candidate's own root (pointer jumping). A node gets
    at most one root per task, so high-degree nodes do not cause skew.
    """
    edges = edges.toDF("node", "root")
    min_root = F.array_min("roots")
    while True:
        # Sort so that a retried task produces the same stars.
        star_edges = edges.sortWithinPartitions("node", "root").mapInArrow(
            _contract_edges, _EDGE_SCHEMA
        )
        candidate_roots = star_edges.select(
            F.explode(F.array("node", "root")).alias("node"), "root"
        )
        nodes = checkpoint(
            candidate_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        multi_root_nodes = nodes.filter(F.size("roots") > 1).select(
            F.col("node").alias("root"), min_root.alias("lower")
        )
        if multi_root_nodes.isEmpty():
            return nodes.select("node", min_root.alias("root"))
        min_root_edges = nodes.select(
            F.explode(F.array_append("roots", F.col("node"))).alias("node"),
            min_root.alias("root"),
        )
        joined = join_lookup(
            min_root_edges.filter("node != root"), multi_root_nodes, "root", "left"
        )
        edges = joined.select("node", F.coalesce("lower", "root").alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return one edge from each non-root node to the lowest node in its local component."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while not np.array_equal(left, right):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "root": nodes[roots[leaves]]})
