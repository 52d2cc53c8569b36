"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.staging import stage
from ridecast.storage.workspace import discard_materialized

_MAX_LOCAL_EDGES = 2**20


def _to_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite edges so that each node points to the smallest node in its local component."""
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in (0, 1) for batch in edge_batches]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    (left, right), roots = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_edges = [], 0
    for batch in batches:
        buffered.append(batch)
        n_edges += batch.num_rows
        if n_edges >= _MAX_LOCAL_EDGES:
            yield _to_star_edges(buffered)
            buffered, n_edges = [], 0
    if buffered:
        yield _to_star_edges(buffered)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots are omitted from the output. Neighbours are only aggregated or joined, never collected
    into a list, so high-degree nodes are safe.
    """
    edges = stage(edge_list.mapInArrow(_contract_partition, "node long, root long"))
    for is_large_star in cycle((True, False)):
        symmetric_edges = edges.union(edges.select("root", "node"))
        node_stats = stage(
            symmetric_edges.groupBy("node").agg(
                F.least(F.min("root"), F.col("node")).alias("least"),
                F.count("*").alias("degree"),
            )
        )
        if node_stats.where("least < node AND degree > 1").isEmpty():
            discard_materialized(node_stats)
            return edges
        if is_large_star:
            root_minima = node_stats.select(F.col("node").alias("root"), "least")
            new_edges = edges.join(root_minima, "root").select("node", "least")
        else:
            new_edges = edges.join(node_stats, "node").select("root", "least")
            new_edges = new_edges.union(node_stats.select("node", "least"))
        previous_edges = edges
        edges = stage(
            new_edges.distinct().mapInArrow(_contract_partition, edges.schema)
        )
        discard_materialized(previous_edges, node_stats)
