"""Connected components of a graph with integer node ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.operators.joins import lookup_join
from camtally.sources.workspace import (
    reduce_output_partitions,
    materialize_narrow,
    materialize_with_cleanup,
)

EDGES_PER_TASK = 500_000

_ROOT_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, source: str, target: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with a ``component`` id, which is one of the component's nodes.

    Each iteration range-partitions the edges into partitions of bounded size, and each task
    contracts its local components to one root each. A node in several local components connects
    their roots, and those edges form the next iteration's graph. Roots are chosen by a reseeded
    hash each time, so the graph shrinks by a constant factor in expectation: a chain takes a
    logarithmic number of iterations, and a high-degree node's edges are spread across tasks.
    """
    require_positive("edges_per_task", edges_per_task)
    unique_edges = _distinct_edges(edges, source, target)
    return materialize_with_cleanup(
        edges.sparkSession,
        lambda: _label_components(unique_edges, edges_per_task),
        "components",
    )


def _label_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    contractions = []
    while True:
        edges = materialize_narrow(edges, "links")
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        if n_tasks == 1:
            break
        contractions.append(
            materialize_narrow(
                _contract_edges(edges, n_tasks, seed=len(contractions)), "roots"
            )
        )
        edges = _distinct_edges(contractions[-1], "root", "component")

    final_roots = edges.coalesce(1).mapInArrow(
        lambda batches: _find_partition_roots(batches, 0), _ROOT_SCHEMA
    )
    labels = final_roots.toDF("node", "component")
    for roots in reversed(contractions):
        resolved_labels = materialize_narrow(labels, "labels").toDF(
            "component", "_final"
        )
        joined_df = lookup_join(
            roots.filter("is_first"), resolved_labels, "component", "left"
        )
        labels = joined_df.select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return reduce_output_partitions(labels)


def _distinct_edges(edges: DataFrame, source: str, target: str) -> DataFrame:
    high = F.greatest(source, target).cast("long").alias("high")
    low = F.least(source, target).cast("long").alias("low")
    return edges.filter(F.col(source) != F.col(target)).select(high, low).distinct()


def _contract_edges(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Return each node's ``root`` per partition, with the minimum root as its ``component``."""
    partitioned_df = edges.repartitionByRange(n_tasks, "high", "low")
    local_roots = partitioned_df.mapInArrow(
        lambda batches: _find_partition_roots(batches, seed), _ROOT_SCHEMA
    )
    node_window = (
        Window.partitionBy("node")
        .orderBy("root")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return local_roots.withColumns(
        {
            "component": F.min("root").over(node_window),
            "is_first": F.row_number().over(node_window) == 1,
        }
    )


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1).ravel(), return_inverse=True
    )
    hash_order = np.argsort(_hash_nodes(nodes, seed))
    nodes, (left, right) = nodes[hash_order], np.argsort(hash_order)[endpoints].reshape(
        2, -1
    )

    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    yield pa.RecordBatch.from_pydict({"node": nodes, "root": nodes[parent]})


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Compute a seeded 64-bit hash, deterministic across tasks, using the SplitMix64 multipliers."""
    hashes = nodes.view(np.uint64)
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes + np.uint64(seed)) * np.uint64(multiplier)
        hashes ^= hashes >> np.uint64(31)
    return hashes
