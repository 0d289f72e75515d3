"""Connected components by recursive graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.plans.evaluation import materialize
from wakeline.plans.joins import lookup_join

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the bigint edge list (`a`, `b`) with the smallest node id in its `component`.

    Each task finds local components for about `edges_per_task` edges. A node with different roots in different
    tasks links those roots, producing a much smaller graph that is solved recursively. Edges are
    range-partitioned, so a chain of neighbouring ids shrinks by a factor of `edges_per_task` in each pass.
    """
    edges = materialize(
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
        "edges",
    )
    num_tasks = math.ceil(edges.count() / edges_per_task)
    partitioned = (
        edges.repartitionByRange(num_tasks, "a", "b")
        if num_tasks > 1
        else edges.coalesce(1)
    )
    local_roots = materialize(
        partitioned.mapInArrow(_find_local_components, "node bigint, root bigint"),
        "component-pieces",
    )
    if num_tasks <= 1:
        return local_roots.toDF("node", "component")
    labels = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    root_edges = (
        lookup_join(local_roots, labels, "node", "inner")
        .filter("root != component")
        .select("component", "root")
        .distinct()
    )
    merged = connected_components(root_edges.toDF("a", "b"), edges_per_task).toDF(
        "component", "merged_into"
    )
    relabelled = lookup_join(labels, merged, "component").select(
        "node", F.coalesce("merged_into", "component").alias("component")
    )
    return materialize(relabelled, "components")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, mapping each `node` to the smallest node (`root`) in its local component."""
    if not (edge_batches := list(batches)):
        return
    edges = pa.concat_batches(edge_batches)
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
