"""Connected components by iterative graph contraction: each task merges its local components to shrink the graph."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from fraudsieve.llm.batches import map_partitions
from fraudsieve.llm.frames import stored
from fraudsieve.llm.words import mix_bits
from fraudsieve.operators.skew import salted_join

MAX_EDGES_PER_TASK = 500_000


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], salt: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the lowest salted hash in its local component."""
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edges:
        return
    endpoints = np.concatenate(edges).ravel()
    # Ordering by freshly salted hashes, unlike node ids, shortens long chains by a constant factor per iteration.
    hashes = mix_bits(mix_bits(endpoints.view(np.uint64)) + np.uint64(salt)).view(
        np.int64
    )
    hashes, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    a = node_indices[::2]
    b = node_indices[1::2]
    roots = np.arange(len(hashes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    yield pa.record_batch(
        {
            "node": endpoints[first_indices],
            "component": endpoints[first_indices][roots],
            "draw": hashes[roots],
        }
    )


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels. Unlabelled nodes are left unchanged."""
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = salted_join(df, label_lookup, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edge list ``(a, b)``, labelled by an arbitrary member node.

    No task holds much more than ``max_edges_per_task`` edges, and the expected number of iterations is logarithmic.
    """
    edges = stored(edges.select("a", "b"))
    labels = None
    salt = 0
    while True:
        num_partitions = max(ceil(edges.count() / max_edges_per_task), 1)
        # Range partitioning on both endpoints spreads a high-degree node's edges and keeps most others co-located.
        partitioned_edges = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        local_labels = map_partitions(
            partitioned_edges,
            partial(_contract_local_components, salt=salt),
            "node long, component long, draw long",
        )
        step_labels = stored(
            local_labels.groupBy("node").agg(
                min_by("component", "draw").alias("component")
            )
        )
        labels = (
            step_labels
            if labels is None
            else stored(_relabel(labels, step_labels, "component"))
        )
        if num_partitions == 1:
            return labels
        contracted = _relabel(
            stored(_relabel(edges, step_labels, "a")), step_labels, "b"
        ).filter(col("a") != col("b"))
        edges = stored(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        salt += 1
