"""Connected components by iterative graph contraction.

In each pass, every task finds the components of its own edges, and each node is merged into the
node with the lowest pseudo-random rank in its local component. Edges within a merged group are
dropped. Each node is compared with at least its direct neighbours, so the graph is expected to
shrink by a constant factor per pass (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). The pass count is therefore logarithmic in component size, regardless of diameter.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.operators.python_tasks import Batches, map_batches
from swelter.workspace import checkpoint

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, a member node's ID.

    ``edges`` has the bigint columns ``source`` and ``target``; direction and duplicates are
    ignored. Each task processes its edges in chunks of ``edges_per_chunk``, so neither node degree
    nor component size is limited by memory.
    """
    mappings = []
    remaining_edges = checkpoint(edges.where(F.col("source") != F.col("target")))
    while True:
        # Use as few chunks as possible: a task merges more nodes when it has more edges at once.
        chunk_count = max(ceil(remaining_edges.count() / edges_per_chunk), 1)
        mappings.append(
            checkpoint(
                _merge_locally(
                    remaining_edges, len(mappings), chunk_count, edges_per_chunk
                )
            )
        )
        if chunk_count == 1:
            break
        contracted = _relabel(
            _relabel(remaining_edges, "source", mappings[-1]), "target", mappings[-1]
        )
        remaining_edges = checkpoint(
            contracted.where(F.col("source") != F.col("target"))
            .select(
                F.least("source", "target").alias("source"),
                F.greatest("source", "target").alias("target"),
            )
            .distinct()
        )
    # Compose the mappings from last (smallest) to first, so that the largest is joined only once.
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _merge_locally(
    edges: DataFrame, seed: int, chunk_count: int, edges_per_chunk: int
) -> DataFrame:
    symmetric_edges = edges.select("source", "target").union(
        edges.select("target", "source")
    )
    # Rebalancing co-locates each node's edges, but splits high-degree nodes across several tasks.
    ranked = symmetric_edges.hint("rebalance", "source").withColumns(
        {f"{end}_rank": F.xxhash64(end, F.lit(seed)) for end in ("source", "target")}
    )
    propose_merges = partial(_propose_merges, 2 * edges_per_chunk)
    proposals = map_batches(
        ranked.coalesce(chunk_count), propose_merges, "node bigint, component bigint"
    )
    min_rank_component = F.min_by("component", F.xxhash64("component", F.lit(seed)))
    return proposals.groupBy("node").agg(min_rank_component.alias("component"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("merged_into")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("merged_into", column))
        .select(*df.columns)
    )


def _propose_merges(rows_per_chunk: int, batches: Batches) -> Batches:
    for chunk in _iter_chunks(batches, rows_per_chunk):
        endpoints = np.concatenate(
            [chunk["source"].to_numpy(), chunk["target"].to_numpy()]
        )
        ranks = np.concatenate(
            [chunk["source_rank"].to_numpy(), chunk["target_rank"].to_numpy()]
        )
        # Hashing a single bigint is collision-free, so each distinct rank identifies one node.
        _, first_indices, node_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        sources, targets = np.split(node_indices, 2)
        roots = label_components(sources, targets, len(first_indices))
        nodes = endpoints[first_indices]
        unique_sources = np.unique(sources)
        yield pa.record_batch(
            {"node": nodes[unique_sources], "component": nodes[roots[unique_sources]]}
        )


def label_components(
    sources: np.ndarray, targets: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(node_count)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[sources] != roots[targets]
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
    return roots


def _iter_chunks(batches: Batches, rows_per_chunk: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= rows_per_chunk:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
