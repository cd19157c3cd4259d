"""Connected components of a single task's edges. This module imports nothing from the package."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def merge_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Apply `merge` to each chunk of `size` edges independently, to bound a task's memory use."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            edges = pa.Table.from_batches(buffer)
            yield merge(edges.slice(0, size))
            buffer = edges.slice(size).to_batches()
    if buffer:
        yield merge(pa.Table.from_batches(buffer))


def merge(edges: pa.Table) -> pa.RecordBatch:
    """Map each `node` to the lowest-ranked node in its connected component, returned as `into`."""
    ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
    _, first_indices, endpoints = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]

    root, (a, b) = np.arange(len(nodes)), np.split(endpoints, 2)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.record_batch({"node": nodes, "into": nodes[root]})
