"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from veleta.operators import union_find
from veleta.schemas import LONG, struct
from veleta.sources.scratch import materialize, materialize_with_count, release

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(union_find)

# Maximum number of edges that a task holds in memory at once, about 16 MB.
CHUNK_LINKS = 500_000


def with_component(
    nodes: DataFrame, id_column: str, edges: DataFrame, chunk_size: int = CHUNK_LINKS
) -> DataFrame:
    """Add `component`, the id of each node's connected component.

    `edges` has two columns of ids from the long column `id_column`. Edge direction and duplicates
    are ignored.

    Each iteration ranks the nodes by hash and merges every node into the lowest-ranked node
    reachable within any single chunk of edges. The candidates include all its neighbors, so a
    constant fraction of nodes is removed regardless of topology: even a long chain takes a
    logarithmic number of iterations, and no component has to fit in one task. Edges partitioned by
    locality converge faster.
    """
    mappings = []
    remaining, num_edges = materialize_with_count(
        _drop_self_loops(edges.toDF("a", "b"))
    )
    while num_edges:
        # Full chunks merge the most nodes, and edges that fit in one chunk need only one iteration.
        chunked = remaining.coalesce(math.ceil(num_edges / chunk_size))
        mapping = materialize(_find_merge_targets(chunked, len(mappings), chunk_size))
        mappings.append(mapping)
        previous = remaining
        contracted = _relabel(_relabel(remaining, "a", mapping), "b", mapping)
        remaining, num_edges = materialize_with_count(
            _drop_self_loops(contracted).distinct()
        )
        release(previous)

    labelled = nodes.withColumn("component", col(id_column))
    if not mappings:
        return labelled
    # Compose the mappings in reverse, smallest first, so that the total join cost is only a few
    # times that of the first iteration.
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _relabel(mappings.pop(), "into", final_mapping)
    return _relabel(labelled, "component", final_mapping)


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and put the smaller node id first in each edge."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b"))


def _find_merge_targets(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Map each `node` that has an edge to its merge target, `into`."""

    def hash_rank(column: str) -> Column:
        # On a single long this hash has no collisions.
        return xxhash64(lit(seed), column)

    merge_partition = partial(union_find.merge_chunks, size=chunk_size)
    return (
        edges.withColumns({"rank_a": hash_rank("a"), "rank_b": hash_rank("b")})
        .mapInArrow(merge_partition, struct(node=LONG, into=LONG))
        .groupBy("node")
        .agg(min_by("into", hash_rank("into")).alias("into"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their merge targets, leaving unmapped ids unchanged."""
    targets = mapping.select(col("node").alias(column), col("into").alias("_into"))
    joined = df.join(targets, column, "left")
    return joined.withColumn(column, coalesce("_into", column)).select(*df.columns)
