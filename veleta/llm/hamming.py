"""Hamming search on 64-bit fingerprints by the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, with the thresholds
summing to `distance - m + 1`. Two fingerprints within `distance` are then within the threshold in
at least one partition. Any such allocation finds every edge, so dynamic programming picks the one
with the lowest estimated cost for each fingerprint, which can skip partitions where its key is hot.
Correlated bits are grouped together to confine key skew to a few partitions.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from veleta.operators import union_find
from veleta.operators.components import CHUNK_LINKS
from veleta.operators.slicing import repartition_across_cores
from veleta.sources.scratch import materialize, materialize_with_count

FINGERPRINT_BITS = 64
# Candidate counts are estimated from histograms over groups of at most this many bits.
HISTOGRAM_BITS = 11
# Sending one probe costs about as much as verifying this many candidates.
PROBE_COST = 20
# Keys shared by more than this many fingerprints are salted into blocks of about this size.
BLOCK_SIZE = 512
_BATCH_ROWS = 512


def find_hamming_edges(
    df: DataFrame, distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all pairs within Hamming `distance`.

    `df` must have distinct longs in the `print` column. Every edge is found, but each task emits
    only a local spanning forest, so a cluster of near-duplicates does not expand to all its pairs.
    """
    if not 0 <= distance < FINGERPRINT_BITS // 4:
        raise ValueError(f"distance must be from 0 to {FINGERPRINT_BITS // 4 - 1}")
    df, count = materialize_with_count(repartition_across_cores(df.select("print")))
    if not count:
        return df.select(col("print").alias("node"), col("print").alias("into"))
    plan = _plan_search(df, count, distance)

    index = df.mapInArrow(
        partial(_iter_keyed_batches, keys=plan.own_keys), "key long, print long"
    )
    hot_keys = index.groupBy("key").count().filter(col("count") > block_size)
    hot_keys = materialize(
        hot_keys.select("key", ceil(col("count") / block_size).alias("blocks"))
    )
    num_blocks = coalesce("blocks", lit(1))
    postings = (
        index.join(hot_keys, "key", "left")
        .groupBy("key", pmod(xxhash64("print"), num_blocks).alias("block"))
        .agg(collect_list("print").alias("members"))
    )
    probes = (
        df.mapInArrow(
            partial(_iter_keyed_batches, keys=plan.probe_keys), "key long, print long"
        )
        .join(hot_keys, "key", "left")
        .select(
            "key", explode(sequence(lit(0), num_blocks - 1)).alias("block"), "print"
        )
    )

    def is_neighbor(candidate: Column) -> Column:
        query = col("print")
        return (candidate < query) & (
            bit_count(candidate.bitwiseXOR(query)) <= distance
        )

    # Force a sort-merge join: Spark estimates both sides to be as small as `df` and would
    # otherwise collect one on the driver to broadcast it.
    matches = probes.join(postings.hint("merge"), ["key", "block"]).filter(
        exists("members", is_neighbor)
    )
    verified = matches.select("print", F.filter("members", is_neighbor).alias("near"))
    return verified.mapInArrow(_spanning_forest, "node long, into long")


class SearchPlan:
    """Bit partitions, stored as groups of bit positions, and a cost model for probing them.

    `histograms` has one row per group, with the fingerprint count for each value of its bits.
    """

    def __init__(
        self, partitions: list[list[np.ndarray]], histograms: np.ndarray, distance: int
    ):
        self.partitions = partitions
        self.distance = distance
        self.count = histograms[0].sum()
        values = np.arange(1 << HISTOGRAM_BITS, dtype=np.uint16)
        distances = np.bitwise_count(values[:, None] ^ values)
        # Fraction of fingerprints at each exact distance, stacked as (group, distance, value).
        fractions = [
            histograms @ (distances == radius) / self.count
            for radius in range(distance + 1)
        ]
        split_indices = np.cumsum([len(groups) for groups in partitions])[:-1]
        self._shares = np.split(np.stack(fractions, axis=1), split_indices)

    def own_keys(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index keys and their fingerprints for each bit partition."""
        for mask, partition_id in self._masks():
            yield _partition_key(fingerprints & mask, partition_id), fingerprints

    def probe_keys(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all keys within each fingerprint's thresholds, paired with that fingerprint."""
        for (mask, partition_id), thresholds in zip(
            self._masks(), self.thresholds(fingerprints)
        ):
            bits = [1 << bit for bit in range(FINGERPRINT_BITS) if int(mask) >> bit & 1]
            for radius in range(thresholds.max() + 1):
                flip_masks = np.array(
                    [sum(subset) for subset in combinations(bits, radius)], np.uint64
                )
                queries = fingerprints[thresholds >= radius]
                values = (queries[:, None] & mask ^ flip_masks).ravel()
                yield _partition_key(values, partition_id), np.repeat(
                    queries, len(flip_masks)
                )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost valid thresholds, indexed by (partition, fingerprint)."""
        # Adding 1 to each threshold makes them sum to a budget of `distance + 1`.
        budget = self.distance + 1
        indices = np.arange(len(fingerprints))
        first_cost, *other_costs = self.costs(fingerprints)
        min_costs, choices = first_cost, []
        for cost in other_costs:
            options = [
                cost[: spent + 1] + min_costs[spent::-1] for spent in range(budget + 1)
            ]
            min_costs = np.array([option.min(axis=0) for option in options])
            choices.append(np.array([option.argmin(axis=0) for option in options]))

        remaining = np.full(len(fingerprints), budget)
        allocation = []
        for choice in reversed(choices):
            allocation.append(choice[remaining, indices])
            remaining = remaining - allocation[-1]
        return np.array([remaining, *reversed(allocation)]) - 1

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidates plus weighted probes per (partition, threshold + 1, fingerprint)."""
        bits = _bits(fingerprints)
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for cost, groups, fractions in zip(costs, self.partitions, self._shares):
            pmf, *other_pmfs = (
                table[:, _values(bits, group)]
                for table, group in zip(fractions, groups)
            )
            for other_pmf in other_pmfs:
                # Assume the groups are independent and convolve their distance distributions.
                pmf = np.array(
                    [(pmf[: r + 1] * other_pmf[r::-1]).sum(axis=0) for r in radii]
                )
            num_probes = [
                [float(math.comb(sum(map(len, groups)), radius))] for radius in radii
            ]
            cost[1:] = np.cumsum(
                self.count * pmf + PROBE_COST * np.array(num_probes), axis=0
            )
        return costs

    def _masks(self) -> Iterator[tuple[np.uint64, int]]:
        for partition_id, groups in enumerate(self.partitions):
            yield np.uint64(
                sum(1 << int(bit) for group in groups for bit in group)
            ), partition_id


def partition_bits_by_correlation(
    cooccurrence: np.ndarray, count: int, num_partitions: int
) -> list[np.ndarray]:
    """Split the bits evenly, greedily adding the most correlated bit to each partition.

    `cooccurrence[i, j]` is the number of fingerprints, out of `count`, with both bits set.
    """
    means = cooccurrence.diagonal() / count
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    affinity = (
        (cooccurrence / count - np.outer(means, means)) / np.outer(stddevs, stddevs)
    ) ** 2
    np.fill_diagonal(affinity, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, num_partitions)):
        selected = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=0).argmax()
            )
        ]
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    affinity[np.ix_(selected, unassigned)].sum(axis=0).argmax()
                )
            )
        partitions.append(np.array(selected))
    return partitions


def _plan_search(df: DataFrame, count: int, distance: int) -> SearchPlan:
    def compute_cooccurrence(bits: np.ndarray) -> np.ndarray:
        return bits.T.astype(float) @ bits

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        values = [_values(bits, group) for groups in partitions for group in groups]
        return np.array(
            [np.bincount(value, minlength=1 << HISTOGRAM_BITS) for value in values]
        )

    cooccurrence = _sum_over_batches(df, compute_cooccurrence).reshape(
        FINGERPRINT_BITS, FINGERPRINT_BITS
    )
    partitions = [
        np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))
        for bits in partition_bits_by_correlation(
            cooccurrence, count, _choose_partition_count(count, distance)
        )
    ]
    histograms = _sum_over_batches(df, compute_histograms).reshape(
        -1, 1 << HISTOGRAM_BITS
    )
    return SearchPlan(partitions, histograms, distance)


def _choose_partition_count(count: int, distance: int) -> int:
    """Return the lowest-cost partition count for uniformly random fingerprints.

    The count is capped so that there is still a threshold budget to allocate.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        budgets = map(len, np.array_split(range(distance + 1), num_partitions))
        num_probes = sum(
            math.comb(width, radius) for budget in budgets for radius in range(budget)
        )
        return num_probes * (PROBE_COST + count / 2**width)

    return min(range(1, distance // 2 + 2), key=estimate_cost)


def _sum_over_batches(
    df: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-size statistic over all batches and return it as a flat array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(
            sum(statistic(_bits(_to_uint64(batch["print"]))) for batch in batches)
        )
        yield pa.record_batch(
            {"place": np.arange(len(total)), "part": total.astype(float)}
        )

    partial_sums = df.mapInArrow(sum_partition, "place long, part double")
    totals = partial_sums.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    return totals.sort_by("place")["total"].to_numpy()


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _values(bits: np.ndarray, group: np.ndarray) -> np.ndarray:
    return bits[:, group] @ (1 << np.arange(len(group)))


def _partition_key(masked: np.ndarray, partition_id: int) -> np.ndarray:
    # Partitions use disjoint bits, so key collisions are rare and only add an extra candidate.
    return masked ^ np.uint64(partition_id)


def _iter_keyed_batches(
    batches: Iterator[pa.RecordBatch], keys: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            column_chunks = zip(
                *keys(_to_uint64(batch["print"][start : start + _BATCH_ROWS]))
            )
            columns = [
                np.concatenate(chunks).view(np.int64) for chunks in column_chunks
            ]
            yield pa.record_batch(columns, ["key", "print"])


def _spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_edge_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                fingerprints, neighbors = batch.slice(start, _BATCH_ROWS).columns
                src = fingerprints.take(neighbors.value_parent_indices())
                dst = neighbors.flatten()
                yield pa.record_batch(
                    {"a": src, "b": dst, "rank_a": src, "rank_b": dst}
                )

    return union_find.merge_chunks(iter_edge_batches(), CHUNK_LINKS)
