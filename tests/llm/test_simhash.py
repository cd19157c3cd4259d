import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_conflicting_columns,
    documents,
    generate_text,
    words_of,
)
from tests.support import plan_of, make_isolated_session
from veleta.llm import hamming, queries, simhash


def plain_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_pairs(fingerprints: np.ndarray, distance: int) -> np.ndarray:
    return np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance)
    )


def generate_clustered_fingerprints() -> np.ndarray:
    """Generate random fingerprints, chains that flip 1-7 bits per step, and one dense cluster."""
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 1 << 64, 300, np.uint64).tolist() + [
        0,
        1,
        (1 << 64) - 1,
    ]
    for i in range(900):
        flipped_bits = rng.permutation(64)[: 1 + i % 7]
        fingerprints.append(
            fingerprints[i] ^ sum(1 << int(bit) for bit in flipped_bits)
        )
    for _ in range(900):
        fingerprints.append(
            fingerprints[0] ^ sum(1 << 3 * int(bit) for bit in rng.permutation(20)[:5])
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("distance", [1, 4])
def test_sparse_edges_yield_same_components_as_all_pairs(spark, distance):
    fingerprints = generate_clustered_fingerprints()
    signed = fingerprints.view(np.int64)
    df = spark.createDataFrame(pa.table({"print": signed}))
    edges = hamming.find_hamming_edges(df, distance, block_size=16).collect()
    expected = signed[find_near_pairs(fingerprints, distance)].tolist()
    assert reference_components(signed.tolist(), edges) == reference_components(
        signed.tolist(), expected
    )
    assert len(edges) <= 8 * len(fingerprints)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    fingerprints = generate_clustered_fingerprints()
    partitions = [np.array_split(bits, 2) for bits in np.array_split(np.arange(64), 3)]
    values = [
        fingerprints >> int(g[0]) & (1 << len(g)) - 1
        for groups in partitions
        for g in groups
    ]
    histograms = np.array(
        [np.bincount(value.astype(int), minlength=2048) for value in values]
    )
    search_plan = hamming.SearchPlan(partitions, 1000.0 * histograms, 4)

    thresholds = search_plan.thresholds(fingerprints)
    costs = search_plan.costs(fingerprints)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all() and thresholds.min() >= -1
    assert len(np.unique(thresholds, axis=1).T) > 3
    allocations = [
        alloc for alloc in itertools.product(range(6), repeat=3) if sum(alloc) == 5
    ]
    min_costs = np.min(
        [costs[range(3), alloc].sum(axis=0) for alloc in allocations], axis=0
    )
    actual_costs = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    )
    assert actual_costs == pytest.approx(min_costs)


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2, (500, 2))[:, np.arange(64) % 2] ^ (
        rng.random((500, 64)) < 0.1
    )
    partitions = hamming.partition_bits_by_correlation(bits.T @ bits, 500, 2)
    assert sorted(sorted(set(partition % 2)) for partition in partitions) == [[0], [1]]


def test_simhash_matches_reference_for_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A B C",
        "a b c d e",
        "ÉCOLE Zoo",
        generate_text(0, 200_000),
    ]
    rows = documents(spark, texts).select("doc_id", simhash.simhash("text")).collect()
    assert [signed % (1 << 64) for _, signed in sorted(rows)] == [
        *map(plain_simhash, texts)
    ]


def test_keeps_exactly_one_row_per_near_duplicate_group(spark):
    first, second, third = (generate_text(seed, 3000) for seed in range(3))
    texts = [
        first,
        first.upper(),
        first + " more",
        second,
        second,
        third,
        third,
        None,
        " ",
        "own",
    ]
    docs = documents(
        spark,
        texts,
        [None, 8, 5, 2, 2, None, None, 7, 6, 5],
        **make_conflicting_columns(10),
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    expected = [(5, first + " more"), (2, second), (None, third), (6, " "), (5, "own")]
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        expected
    )
    assert deduped_df.columns == docs.columns
    assert_columns_preserved(deduped_df)


def test_texts_are_shuffled_only_once(spark):
    session = make_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan = plan_of(simhash.drop_near_duplicates(documents(session, ["a"])))
    assert plan[: plan.index("LocalTableScan")].count("Exchange") == 1


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_docs):
    fingerprints = {
        doc_id: plain_simhash(doc["text"]) for doc_id, doc in sample_docs.items()
    }
    pairs = np.array([*fingerprints])[
        find_near_pairs(np.array([*fingerprints.values()], np.uint64), 4)
    ]
    group_ids = reference_components(fingerprints, pairs.tolist())
    expected = [
        (doc_id, f"{fp:016x}", group_ids[doc_id])
        for doc_id, fp in sorted(fingerprints.items())
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == expected


def test_probes_and_postings_are_never_broadcast(spark):
    fingerprints_df = spark.range(2000).selectExpr(
        "xxhash64(id div 2) ^ (id % 2) AS print"
    )
    edges_df = hamming.find_hamming_edges(fingerprints_df, 4)
    assert len({row.into for row in edges_df.collect()}) == 1000
    joins = [
        line
        for line in plan_of(edges_df).splitlines()
        if "Join" in line and "Inner" in line
    ]
    assert joins and not any("Broadcast" in line for line in joins)


def test_assigns_document_groups_without_broadcast(spark):
    docs = documents(spark, [generate_text(seed, 200) for seed in range(3)])
    for df in (simhash.near_duplicate_groups(docs), simhash.drop_near_duplicates(docs)):
        assert len(df.collect()) == 3
        assert "Broadcast" not in plan_of(df)
