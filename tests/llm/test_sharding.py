import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    make_conflicting_columns,
    documents,
)
from veleta.llm import queries
from veleta.llm.sharding import assign_shards

SCHEMA = "key long, weight long"


def find_min_capacity(sizes: list[int], num_shards: int) -> int:
    @cache
    def min_capacity(start: int, shards_left: int) -> int:
        if shards_left == 1 or start == len(sizes):
            return sum(sizes[start:])
        ends = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, shards_left - 1))
            for end in ends
        )

    return min_capacity(0, num_shards)


def get_shard_sizes(rows, size: str) -> list[int]:
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row[size]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


@pytest.mark.parametrize("shards", [1, 7])
def test_minimizes_largest_shard_size(spark, shards):
    rng = random.Random(shards)
    rows = [(rng.randrange(150), int(rng.lognormvariate(4, 1)) + 1) for _ in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    sharded = assign_shards(df, shards, "key", "weight", page_groups=4).collect()

    group_sizes = [
        sum(weight for key, weight in rows if key == k) for k in sorted(dict(rows))
    ]
    assert len(get_shard_sizes(sharded, "weight")) == shards
    assert max(get_shard_sizes(sharded, "weight")) == find_min_capacity(
        group_sizes, shards
    )
    sorted_rows = sorted(sharded, key=lambda row: (row.shard, row.slot))
    assert [row.key for row in sorted_rows] == sorted(key for key, _ in rows)
    assert len({(row.key, row.shard) for row in sharded}) == len(group_sizes)


def test_skewed_key_leaves_other_shards_balanced(spark):
    rows = [(key, 10) for key in range(41) if key != 20] + [(20, 10)] * 500
    sharded = assign_shards(
        spark.createDataFrame(rows, SCHEMA), 5, "key", "weight"
    ).collect()
    assert get_shard_sizes(sharded, "weight") == [100, 100, 5000, 100, 100]


def test_no_empty_shards_given_enough_groups(spark):
    rows = [(key, 10) for key in range(6)]
    sharded = assign_shards(
        spark.createDataFrame(rows, SCHEMA), 5, "key", "weight"
    ).collect()
    assert get_shard_sizes(sharded, "weight") == [20, 10, 10, 10, 10]


def test_groups_null_keys_together_and_preserves_other_columns(spark):
    docs = documents(
        spark, [None, "b", None], [None, 0, -5], **make_conflicting_columns(3)
    )
    sharded_df = assign_shards(docs, 40, "text", "doc_id", ["doc_id"])
    assignments = {row.doc_id: (row.shard, row.slot) for row in sharded_df.collect()}
    assert assignments == {None: (0, 0), -5: (0, 1), 0: (1, 0)}
    assert_columns_preserved(sharded_df, "shard")


def test_empty_input_returns_no_shards(spark):
    assert (
        assign_shards(spark.createDataFrame([], SCHEMA), 3, "key", "weight").collect()
        == []
    )


def test_sample_corpus_is_balanced_across_forty_shards(spark, sample_dir, sample_docs):
    sharded = queries.document_shards(spark, sample_dir).collect()
    payloads = {doc_id: doc["text"].encode() for doc_id, doc in sample_docs.items()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in payloads.items()
    ]
    assert sorted(row[:3] for row in sharded) == sorted(expected)
    assert len({(payloads[row.doc_id], row.shard) for row in sharded}) == len(
        set(payloads.values())
    )
    sizes = get_shard_sizes(sharded, "size")
    assert len(sizes) == 40 and max(sizes) < 1.1 * sum(sizes) / 40
