import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_conflicting_columns,
    documents,
    generate_text,
)
from veleta.llm import packing, queries
from veleta.llm.token_pieces import tokenize_into_pieces


@pytest.fixture(scope="module")
def path() -> str:
    return queries.tokenizer_path(queries.PACKING_TOKENIZER)


def reference_pieces(tokenizer_path: str, texts: dict, size: int) -> list[tuple]:
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), size)):
            token_ids = ids[start : start + size]
            pieces.append(
                (doc_id, piece_index, start, len(token_ids), token_ids.tobytes())
            )
    return pieces


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def pack_lengths(spark, lengths: list, capacity: int) -> list:
    table = pa.table({"length": pa.array(lengths, pa.int64())})
    return packing.pack(spark.createDataFrame(table), capacity).collect()


@pytest.mark.parametrize("ignores_spacing", [False, True])
def test_pieces_match_reference_tokenizer(spark, path, ignores_spacing):
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, generate_text(0, 20_000)]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), path, 16, 0, ignores_spacing=ignores_spacing
    )
    assert sorted(pieces_df.collect()) == reference_pieces(
        path, dict(enumerate(texts)), 16
    )


def test_assigns_each_piece_to_best_fit_sequence(spark):
    lengths_by_sequence = defaultdict(set)
    for row in pack_lengths(spark, [60, 70, 80, 100, 19, 28, 29], 100):
        lengths_by_sequence[row.sequence_id].add(row.length)
    assert sorted(map(sorted, lengths_by_sequence.values())) == [
        [19, 80],
        [28, 60],
        [29, 70],
        [100],
    ]


@pytest.mark.parametrize(
    "low, high, ones", [(20, 30, 0), (1, 1, 5000), (120, 200, 3000)]
)
def test_skewed_lengths_pack_within_tolerance_of_sequential_best_fit(
    spark, low, high, ones
):
    lengths = random.Random(low).choices(range(low, high + 1), k=1000) + [1] * ones
    rows = pack_lengths(spark, lengths, 256)
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert count_valid_sequences(rows, 256) <= 1.02 * best_fit_decreasing(lengths, 256)


def test_assembles_sequences_and_preserves_duplicate_rows(spark, path):
    docs = documents(
        spark,
        ["a b c d e", "a b c d e", None, None],
        [1, 1, None, 2],
        **make_conflicting_columns(4),
    )
    packed_df = packing.pack(tokenize_into_pieces(docs, path, 7, 0), 7)
    assert_columns_preserved(packed_df, "start", "offset")
    ids = reference_pieces(path, {1: "a b c d e"}, 7)[0][-1] + bytes(4)
    assert [row[1:] for row in packing.assemble_sequences(packed_df).collect()] == [
        (ids, [0, 6])
    ] * 2


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_lengths(spark, [], 8) == []
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="from 1 to 8"):
            pack_lengths(spark, [4, length], 8)


def test_sample_corpus_packs_efficiently(spark, sample_dir, sample_docs, path):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    pieces = reference_pieces(
        path, {doc_id: doc["text"] for doc_id, doc in sample_docs.items()}, 2048
    )
    assert sorted(row[:5] for row in rows) == [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in pieces
    ]
    baseline_count = best_fit_decreasing([row.length for row in rows], 2048)
    assert count_valid_sequences(rows, 2048) <= 1.005 * baseline_count
